"""End-to-end tests that each pipeline stage's changes propagate to the packed output."""

import numpy as np
import pyarrow as pa

import corpus_pipeline
from riskloom.llm.queries import TOKENIZER_FILE
from riskloom.llm.tokens import TextEncoder
from riskloom.runtime import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (n, generate_text(n), "en", "hot" if n % 3 else f"s{n % 2}") for n in range(150)
    ]
    low_quality_rows = [
        (200, "too short"),
        (201, generate_text(201).replace(" ", "### ")),
    ]
    duplicate_rows = [(300, generate_text(0)), (301, generate_text(1) + " more")]
    # The passwords are synthetic test data.
    secret_rows = [
        (n, f"{generate_text(n)} password=made-up-{n}") for n in range(400, 410)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *clean_rows,
                *low_quality_rows,
                *duplicate_rows,
                *secret_rows,
                *EDGE_CASE_ROWS,
            ],
        )
    )
    schema, stage_outputs = docs_df.dtypes, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = stage(transform(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, sampled, packed = (
        [r.doc_id for r in output] for output in stage_outputs
    )

    expected = [*range(150), *range(400, 410), 904, 905, 906, 907, None]
    assert sorted(filtered, key=str) == sorted([*expected, 300, 301, 907], key=str)
    assert (
        sorted(deduplicated, key=str)
        == sorted(redacted, key=str)
        == sorted(expected, key=str)
    )
    assert not any(
        "made-up" in row.text or row.n_chars != len(row.text)
        for row in stage_outputs[2]
    )
    assert set(packed) == set(sampled) < set(redacted)
    encoder = TextEncoder.from_file(TOKENIZER_FILE)
    for row in stage_outputs[3]:
        pieces = sorted(
            (p.start, p.ids) for p in stage_outputs[4] if p.doc_id == row.doc_id
        )
        token_ids = np.frombuffer(b"".join(token_ids for _, token_ids in pieces), "<u4")
        assert token_ids.tolist() == [*encoder.encode(pa.array([row.text]))[0], 1]


def test_handles_empty_corpus(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
