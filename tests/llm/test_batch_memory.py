"""Python workers receive text in small Arrow batches regardless of partition size."""

import pytest
from pyspark.sql.functions import concat_ws, lit

from riskloom.llm import mixing, near_copies, packing
from riskloom.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_FILE
from riskloom.llm.support.batches import text_slices
from riskloom.llm.tokens import TextEncoder
from riskloom.runtime import settings
from tests.llm.corpus import generate_text

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def cut(table):
    return packing.cut_pieces(
        table, TextEncoder.from_file(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )


@pytest.fixture
def table(spark):
    """Unset the session's Arrow batch byte limit and return over 6 MB of text in one partition."""
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    text = concat_ws(" ", "doc_id", lit(generate_text(0, 10_000)))
    ids_df = spark.range(100, numPartitions=1).toDF("doc_id")
    return ids_df.withColumns({"text": text, "lang": lit("en"), "source": lit("web")})


@pytest.mark.parametrize(
    ("module", "operator"),
    [
        (near_copies, near_copies.find_near_copies),
        (mixing, mixing.mixing_decisions),
        (packing, cut),
    ],
)
def test_workers_receive_text_in_small_batches(table, monkeypatch, module, operator):
    def slice_with_size_check(batches, *size_args):
        for batch in batches:
            if batch.nbytes > 2**21:
                raise MemoryError(f"A batch of {batch.nbytes} bytes.")
            yield from text_slices([batch], *size_args)

    monkeypatch.setattr(module, "text_slices", slice_with_size_check)
    assert {row.doc_id for row in operator(table).collect()} == set(range(100))


def test_preserves_session_batch_limit_without_truncating_oversized_texts(spark, table):
    sample_df = table.filter("doc_id < 3")
    expected = cut(sample_df).collect()
    with settings(spark, {MAX_BATCH_BYTES_KEY: "1000"}):
        assert cut(sample_df).collect() == expected
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1000"
