"""Tests that raked probabilities match all three target marginals and that sampling follows them."""

import itertools

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.mixing import (
    DIMENSIONS,
    Mixture,
    Target,
    mix_documents,
    mixing_decisions,
    rake_probabilities,
)
from riskloom.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, rows

CELL_SCHEMA = "source string, lang string, topic string, tokens long"
UNIFORM_TARGET = Target(exponent=0)


def test_raking_matches_iterative_proportional_fitting(spark):
    tokens = np.random.default_rng(0).integers(100, 1000, (4, 3, 2))
    indices = itertools.product(*map(range, tokens.shape))
    cells_df = create_small_dataframe(
        spark, [(*map(str, idx), int(tokens[idx])) for idx in indices], CELL_SCHEMA
    )
    mixture = Mixture(
        UNIFORM_TARGET,
        Target({"0": 5, "1": 3, "2": 2}),
        UNIFORM_TARGET,
        0.1,
        tolerance=1e-9,
    )
    fitted = tokens.astype(float)
    for _ in range(200):
        fitted *= 1 / 4 / fitted.sum(axis=(1, 2), keepdims=True)
        fitted *= np.array([[0.5], [0.3], [0.2]]) / fitted.sum(
            axis=(0, 2), keepdims=True
        )
        fitted *= 1 / 2 / fitted.sum(axis=(0, 1), keepdims=True)
    actual = [row[-1] for row in rows(rake_probabilities(cells_df, mixture))]
    np.testing.assert_allclose(
        actual, (0.1 * tokens.sum() * fitted / tokens).ravel(), rtol=1e-6
    )


def test_small_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    token_counts = {"huge": 9000, "large": 900, "tiny": 50, "unnamed": 50}
    cells_df = create_small_dataframe(
        spark,
        [(source, "en", "t", n) for source, n in token_counts.items()],
        CELL_SCHEMA,
    )
    mixture = Mixture(Target({"huge": 1, "large": 1, "tiny": 1}), token_share=0.095)
    assert [
        row[-1] for row in rows(rake_probabilities(cells_df, mixture))
    ] == pytest.approx([0.05, 0.5, 1, 0])


def test_marginals_hold_when_a_cell_is_fully_sampled(spark):
    token_counts = [
        ("a", "en", 1000),
        ("a", "fr", 300),
        ("b", "en", 500),
        ("b", "fr", 100),
    ]
    cells_df = create_small_dataframe(
        spark, [(source, lang, "t", n) for source, lang, n in token_counts], CELL_SCHEMA
    )
    fitted_df = rake_probabilities(
        cells_df, Mixture(UNIFORM_TARGET, UNIFORM_TARGET, token_share=700 / 1900)
    )
    sampled_tokens = [
        tokens * probability for *_, tokens, probability in rows(fitted_df)
    ]
    assert sampled_tokens == pytest.approx([100, 250, 250, 100], abs=0.2)


def test_conflicting_targets_are_logged(spark, caplog):
    cells_df = create_small_dataframe(
        spark, [("a", "en", "t", 100), ("b", "fr", "t", 100)], CELL_SCHEMA
    )
    fitted_df = rake_probabilities(
        cells_df, Mixture(Target({"a": 3, "b": 1}), UNIFORM_TARGET, token_share=0.2)
    )
    assert [row[-1] for row in rows(fitted_df)] == pytest.approx([0.3, 0.1])
    assert "conflict" in caplog.text


def test_sample_of_skewed_corpus_meets_targets(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "if(id % 3 = 0, 'hot', string(id % 7)) AS source",
        "if(id % 11 < 8 - id % 3, 'en', 'de') AS lang",
        "id % 13 < 9 AS subject",
        "id % 50 + 1 AS size",
    )
    mixture = Mixture(
        UNIFORM_TARGET,
        UNIFORM_TARGET,
        UNIFORM_TARGET,
        0.25,
        token_column="size",
        topic_column="subject",
    )
    decisions_df = mixing_decisions(docs_df, mixture)
    assert "Exchange hashpartitioning" not in get_physical_plan(decisions_df)
    sample_pdf = decisions_df.where("sampled").toPandas()
    assert sample_pdf.n_tokens.sum() == pytest.approx(0.25 * 60_000 * 25.5, rel=0.03)
    for dimension in DIMENSIONS:
        shares = (
            sample_pdf.groupby(dimension).n_tokens.sum() / sample_pdf.n_tokens.sum()
        )
        np.testing.assert_allclose(shares, 1 / len(shares), atol=0.015)


def test_source_mix_query_is_calibrated_in_every_dimension(spark, regular_dir):
    result_pdf = queries.source_mix(spark, regular_dir).toPandas()
    result_pdf["expected"] = result_pdf.n_tokens * result_pdf.probability
    for dimension in DIMENSIONS:
        totals = result_pdf.groupby(dimension)[["n_tokens", "expected"]].sum()
        target_shares = totals.n_tokens**0.7 / (totals.n_tokens**0.7).sum()
        np.testing.assert_allclose(
            totals.expected / result_pdf.n_tokens.sum(), target_shares / 2, atol=5e-4
        )


def test_handles_edge_case_rows(spark):
    input_rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n), "de", "books") for n in range(30)),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, input_rows))
    decisions = mixing_decisions(docs_df).collect()
    assert len(decisions) == len(input_rows)
    assert {r.doc_id: r.n_tokens for r in decisions} == {
        r[0]: len(split_words(r[1])) for r in input_rows
    }
    assert {row.doc_id for row in decisions if row.probability == 0} == {901, 902, 903}
    assert len({row for row in decisions if row.doc_id == 907}) == 1

    sample_df = mix_documents(docs_df.repartition(3))
    assert sample_df.columns == docs_df.columns
    assert {row.doc_id for row in sample_df.collect()} == {
        r.doc_id for r in decisions if r.sampled
    }
    assert mix_documents(docs_df.limit(0)).count() == 0
