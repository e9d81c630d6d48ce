"""Tests that text counts match a reference implementation and MCD estimates are robust to outliers."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.quality import drop_low_quality, evaluate_quality
from riskloom.llm.robust import chi_square_quantile, fit_mcd, squared_distance
from riskloom.llm.text_counts import compute_text_counts
from riskloom.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_counts_match_reference(spark):
    rng, fragments = random.Random(0), [
        *"aab  \n\n\r\t\x0b#<é\u00a0\U0001f600A",
        "a b c ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)]
    # Include enough distinct trigrams to cause 32-bit hash collisions.
    texts += [
        *(row[1] for row in EDGE_CASE_ROWS),
        " ".join(map(str, range(300_000))),
        "a " * 100_000,
    ]
    counts_df = compute_text_counts(
        create_documents_df(spark, enumerate(texts)), "doc_id"
    ).select("doc_id", *COUNT_COLUMNS)
    assert rows(counts_df) == [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_chi_square_quantiles():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841459)
    assert chi_square_quantile(0.975, 8) == pytest.approx(17.534546)


def test_mcd_estimates_ignore_outliers_in_each_stratum(spark, block_rows):
    rng = np.random.default_rng(0)
    covariance = 400 * np.array([[1, 0.8, 0], [0.8, 1, 0.2], [0, 0.2, 1]])
    means = {1: np.array([0, 0, 0]), 2: np.array([500, -300, 100])}
    input_rows = []
    for stratum, mean in means.items():
        vectors = rng.multivariate_normal(mean, covariance, 4000)
        vectors[:800] += [70, -70, 0]
        input_rows += [
            (stratum, idx < 800, vector) for idx, vector in enumerate(vectors.tolist())
        ]
    input_rows += [(3, False, [7.0, 7.0, 7.0])] * 5
    points_df = create_small_dataframe(
        spark, input_rows, "stratum long, planted boolean, vector array<double>"
    )
    estimates_df = fit_mcd(points_df.drop("planted"), 3, rows_per_salt=10 * block_rows)
    estimates_by_stratum = {row.stratum: row for row in estimates_df.collect()}
    for stratum, mean in means.items():
        np.testing.assert_allclose(estimates_by_stratum[stratum].centre, mean, atol=2)
        estimated_covariance = np.linalg.inv(
            np.reshape(estimates_by_stratum[stratum].precision, (3, 3))
        )
        np.testing.assert_allclose(estimated_covariance, covariance, atol=50)
    np.testing.assert_allclose(
        estimates_by_stratum[3].precision, np.eye(3).ravel(), atol=1e-9
    )
    is_outlier = squared_distance(3) > chi_square_quantile(1 - 1e-6, 3)
    assert (
        points_df.join(estimates_df, "stratum")
        .where(is_outlier != points_df.planted)
        .isEmpty()
    )


def test_outlier_detection_is_per_source_and_unaffected_by_duplicates(spark):
    def generate_tabular_text(seed):
        return generate_text(seed).replace(" ", " | ")

    inliers = [(n, generate_text(n), "en", "books") for n in range(120)]
    inliers += [(n, generate_tabular_text(n), "en", "tables") for n in range(200, 320)]
    outliers = [
        (400, generate_tabular_text(400), "en", "books"),
        (401, generate_text(401), "en", "tables"),
    ]
    outliers += [(n, generate_text(0).upper(), "en", "books") for n in range(500, 800)]
    rejected_df = evaluate_quality(
        create_documents_df(spark, inliers + outliers)
    ).where("NOT kept AND NOT base_failed")
    assert rows(rejected_df.select("doc_id")) == [row[:1] for row in outliers]


def test_query_agrees_with_quality_labels(spark, regular_dir):
    verdicts_df = queries.quality_verdicts(spark, regular_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(verdicts_df))
    assert verdicts_df.where("base_failed AND kept").isEmpty()
    labels_df = queries.load(spark, regular_dir, "labels")
    labeled_pdf = (
        verdicts_df.where("NOT base_failed").join(labels_df, "doc_id").toPandas()
    )
    retention_rates = labeled_pdf.groupby("quality").kept.mean()
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    at_repeat_limit, over_repeat_limit = (
        f"{generate_text(1, 30)} {generate_text(2, gap_words)} {generate_text(1, 30)}"
        for gap_words in (60, 59)
    )
    boundary_rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(2, 49)),
        (3, at_repeat_limit),
        (4, over_repeat_limit),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *boundary_rows])
    )
    verdicts = evaluate_quality(docs_df).collect()
    assert len(verdicts) == docs_df.count()
    failed_ids = {2, 4, 901, 902, 903, -(2**63)}
    assert {row.doc_id for row in verdicts if row.base_failed} == failed_ids
    assert {row.doc_id for row in verdicts if row.distance is None} == failed_ids
    assert {row.doc_id for row in verdicts if not row.kept} == failed_ids

    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df) == [
        row for row in rows(docs_df) if row[0] not in failed_ids
    ]
    assert drop_low_quality(docs_df.limit(0)).count() == 0
