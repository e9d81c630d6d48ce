"""Tests for sparse text import, saved model scoring and redundant feature removal."""

import math
import shutil

import numpy as np
import pandas as pd
import pytest
from riskloom.functions.formatting import round_six_decimals
from riskloom.jobs.export import publish_without_redundancy, read_matrix
from riskloom.jobs.handover import import_sparse_text
from riskloom.models.stored import compute_risk_deciles
from riskloom.operators.features import FeatureTable
from riskloom.operators.sparse import SparseFormat
from riskloom.queries import sql
from riskloom.queries.matrix import redundant_features
from riskloom.runtime import create_small_dataframe
from tests.support import rows


def test_sparse_import_uses_custom_delimiters_and_quarantines_malformed_lines(
    spark, tmp_path
):
    # This synthetic input includes deliberately malformed lines.
    (tmp_path / "train").write_text(
        "1,0=1.500000,7=-inf\r\n0,\nx,1=inf\n1,2=inf,1=inf\n1,2=\r1\n"
    )
    (tmp_path / "test").write_text("\n3=-1.000000\n")
    paths = (str(tmp_path / name) for name in ("train", "test", "out"))
    result = import_sparse_text(spark, *paths, SparseFormat(",", "="))
    assert rows(result.matrix("train")) == [
        (0, 1, [(0, 1.5), (7, -math.inf)]),
        (1, 0, []),
    ]
    assert rows(result.matrix("test")) == [(0, None, []), (1, None, [(3, -1.0)])]
    assert rows(result.quarantined) == [
        ("train", 2, "x,1=inf", "bad_label"),
        ("train", 3, "1,2=inf,1=inf", "bad_order"),
        ("train", 4, "1,2=\r1", "bad_entry"),
    ]
    expected_report = {
        "accepted_lines": 2,
        "rejected_lines": 3,
        "entries": 2,
        "greatest_index": 7,
    }
    assert result.report["train"] == expected_report


def test_equal_scores_share_a_decile(spark):
    data = [(0.9, 1), (0.5, 1), (0.5 + 1e-12, 0), (0.1, 0)]
    scores_df = create_small_dataframe(spark, data, "p_default double, target int")
    assert rows(compute_risk_deciles(scores_df)) == [
        (1, 1, 1, 0.9, 1.0, 0.5, 0.875, 0.5),
        (3, 2, 1, 0.5, 0.5, 1.0, 0.875, 0.5),
        (8, 1, 0, 0.1, 0.0, 1.0, 0.875, 0.5),
    ]
    assert rows(compute_risk_deciles(scores_df.where("p_default < 0.2"))) == [
        (1, 1, 0, 0.1, 0.0, *[None] * 3)
    ]


def test_rounding_matches_text_export_round_trip(spark):
    random_values = np.random.default_rng(0).normal(size=5000) * np.logspace(
        -8, 12, 5000
    )
    values = [*random_values.tolist(), *(n / 640 for n in range(-2000, 2000)), math.inf]
    df = create_small_dataframe(spark, enumerate(values), "id long, value double")
    assert rows(df.select("id", round_six_decimals("value"))) == [
        (row_id, float(f"{value:f}")) for row_id, value in enumerate(values)
    ]


def test_drops_redundant_features_from_train_and_test(spark, tmp_path):
    train_rows = [
        ("train", n, n, 1e9 - 2 * n, 0.1 + n % 2, None if n % 2 else n * n)
        for n in range(12)
    ]
    df = create_small_dataframe(
        spark,
        [*train_rows, ("test", 99, 500.0, 2e9, 0.0, 0.0)],
        "split string, id long, a double, mirror double, flat double, square double",
    )
    features = FeatureTable.from_columns(df.repartition(3), ["split", "id"])
    correlated_pairs_df = publish_without_redundancy(
        spark, features, str(tmp_path), threshold=0.99
    )
    assert rows(correlated_pairs_df) == [(0, 1, "a", "mirror", 12, pytest.approx(-1))]
    pruned = read_matrix(spark, str(tmp_path))
    assert (pruned.names, pruned.frame.count()) == (["a", "flat", "square"], 13)
