"""Tests for model convergence, held-out performance and label leakage."""

import json
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pmod, when

from riskloom.errors import InputError
from riskloom.jobs.export import build_matrix_from_folder
from riskloom.jobs.submission import publish_submission
from riskloom.jobs.training import publish_model, publish_scorecard, score_applications
from riskloom.models.ensemble import Ensemble
from riskloom.models.evaluation import (
    compute_holdout_scores,
    compute_feature_importance,
)
from riskloom.models.risk import TreeParams, stacked_design, train_model
from riskloom.models.scorecard import SCORECARD_FEATURES, fit_scorecard
from riskloom.queries import models
from riskloom.queries.inputs import load_applications
from riskloom.runtime import create_small_dataframe
from riskloom.sources.dataset import load_table
from riskloom.sources.versions import VersionedFolder
from tests.support import assert_tables_equal, run_duckdb_query

SCORECARD_INPUTS_SQL = """
    WITH shares AS (
        SELECT sk_id_curr, avg((credit_active IS DISTINCT FROM 'Closed')::INT) AS active_share,
            avg(coalesce(days_credit_enddate > 0 AND NOT isnan(days_credit_enddate), false)::INT)
                AS future_share
        FROM bureau
        GROUP BY sk_id_curr
    )
    SELECT *
    FROM (
        SELECT 'train' AS split, * FROM application_train
        UNION ALL BY NAME SELECT 'test' AS split, * FROM application_test
    )
    LEFT JOIN shares USING (sk_id_curr)
    ORDER BY split, sk_id_curr
"""


def compute_auc(scores, column="p_default"):
    train = scores[scores["split"] == "train"]
    defaulted = train.target == 1
    positives = defaulted.sum()
    negatives = (~defaulted).sum()
    u_statistic = (
        train[column].rank()[defaulted].sum() - positives * (positives + 1) / 2
    )
    return u_statistic / (positives * negatives)


def get_published_path(spark, folder, name):
    return Path(VersionedFolder(spark, str(folder)).current()) / name


def test_scorecard_minimizes_regularized_log_loss(spark, data_dir, tmp_path):
    loans = load_table(spark, data_dir, "bureau")
    scores = publish_scorecard(
        spark, load_applications(spark, data_dir), loans, str(tmp_path)
    )
    saved = json.loads(
        get_published_path(spark, tmp_path, "scorecard.json").read_text()
    )
    assert saved["converged"] and tuple(saved["weights"]) == SCORECARD_FEATURES

    table = run_duckdb_query(SCORECARD_INPUTS_SQL, data_dir).to_pandas()
    inputs = table[list(SCORECARD_FEATURES)].fillna(-1).to_numpy(float)
    weights = np.array(list(saved["weights"].values()))
    is_train = table["split"] == "train"
    probabilities = np.exp(-np.logaddexp(0, -(inputs @ weights + saved["intercept"])))
    residuals = (probabilities - table.target)[is_train].to_numpy()
    gradient = inputs[is_train].T @ residuals / is_train.sum() + 0.001 * weights
    assert abs(residuals.mean()) < 1e-9
    assert np.abs(gradient / np.abs(inputs).max(axis=0)).max() < 1e-9
    actual = scores.orderBy("split", "sk_id_curr").toPandas()
    assert actual.sk_id_curr.tolist() == table.sk_id_curr.tolist()
    np.testing.assert_allclose(actual.p_default, probabilities, atol=1e-12)
    assert_tables_equal(models.default_logistic_fit(spark, data_dir), scores)


def test_scorecard_reports_non_convergence(spark, caplog):
    train = create_small_dataframe(
        spark, [(0, 0.0), (1, 3.0), (0, 1.0)], "target int, x double"
    )
    assert not fit_scorecard(train, ["x"], max_passes=2).converged
    assert "did NOT converge" in caplog.text
    assert fit_scorecard(train, ["x"]).converged
    with pytest.raises(InputError):
        fit_scorecard(train.limit(0), ["x"])


@pytest.mark.parametrize(("size", "least_auc"), [("sf0.01", 0.70), ("sf0.1", 0.78)])
def test_out_of_fold_scores_meet_min_auc_and_are_calibrated(
    spark, data_root, size, least_auc
):
    scores = models.default_risk_model(spark, str(data_root / size)).toPandas()
    train = scores[scores["split"] == "train"]
    assert compute_auc(scores) >= least_auc
    assert abs(train.p_default.mean() - train.target.mean()) < 0.01
    assert (train.fold == train.sk_id_curr % 5).all()
    assert scores[scores["split"] == "test"][["fold", "target"]].isna().all(axis=None)


def test_out_of_fold_scores_have_no_label_leakage(spark, awkward_dir):
    matrix = build_matrix_from_folder(spark, awkward_dir)
    target = col("target")
    flipped = when(pmod("sk_id_curr", lit(5)) == 2, 1 - target).otherwise(target)
    relabelled = matrix.table.with_frame(
        matrix.table.frame.withColumn("target", flipped)
    )
    before, after = (
        train_model(m).scores.orderBy("split", "sk_id_curr").toPandas()
        for m in (matrix, replace(matrix, table=relabelled))
    )
    assert before.p_default.between(0, 1).all()
    score_diff = (before.p_default - after.p_default).abs()
    assert (
        score_diff[before.fold == 2].max() < 1e-9 < score_diff[before.fold != 2].min()
    )


@pytest.fixture(scope="module")
def stacked(spark, regular_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("model")
    return publish_model(spark, regular_dir, str(folder), stacked_design), folder


def test_blend_auc_is_comparable_to_best_base_learner(spark, stacked):
    training, folder = stacked
    scores = training.scores.toPandas()
    metrics = json.loads(get_published_path(spark, folder, "metrics.json").read_text())
    aucs = {
        name: compute_auc(scores, f"p_{name}")
        for name in ("linear", "forest", "boosted")
    }
    assert metrics["out_of_fold_auc"] == pytest.approx(aucs)
    assert min(aucs.values()) > 0.62
    assert compute_auc(scores) > max(aucs.values()) - 0.02
    assert list(metrics["held_out_auc"]) == [*aucs, "blend"]
    assert metrics["held_out_auc"]["blend"] > 0.62
    assert list(metrics["convergence"]) == ["linear", "blend"]
    assert all(
        fit["converged"] for fits in metrics["convergence"].values() for fit in fits
    )


def test_holdout_labels_do_not_leak_into_any_stack_layer(stacked):
    training, _ = stacked
    flipped = when(col("fold") == 0, 1 - col("target")).otherwise(col("target"))
    relabelled = replace(training, inputs=training.inputs.withColumn("target", flipped))
    design = partial(stacked_design, sizes=TreeParams(2, 1, 1, 1))
    before, after = (
        compute_holdout_scores(t, design).drop("target") for t in (training, relabelled)
    )
    assert_tables_equal(before, after)


def test_logistic_regression_reports_non_convergence(stacked):
    ensemble, _ = Ensemble.fit(
        stacked[0].inputs, [{"hasty": LogisticRegression(maxIter=1)}]
    )
    assert ensemble.convergence() == {
        "hasty": [{"iterations": 1, "converged": False}] * 5
    }


def create_separable_df(spark):
    target = (col("id") % 2).cast("int")
    return spark.range(0, 100, 1, 2).select(
        (col("id") % 5).cast("int").alias("fold"),
        target.alias("target"),
        array_to_vector(array(target + col("id") / 1000)).alias("features"),
    )


def test_scoring_works_in_session_with_observed_metrics(spark):
    spark.range(3).observe(Observation(), count("id")).collect()
    df = create_separable_df(spark)
    ensemble, scores = Ensemble.fit(df, [{"linear": LogisticRegression(regParam=0.1)}])
    assert scores.where(F.round("p_default") == col("target")).count() == 100
    assert_tables_equal(ensemble.score(df), scores)
    assert [fit["converged"] for fit in ensemble.convergence()["linear"]] == [True] * 5


@pytest.mark.parametrize(("memory", "at_once"), [(1_000, 1), (6_000, 2)])
def test_fit_concurrency_is_limited_by_cache_memory(
    spark, monkeypatch, memory, at_once
):
    df = create_separable_df(spark)
    design = [{"linear": LogisticRegression(regParam=0.1)}]
    _, expected = Ensemble.fit(df, design)
    original_fit = LogisticRegression.fit
    active_fits = []
    active_counts = []

    def track_fit(estimator, train_df):
        active_fits.append(estimator)
        active_counts.append(len(active_fits))
        try:
            return original_fit(estimator, train_df)
        finally:
            active_fits.remove(estimator)

    monkeypatch.setattr(LogisticRegression, "fit", track_fit)
    monkeypatch.setattr(
        "riskloom.models.ensemble.cache_memory", lambda _: memory, raising=False
    )
    _, scores = Ensemble.fit(df, design)
    assert (len(active_counts), max(active_counts)) == (5, at_once)
    assert_tables_equal(scores, expected)


def test_reloaded_model_and_submission_match_original_scores(
    spark, stacked, regular_dir, tmp_path
):
    training, folder = stacked
    expected = training.scores.where("split = 'test'").select("sk_id_curr", "p_default")
    rescored = score_applications(
        spark, str(folder), regular_dir, str(tmp_path / "scores")
    )
    assert_tables_equal(rescored.select(expected.columns), expected)
    applications_path = f"{regular_dir}/application_test.parquet"
    predictions_path = str(get_published_path(spark, folder, "predictions"))
    submission = publish_submission(
        spark, applications_path, predictions_path, str(tmp_path / "out")
    )
    assert_tables_equal(
        submission.pairs.drop("row_pos").toDF(*expected.columns), expected
    )


def test_feature_importance_matches_ablation(stacked):
    training, _ = stacked
    train = training.inputs.where("fold IS NOT NULL").toPandas()
    fold_models = training.model.ensemble.layers[0]["linear"]
    weights = np.array([model.coefficients for model in fold_models])[train.fold]
    intercepts = np.array([model.intercept for model in fold_models])[train.fold]
    contributions = np.stack([vector.toArray() for vector in train.features]) * weights
    signs = 1 - 2 * train.target.to_numpy()
    sources = np.array(
        [block.partition("_")[0] for block in training.model.layout.kept_blocks]
    )
    logits = contributions.sum(axis=1) + intercepts

    importances = compute_feature_importance(training).collect()
    assert len(importances) == len(sources) + 6
    for row in importances:
        indices = np.arange(len(sources))
        mask = (
            indices != row.feature_index
            if row.level == "feature"
            else sources != row.history
        )
        ablated_logits = contributions[:, mask].sum(axis=1) + intercepts
        loss_deltas = np.logaddexp(0, signs * ablated_logits) - np.logaddexp(
            0, signs * logits
        )
        assert row.importance == pytest.approx(
            np.abs(logits - ablated_logits).mean(), abs=1e-12
        )
        assert row.loss_increase == pytest.approx(loss_deltas.mean(), abs=1e-12)


def test_external_scores_have_highest_importance(spark, regular_dir):
    ranked = models.feature_importance(spark, regular_dir).orderBy("rank").toPandas()
    features, histories = (
        ranked[ranked.level == level] for level in ("feature", "history")
    )
    assert features["name"].iloc[0].startswith("ext_source")
    assert histories["name"].iloc[0] == "application"
    assert (features.share.sum(), histories.share.sum()) == pytest.approx((1, 1))
