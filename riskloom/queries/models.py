"""Queries that train, apply and evaluate default risk models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.export import build_matrix_from_folder
from riskloom.jobs.training import publish_model, publish_scorecard, score_with_terms
from riskloom.models.ensemble import FOLD, score_column
from riskloom.models.evaluation import compute_feature_importance
from riskloom.models.risk import stacked_design, train_model
from riskloom.models.stored import StoredModel, compute_risk_deciles
from riskloom.plans.applications import union_applications
from riskloom.queries.inputs import load
from riskloom.runtime import scratch_folder
from riskloom.sources.dataset import load_tables, resolve_table_paths
from riskloom.sources.predictions import P_DEFAULT_COL
from riskloom.tables import (
    APPLICANT_ID_COL,
    BUREAU,
    INPUT_TABLES,
    MODEL_TERMS,
    SPLIT_COL,
    TARGET_COL,
    TEST,
    TRAIN,
)


def default_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the six-feature scorecard and return each applicant's default probability."""
    train, test, loans = load(spark, data_dir, TRAIN, TEST, BUREAU)
    output_dir = scratch_folder(spark, "scorecard")
    return publish_scorecard(spark, union_applications(train, test), loans, output_dir)


def default_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the feature matrix and return default probabilities (out-of-fold for train rows)."""
    result = publish_model(spark, data_dir, scratch_folder(spark, "risk-model"))
    return result.scores.select(
        SPLIT_COL, APPLICANT_ID_COL, FOLD, TARGET_COL, P_DEFAULT_COL
    )


def stacked_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's three base model scores and the stacked ensemble's ``p_default``."""
    result = publish_model(
        spark, data_dir, scratch_folder(spark, "stack"), stacked_design
    )
    base_score_cols = map(score_column, result.model.ensemble.layers[0])
    return result.scores.select(
        SPLIT_COL, APPLICANT_ID_COL, FOLD, TARGET_COL, *base_score_cols, P_DEFAULT_COL
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the exported features and their source tables by importance to the model."""
    return compute_feature_importance(
        train_model(build_matrix_from_folder(spark, data_dir))
    )


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test applicants with the latest stored model, without reading the train table."""
    terms_path = resolve_table_paths(spark, data_dir, [MODEL_TERMS])[MODEL_TERMS]
    scores = score_with_terms(
        spark, terms_path, data_dir, scratch_folder(spark, "scores")
    )
    return scores.select(APPLICANT_ID_COL, "model_id", "n_filled", P_DEFAULT_COL)


def saved_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the latest stored model against the train labels, by risk decile."""
    tables = load_tables(
        spark, data_dir, [MODEL_TERMS, *(name for name in INPUT_TABLES if name != TEST)]
    )
    return compute_risk_deciles(
        StoredModel.newest(tables[MODEL_TERMS]).score(tables[TRAIN], tables)
    )
