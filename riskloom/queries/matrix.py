"""Queries for the feature matrix, its sparse export and the submission of model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.jobs import export
from riskloom.jobs.layouts import write_layout
from riskloom.jobs.submission import publish_submission
from riskloom.operators.features import FeatureTable
from riskloom.operators.ordering import ROW_POSITION_COL
from riskloom.operators.schema import numeric_columns, replace_nan_with_null
from riskloom.operators.screening import screen_features
from riskloom.operators.sparse import SparseFormat, to_row_major_entries
from riskloom.plans.applications import select_numeric_features
from riskloom.plans.diagnostics import profile_cohorts
from riskloom.queries.inputs import load_applications
from riskloom.runtime import scratch_folder
from riskloom.sources.dataset import load_table, resolve_table_paths
from riskloom.tables import (
    APPLICANT_ID_COL,
    CONTRACT_ID_COL,
    CREDIT_CARD,
    FILE_POSITION_COL,
    MONTH_COL,
    PREDICTION_LINES,
    PREVIOUS,
    SPLIT_COL,
    TARGET_COL,
    TEST,
)


def credit_features_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main export job and return each output line with its applicant and entry counts."""
    lines = export.export_features(spark, data_dir, scratch_folder(spark, "export"))
    count_cols = ("n_entries", "n_missing", "n_infinite")
    return lines.select(
        SPLIT_COL, ROW_POSITION_COL, APPLICANT_ID_COL, TARGET_COL, "line", *count_cols
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test matrices, and return them with one row per applicant and feature."""
    matrix = export.build_matrix_from_folder(spark, data_dir)
    export.publish_matrix(spark, matrix, scratch_folder(spark, "matrix"))
    return matrix.table.long().drop(FILE_POSITION_COL)


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the matrix layout, and return each feature's name, missing rate and exported index."""
    layout = export.build_matrix_from_folder(spark, data_dir).layout
    write_layout(spark, layout, scratch_folder(spark, "layout"))
    return layout.manifest(spark)


def feature_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every exported feature across the repaid, defaulted and test cohorts."""
    return profile_cohorts(export.build_matrix_from_folder(spark, data_dir).table)


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each exported feature's predictive power for default and its train/test drift."""
    table = export.build_matrix_from_folder(spark, data_dir).table
    metrics = screen_features(table, col(SPLIT_COL) == "train", col(TARGET_COL) == 1)
    named_metrics = table.with_names(metrics, "feature_index")
    return named_metrics.select("feature_index", "feature", *metrics.columns[1:])


def redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matrices without near-duplicate features, and return the correlated pairs."""
    table = export.build_matrix_from_folder(spark, data_dir).table
    return export.publish_without_redundancy(
        spark, table, scratch_folder(spark, "lean-matrix")
    )


def sparse_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the numeric application features as sparse text, and return the lines."""
    features = select_numeric_features(load_applications(spark, data_dir))
    lines = export.export_applications(
        spark, features, scratch_folder(spark, "application-lines")
    )
    return lines.select(SPLIT_COL, ROW_POSITION_COL, APPLICANT_ID_COL, "line")


def sparse_text_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write card records as ``<card>,<index>=<value>,...``, and return the lines."""
    cards = load_table(spark, data_dir, CREDIT_CARD)
    numeric_cols = numeric_columns(
        cards, (CONTRACT_ID_COL, APPLICANT_ID_COL, MONTH_COL)
    )
    table = FeatureTable.from_columns(cards, [CONTRACT_ID_COL, MONTH_COL], numeric_cols)
    output_dir = scratch_folder(spark, "card-lines")
    return export.export_table(
        spark, table, output_dir, CONTRACT_ID_COL, SparseFormat(",", "=")
    )


def sparse_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the numeric columns of previous applications to row-major sparse matrix entries."""
    previous = replace_nan_with_null(load_table(spark, data_dir, PREVIOUS))
    numeric_cols = numeric_columns(previous, (CONTRACT_ID_COL, APPLICANT_ID_COL))
    return to_row_major_entries(
        FeatureTable.from_columns(previous, [CONTRACT_ID_COL], numeric_cols),
        CONTRACT_ID_COL,
    )


def submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the external model's scores keyed by test applicant ID, and return the pairs."""
    paths = resolve_table_paths(spark, data_dir, [TEST, PREDICTION_LINES])
    output_dir = scratch_folder(spark, "submissions")
    return publish_submission(
        spark, paths[TEST], paths[PREDICTION_LINES], output_dir
    ).pairs
