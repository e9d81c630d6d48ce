"""Data quality and profiling queries for the input tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import profiling
from riskloom.operators.combine import union_with_tag
from riskloom.operators.schema import numeric_columns
from riskloom.plans.diagnostics import (
    compute_category_default_rates,
    compute_column_aucs,
)
from riskloom.plans.integrity import (
    APPLICANT_HISTORIES,
    audit_foreign_keys,
    count_history_rows,
)
from riskloom.queries.inputs import load_applications
from riskloom.sources.dataset import load_table, load_tables
from riskloom.tables import (
    APPLICANT_ID_COL,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_CARD,
    INPUT_TABLES,
    LOAN_ID_COL,
    PAYMENTS,
    PREVIOUS,
    TEST,
    TRAIN,
)

AMOUNT_TABLES = (TRAIN, TEST, BUREAU, PREVIOUS, CREDIT_CARD, PAYMENTS)
PERCENTILES = (1, 25, 50, 75, 99)
HEAVY_HITTER_MIN_SHARE = 0.005


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    profile: Callable[[DataFrame], DataFrame],
    names: Sequence[str] = INPUT_TABLES,
) -> DataFrame:
    tables = load_tables(spark, data_dir, names)
    return union_with_tag(
        {name: profile(df) for name, df in tables.items()}, "table_name"
    )


def null_fraction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing rate of every column in every input table."""
    return _profile_tables(spark, data_dir, profiling.missing_profile)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to predict one-hot width and rollup size."""
    return _profile_tables(spark, data_dir, profiling.cardinality_profile)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of every amount column, to detect outliers that distort means."""

    def profile_amount_quantiles(df: DataFrame) -> DataFrame:
        amount_cols = [name for name in numeric_columns(df) if name.startswith("amt_")]
        return profiling.profile_quantiles(df, amount_cols, PERCENTILES)

    return _profile_tables(spark, data_dir, profile_amount_quantiles, AMOUNT_TABLES)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys (pooled accounts, placeholder IDs) with at least 0.5% of a history table."""

    def find_hot_keys(df: DataFrame) -> DataFrame:
        key_col = APPLICANT_ID_COL if APPLICANT_ID_COL in df.columns else LOAN_ID_COL
        return profiling.find_heavy_hitters(df, key_col, HEAVY_HITTER_MIN_SHARE)

    hot_keys = _profile_tables(
        spark, data_dir, find_hot_keys, (*APPLICANT_HISTORIES, BUREAU_BALANCE)
    )
    return hot_keys.withColumnRenamed("key_rows", "approx_rows")


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each foreign key's nulls, orphans, childless parents and maximum fan-out."""
    return audit_foreign_keys(load_tables(spark, data_dir))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per applicant in each of the six history tables, to find thin-file applicants."""
    return count_history_rows(load_tables(spark, data_dir))


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train and test row counts and default rate of every application category."""
    return compute_category_default_rates(load_applications(spark, data_dir))


def application_column_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric application column's univariate AUC for predicting default."""
    return compute_column_aucs(load_table(spark, data_dir, TRAIN))
