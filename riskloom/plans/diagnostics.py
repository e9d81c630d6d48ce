"""Diagnostic reports on the predictive power and data quality of features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_format, try_divide, when

from riskloom.functions.arithmetic import finite_or_null, is_infinite, mean
from riskloom.functions.columns import column
from riskloom.operators.aggregate import ROW_COUNT_COL, roll_up
from riskloom.operators.features import FeatureTable
from riskloom.operators.profiling import missing_profile
from riskloom.operators.pruning import MISSING_THRESHOLD
from riskloom.operators.ranking import area_under_roc
from riskloom.operators.schema import category_columns
from riskloom.plans.applications import NON_FEATURE_COLUMNS, select_numeric_features
from riskloom.tables import (
    CONTRACT_ID_COL,
    MONTH_COL,
    RECEIVED_AT_COL,
    SPLIT_COL,
    TARGET_COL,
)


def compute_category_default_rates(applications: DataFrame) -> DataFrame:
    """Compute train and test application counts and the default rate for each category value."""
    category_cols = [
        column(name) for name in category_columns(applications, NON_FEATURE_COLUMNS)
    ]
    counts = roll_up(
        applications.unpivot(
            [SPLIT_COL, TARGET_COL], category_cols, "column_name", "value"
        ),
        ["column_name", "value"],
        {
            "n_train": count_if(col(SPLIT_COL) == "train"),
            "n_test": count_if(col(SPLIT_COL) == "test"),
            "n_defaults": count_if(col(TARGET_COL) == 1),
        },
    )
    return counts.withColumn("default_rate", try_divide("n_defaults", "n_train"))


def compute_column_aucs(train: DataFrame) -> DataFrame:
    """Compute each numeric application column's univariate ROC AUC, ignoring missing values."""
    numeric_features = select_numeric_features(train)
    aucs = area_under_roc(
        numeric_features.cells("place"), "place", "value", col(TARGET_COL) == 1
    )
    return numeric_features.with_names(aucs, "place", "column_name").select(
        "column_name",
        col("n_positive").alias("n_defaulted"),
        col("n_negative").alias("n_repaid"),
        "auc",
    )


def profile_cohorts(matrix: FeatureTable) -> DataFrame:
    """Profile every feature for the repaid, defaulted and test cohorts.

    Includes counts of values that the sparse export obscures: zeros, which are omitted, and actual
    -1 values, which look like missing ones. Mean, minimum and maximum use finite values only.
    """
    cohort = (
        when(col(SPLIT_COL) == "test", "test")
        .when(col(TARGET_COL) == 1, "defaulted")
        .otherwise("repaid")
    )
    value = col("value")
    finite_value = finite_or_null("value")
    aggregates = {
        ROW_COUNT_COL: count("*"),
        "n_null": count_if(value.isNull()),
        "n_infinite": count_if(is_infinite(value)),
        "n_zero": count_if(value == 0),
        "n_minus_one": count_if(value == -1),
        "mean_value": mean(finite_value),
        "min_value": F.min(finite_value),
        "max_value": F.max(finite_value),
    }
    cells = matrix.with_frame(matrix.frame.withColumn("cohort", cohort)).cells()
    cohort_stats = roll_up(cells, ["cohort", "feature_index"], aggregates)
    profile = matrix.with_names(cohort_stats, "feature_index")
    return profile.select("cohort", "feature_index", "feature", *aggregates)


def compute_monthly_missing_rates(
    records: DataFrame, threshold: float = MISSING_THRESHOLD
) -> DataFrame:
    """Compute missing rates per arrival month and column, flagging any that reach the pruning threshold.

    Supports streaming input. Record key columns are never missing and are excluded.
    """
    month = date_format(col(RECEIVED_AT_COL).cast("date"), "yyyy-MM")
    monthly_records = records.withColumn("delivery_month", month).drop(
        CONTRACT_ID_COL, MONTH_COL, RECEIVED_AT_COL
    )
    profile = missing_profile(monthly_records, by=["delivery_month"])
    return profile.withColumn("too_sparse", col("null_share") >= threshold)
