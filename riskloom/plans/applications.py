"""Features derived from the loan application tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from riskloom.functions.arithmetic import ratio
from riskloom.operators.combine import join_summaries, union_with_tag, filter_by_tag
from riskloom.operators.encoding import OneHotEncoder
from riskloom.operators.features import FeatureTable
from riskloom.operators.ordering import ROW_POSITION_COL, number_rows
from riskloom.operators.profiling import missing_profile
from riskloom.operators.pruning import MISSING_THRESHOLD, MissingRatePruner
from riskloom.operators.schema import (
    conform_to_schema,
    numeric_columns,
    replace_nan_with_null,
)
from riskloom.runtime import run_concurrently, create_small_dataframe
from riskloom.tables import (
    APPLICANT_ID_COL,
    FILE_POSITION_COL,
    SPLIT_COL,
    SPLITS,
    TARGET_COL,
)

# These columns are passed through with each application but never used as features.
NON_FEATURE_COLUMNS = (SPLIT_COL, APPLICANT_ID_COL, TARGET_COL, FILE_POSITION_COL)


def loan_to_income() -> Column:
    """Return the ratio of the loan annuity to total income."""
    return ratio("amt_annuity", "amt_income_total")


def union_applications(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test applications, tagged by ``split``; ``target`` is NULL for test.

    The train schema determines the columns and which of them are categorical.
    """
    return union_with_tag(
        {
            "train": train_df,
            "test": conform_to_schema(test_df, dict(train_df.drop(TARGET_COL).dtypes)),
        },
        SPLIT_COL,
    )


def get_application_split(combined_df: DataFrame, split: str) -> DataFrame:
    """Return one split of the combined applications: train with its label, or test without."""
    split_df = filter_by_tag(combined_df, SPLIT_COL, split)
    return split_df if split == "train" else split_df.drop(TARGET_COL)


def split_features(table: FeatureTable) -> dict[str, FeatureTable]:
    """Split a combined feature table into train and test tables."""
    return {
        split: table.with_frame(get_application_split(table.frame, split))
        for split in SPLITS
    }


def union_in_file_order(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union both splits, adding a per-file ``row_pos`` and a global ``stack_pos``, train first."""
    numbered_train, numbered_test = run_concurrently(
        train_df.sparkSession,
        [
            lambda: number_rows(
                replace_nan_with_null(train_df).orderBy(
                    FILE_POSITION_COL, APPLICANT_ID_COL
                )
            ),
            lambda: number_rows(
                replace_nan_with_null(test_df).orderBy(
                    FILE_POSITION_COL, APPLICANT_ID_COL
                )
            ),
        ],
    )
    offset = when(col(SPLIT_COL) == "test", numbered_train.count).otherwise(0)
    combined_df = union_applications(numbered_train.frame, numbered_test.frame)
    return combined_df.withColumn("stack_pos", offset + col(ROW_POSITION_COL))


def select_numeric_features(applications_df: DataFrame) -> FeatureTable:
    """Build a feature table from the numeric columns only."""
    numeric_cols = numeric_columns(applications_df, NON_FEATURE_COLUMNS)
    return FeatureTable.from_columns(
        replace_nan_with_null(applications_df),
        _get_passthrough_columns(applications_df),
        numeric_cols,
    )


def encode_applications(
    applications_df: DataFrame, encoder: OneHotEncoder | None = None
) -> FeatureTable:
    """Build features in order: numeric columns, ``loan_to_income``, then one-hot indicators.

    If no ``encoder`` is given, one is fitted. On combined data it is fitted on both splits, so they
    get the same features even when a category occurs in only one.
    """
    encoder = encoder or OneHotEncoder.fit(applications_df.drop(*NON_FEATURE_COLUMNS))
    enriched_df = replace_nan_with_null(applications_df).withColumn(
        "loan_to_income", loan_to_income()
    )
    return encoder.encode(
        enriched_df,
        _get_passthrough_columns(enriched_df),
        numeric_columns(enriched_df, NON_FEATURE_COLUMNS),
    )


@dataclass(frozen=True)
class PrunedApplications:
    """The pruned train and test tables, and a report with one row per evaluated column."""

    train: DataFrame
    test: DataFrame
    report: DataFrame


def prune_applications(
    train_df: DataFrame, test_df: DataFrame, threshold: float = MISSING_THRESHOLD
) -> PrunedApplications:
    """Drop from both tables the columns whose train missing rate is at least ``threshold``."""
    pruner = MissingRatePruner.fit_columns(train_df, NON_FEATURE_COLUMNS, threshold)
    decisions_df = create_small_dataframe(
        train_df.sparkSession,
        zip(pruner.names, pruner.null_shares, pruner.new_places),
        "column_name string, train_null_share double, kept_ordinal int",
    )
    report_df = join_summaries(
        decisions_df, [missing_profile(test_df)], "column_name"
    ).select(
        "column_name",
        "train_null_share",
        col("null_share").alias("test_null_share"),
        col("kept_ordinal").isNotNull().alias("kept"),
        "kept_ordinal",
    )
    return PrunedApplications(
        pruner.prune_columns(train_df), pruner.prune_columns(test_df), report_df
    )


@dataclass(frozen=True)
class ApplicationLayout:
    """The application feature layout that a model was trained on, fitted on train only."""

    types: Mapping[str, str]
    encoder: OneHotEncoder
    pruner: MissingRatePruner

    @classmethod
    def fit(
        cls, train_df: DataFrame, threshold: float = MISSING_THRESHOLD
    ) -> ApplicationLayout:
        """Fit the one-hot encoder and the missing-rate pruner."""
        encoder = OneHotEncoder.fit(train_df.drop(*NON_FEATURE_COLUMNS))
        pruner = MissingRatePruner.fit_features(
            encode_applications(train_df, encoder), threshold
        )
        return cls(dict(train_df.drop(TARGET_COL).dtypes), encoder, pruner)

    def apply(self, applications_df: DataFrame) -> FeatureTable:
        """Transform each application independently into exactly the features used in training."""
        encoded = encode_applications(
            conform_to_schema(applications_df, self.types), self.encoder
        )
        return self.pruner.prune_features(encoded)


def _get_passthrough_columns(applications_df: DataFrame) -> list[str]:
    return [name for name in NON_FEATURE_COLUMNS if name in applications_df.columns]
