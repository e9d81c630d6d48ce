"""Features from an applicant's previous applications to this lender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, when

from riskloom.functions.arithmetic import mean
from riskloom.operators.aggregate import pivot_counts, roll_up
from riskloom.operators.encoding import SHARES_COL, OneHotEncoder
from riskloom.operators.features import FEATURES_COL, FeatureTable
from riskloom.operators.schema import numeric_columns, replace_nan_with_null
from riskloom.tables import APPLICANT_ID_COL, CONTRACT_ID_COL, CONTRACT_STATUS_COL

# Possible application outcomes.
DECISIONS = ("Approved", "Declined", "Withdrawn", "Lapsed")


def roll_up_previous(
    previous: DataFrame, encoder: OneHotEncoder | None = None
) -> FeatureTable:
    """Compute numeric means, category shares and the application count (``nb_app``) per applicant."""
    encoder = encoder or OneHotEncoder.fit(previous)
    numeric_cols = numeric_columns(previous, (CONTRACT_ID_COL, APPLICANT_ID_COL))
    aggregates = {"means": array(*map(mean, numeric_cols)), "count": array(count("*"))}
    aggregated = encoder.roll_up(
        replace_nan_with_null(previous), APPLICANT_ID_COL, aggregates
    )
    feature_values = concat("means", SHARES_COL, "count").alias(FEATURES_COL)
    feature_names = [*numeric_cols, *encoder.names, "nb_app"]
    return FeatureTable(
        aggregated.select(APPLICANT_ID_COL, feature_values, *encoder.run_columns),
        feature_names,
    )


def pivot_decisions(previous: DataFrame) -> DataFrame:
    """Compute decision counts per applicant, plus mean amount and recency of approvals and declines."""

    def when_decision(decision: str, col_name: str) -> Column:
        return when(col(CONTRACT_STATUS_COL) == decision, col(col_name))

    return roll_up(
        replace_nan_with_null(previous),
        APPLICANT_ID_COL,
        {
            "nb_app": count("*"),
            **pivot_counts(CONTRACT_STATUS_COL, DECISIONS, "n_"),
            "approved_mean_application": mean(
                when_decision("Approved", "amt_application")
            ),
            "declined_mean_application": mean(
                when_decision("Declined", "amt_application")
            ),
            "approved_last_day": F.max(when_decision("Approved", "days_decision")),
            "declined_last_day": F.max(when_decision("Declined", "days_decision")),
        },
    )
