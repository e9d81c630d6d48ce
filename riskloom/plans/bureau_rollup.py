"""Applicant-level aggregates of bureau loans (loans at other lenders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, floor, lag

from riskloom.functions.arithmetic import mean, ratio, total
from riskloom.functions.columns import quoted
from riskloom.functions.flags import ends_in_future, open_flag
from riskloom.functions.missing import null_to_zero
from riskloom.operators.aggregate import roll_up
from riskloom.operators.combine import join_summaries
from riskloom.operators.encoding import SHARES_COL, OneHotEncoder
from riskloom.operators.features import FEATURES_COL, FeatureTable, feature_array
from riskloom.operators.schema import numeric_columns
from riskloom.plans.bureau_loans import (
    CREDIT_COL,
    DEBT_COL,
    DERIVED_FEATURES,
    END_DAY_COL,
    clean_loans,
    loan_flags,
    applicant_ratios,
    applicant_totals,
    truncate_to_days,
)
from riskloom.plans.bureau_reports import summarise_status_history
from riskloom.tables import APPLICANT_ID_COL, LOAN_ID_COL, SPLIT_COL, TARGET_COL


def roll_up_loans(
    loans: DataFrame, reports: DataFrame, encoder: OneHotEncoder | None = None
) -> FeatureTable:
    """Compute ``enrich_loans`` feature means, category shares and ``buro_count`` per applicant.

    The enriched loans are never built. An applicant-level statistic is constant across that
    applicant's loans, so it equals its own mean, and the gaps between opening days sum to the range
    of those days. This leaves plain aggregates, which need no skew handling.
    """
    encoder = encoder or OneHotEncoder.fit(loans)
    history = summarise_status_history(reports)
    numeric_cols = (
        numeric_columns(loans, (LOAN_ID_COL, APPLICANT_ID_COL, END_DAY_COL))
        + history.drop(LOAN_ID_COL).columns
    )
    aggregates = {
        **{name: mean(name) for name in (*numeric_cols, "credit_active_binary")},
        **applicant_totals(),
        "days_diff": null_to_zero(F.max("days_credit") - F.min("days_credit"))
        / count("*"),
    }
    loans_with_history = join_summaries(
        clean_loans(loans).withColumns(loan_flags()), [history], LOAN_ID_COL
    )
    aggregated = (
        encoder.roll_up(loans_with_history, APPLICANT_ID_COL, aggregates)
        .withColumn("bureau_loan_types", encoder.levels_seen("credit_type"))
        .withColumns(applicant_ratios())
        .join(_compute_mean_end_gap(loans), APPLICANT_ID_COL, "left")
    )
    mean_cols = [*numeric_cols, *DERIVED_FEATURES]
    feature_values = concat(
        feature_array(map(quoted, mean_cols)),
        SHARES_COL,
        feature_array(["bureau_loan_count"]),
    )
    feature_names = [*mean_cols, *encoder.names, "buro_count"]
    features = aggregated.select(
        APPLICANT_ID_COL, feature_values.alias(FEATURES_COL), *encoder.run_columns
    )
    return FeatureTable(features, feature_names)


def _compute_mean_end_gap(loans: DataFrame) -> DataFrame:
    """Compute the mean ``days_enddate_diff`` per applicant with future-ending loans.

    These gaps are truncated to whole days, so they don't sum to a range. Gaps within a day are 0,
    however, so the window needs only one row per day regardless of the applicant's loan count.
    """
    future_ending_loans = loans.filter(ends_in_future(END_DAY_COL)).withColumn(
        "day", floor(END_DAY_COL)
    )
    daily_stats = roll_up(
        future_ending_loans,
        [APPLICANT_ID_COL, "day"],
        {"first": F.min(END_DAY_COL), "last": F.max(END_DAY_COL), "loans": count("*")},
    )
    previous_end = lag("last").over(Window.partitionBy(APPLICANT_ID_COL).orderBy("day"))
    gaps = daily_stats.withColumn(
        "gap", truncate_to_days(col("first") - previous_end).cast("double")
    )
    return roll_up(
        gaps, APPLICANT_ID_COL, {"days_enddate_diff": F.sum("gap") / F.sum("loans")}
    )


def compute_credit_exposure(loans: DataFrame) -> DataFrame:
    """Compute ``loan_count``, ``active_share``, total debt and credit, and their ratio per applicant."""
    return roll_up(
        clean_loans(loans),
        APPLICANT_ID_COL,
        {
            "loan_count": count("*"),
            "active_share": avg(open_flag("credit_active")),
            "total_debt": total(DEBT_COL),
            "total_credit": total(CREDIT_COL),
            "debt_credit_ratio": ratio(total(DEBT_COL), total(CREDIT_COL)),
        },
    )


def compute_debt_ratios(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute bureau debt-to-credit and debt-to-income ratios for each train and test application."""
    return join_summaries(
        applications, [compute_credit_exposure(loans)], APPLICANT_ID_COL
    ).select(
        SPLIT_COL,
        APPLICANT_ID_COL,
        TARGET_COL,
        "total_debt",
        "total_credit",
        "debt_credit_ratio",
        ratio("total_debt", "amt_income_total").alias("debt_to_income"),
    )
