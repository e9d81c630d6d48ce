"""Loan-level features for bureau loans (loans at other lenders), mostly per-applicant statistics.

Every ``with_...`` step takes and returns the loans grouped by applicant. Chained steps share a
single shuffle, except for applicants whose ids are hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from riskloom.functions.arithmetic import ratio
from riskloom.functions.columns import column
from riskloom.functions.flags import future_end_flag, open_flag
from riskloom.functions.missing import nan_to_null, null_to_zero
from riskloom.operators.combine import join_summaries
from riskloom.operators.groups import SkewAwareGroups
from riskloom.operators.schema import replace_nan_with_null
from riskloom.plans.bureau_reports import summarise_status_history
from riskloom.tables import APPLICANT_ID_COL, LOAN_ID_COL

END_DAY_COL = "days_credit_enddate"
CREDIT_COL = "amt_credit_sum"
DEBT_COL = "amt_credit_sum_debt"
OVERDUE_COL = "amt_credit_sum_overdue"
EXTENSIONS_COL = "cnt_credit_prolong"

# The bureau leaves these empty when there is nothing to report, so missing means 0.
ZERO_FILL_COLUMNS = (EXTENSIONS_COL, CREDIT_COL, DEBT_COL, OVERDUE_COL)

# Derived features included in the feature matrix, in matrix order.
DERIVED_FEATURES = (
    "bureau_loan_count",
    "bureau_loan_types",
    "average_loan_type",
    "credit_active_binary",
    "active_loans_percentage_test",
    "days_diff",
    "credit_enddate_percentage",
    "days_enddate_diff",
    "debt_credit_ratio",
    "overdue_debt_ratio",
    "avg_creditdays_prolonged",
)


def clean_loans(loans: DataFrame) -> DataFrame:
    """Replace NaN with NULL, then fill missing values in ``ZERO_FILL_COLUMNS`` with 0."""
    return replace_nan_with_null(loans).withColumns(
        {name: null_to_zero(name) for name in ZERO_FILL_COLUMNS}
    )


def group_loans_by_applicant(loans: DataFrame) -> SkewAwareGroups:
    """Clean the loans and group them by applicant for the ``with_...`` steps."""
    return SkewAwareGroups.of(clean_loans(loans), APPLICANT_ID_COL)


def future_end_day() -> Column:
    """Return the loan's end day if it falls after the application date, otherwise NULL."""
    return when(future_end_flag(END_DAY_COL) == 1, col(END_DAY_COL))


def truncate_to_days(gap: Column | str) -> Column:
    """Truncate a gap to whole days, defaulting to 0 when it is missing."""
    return null_to_zero(column(gap).try_cast("long"))


def loan_flags() -> dict[str, Column]:
    """Return flags for whether a loan is open and whether it ends after the application date."""
    return {
        "credit_active_binary": open_flag("credit_active"),
        "credit_enddate_binary": future_end_flag(END_DAY_COL),
    }


def applicant_totals() -> dict[str, Column]:
    """Return per-applicant aggregate expressions for cleaned loans with ``loan_flags`` applied."""
    return {
        "bureau_loan_count": count("*"),
        "active_loans_percentage_test": avg("credit_active_binary"),
        "credit_enddate_percentage": avg("credit_enddate_binary"),
        "total_customer_credit": F.sum(CREDIT_COL),
        "total_customer_debt": F.sum(DEBT_COL),
        "total_customer_overdue": F.sum(OVERDUE_COL),
        # Despite its name, this is the mean number of extensions, not days.
        "avg_creditdays_prolonged": avg(EXTENSIONS_COL),
    }


def applicant_ratios() -> dict[str, Column]:
    """Return ratios and NaN-free totals derived from ``applicant_totals`` and ``bureau_loan_types``."""
    amount_cols = (
        "total_customer_credit",
        "total_customer_debt",
        "total_customer_overdue",
    )
    return {name: nan_to_null(name) for name in amount_cols} | {
        "average_loan_type": ratio("bureau_loan_count", "bureau_loan_types"),
        "debt_credit_ratio": ratio("total_customer_debt", "total_customer_credit"),
        "overdue_debt_ratio": ratio("total_customer_overdue", "total_customer_debt"),
    }


def with_owner_statistics(loans: SkewAwareGroups) -> SkewAwareGroups:
    """Add the loan flags and the applicant's totals, distinct loan type count and ratios.

    Spark prunes any of these columns that are not selected downstream.
    """
    return (
        loans.with_columns(loan_flags())
        .with_totals(applicant_totals(), distinct={"bureau_loan_types": "credit_type"})
        .with_columns(applicant_ratios())
    )


def with_credit_gap(loans: SkewAwareGroups) -> SkewAwareGroups:
    """Add the days between each loan and the applicant's next loan, or 0 for the latest loan."""
    with_age = loans.with_columns({"days_ago": -col("days_credit")})
    with_gaps = with_age.with_gap("days_diff", "days_ago", ties=[LOAN_ID_COL])
    return with_gaps.with_columns({"days_diff": truncate_to_days("days_diff")})


def with_end_gap(loans: SkewAwareGroups) -> SkewAwareGroups:
    """Add the days since the previous end date among the applicant's future-ending loans.

    The earliest of these loans gets 0. Loans without a future end date get NULL.
    """
    with_gaps = loans.with_gap(
        "days_enddate_diff", future_end_day(), ties=[LOAN_ID_COL]
    )
    gap = when(future_end_day().isNotNull(), truncate_to_days("days_enddate_diff"))
    return with_gaps.with_columns({"days_enddate_diff": gap})


def with_mean_end_gap(loans: SkewAwareGroups) -> SkewAwareGroups:
    """Apply ``with_end_gap`` and add the applicant's mean gap, including the initial 0."""
    return with_end_gap(loans).with_totals(
        {"avg_enddate_future": avg("days_enddate_diff")}
    )


def enrich_loans(loans: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the status history and all derived features to each loan, and drop the end day column."""
    grouped = with_end_gap(
        with_credit_gap(with_owner_statistics(group_loans_by_applicant(loans)))
    )
    history = summarise_status_history(reports)
    loan_cols = [column(name) for name in loans.columns if name != END_DAY_COL]
    enriched = join_summaries(grouped.rows(), [history], LOAN_ID_COL)
    return enriched.select(
        *loan_cols, *history.drop(LOAN_ID_COL).columns, *DERIVED_FEATURES
    )
