"""Features from the credit bureau's monthly status reports on loans at other lenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lead,
    struct,
    when,
)

from riskloom.functions.missing import to_category_string, null_to_zero
from riskloom.operators.aggregate import (
    MAX,
    MIN,
    AggregateSpecs,
    build_partial_aggregates,
    pivot_counts,
    roll_up,
)
from riskloom.operators.combine import join_summaries
from riskloom.operators.groups import SkewAwareGroups
from riskloom.tables import APPLICANT_ID_COL, LOAN_ID_COL, MONTH_COL, RECEIVED_AT_COL

# 0 is current, 1 to 5 are increasingly severe arrears, C is closed and X is unknown.
STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X")
_DELINQUENCY_BUCKETS = STATUSES[:6]
_ARREARS_STATUSES = _DELINQUENCY_BUCKETS[1:]


def summarise_status_history(reports: DataFrame) -> DataFrame:
    """Compute report counts by status, the total count, and the first and last month per loan.

    Loans whose statuses are all NULL are treated as unreported and excluded.
    """
    month_aggs = {
        "months_count": count("*"),
        "months_min": F.min(MONTH_COL),
        "months_max": F.max(MONTH_COL),
    }
    aggregates = pivot_counts("status", STATUSES, "status_") | month_aggs
    summary = roll_up(
        reports, LOAN_ID_COL, aggregates | {"_with_status": count("status")}
    )
    return summary.filter("_with_status > 0").drop("_with_status")


def report_aggregate_specs() -> AggregateSpecs:
    """Return aggregate specs for the latest report and first arrival time per loan and month.

    Ties on arrival time go to the greatest status, with NULL sorting lowest. The result is
    unaffected by duplicates or processing order.
    """
    return {
        "standing": (MAX, struct(RECEIVED_AT_COL, "status")),
        "first_received_at": (MIN, col(RECEIVED_AT_COL)),
    }


def standing_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the latest for each loan and month."""
    aggregated = roll_up(
        reports,
        [LOAN_ID_COL, MONTH_COL],
        build_partial_aggregates(report_aggregate_specs()),
    )
    return aggregated.select(LOAN_ID_COL, MONTH_COL, "standing.*")


def compute_status_transitions(reports: DataFrame) -> DataFrame:
    """Compute roll rates: counts and shares of status transitions between consecutive months.

    A single sort per loan finds each month's latest report and pairs it with the next. Reports
    for hot keys, such as placeholder ids, are first deduplicated to one per month.
    """
    by_loan = SkewAwareGroups.of(
        reports.select(LOAN_ID_COL, MONTH_COL, RECEIVED_AT_COL, "status"), LOAN_ID_COL
    )
    loan_window = Window.partitionBy(LOAN_ID_COL).orderBy(
        MONTH_COL, RECEIVED_AT_COL, "status"
    )
    months_to_next = lead(MONTH_COL).over(loan_window) - col(MONTH_COL)
    status = to_category_string("status")
    transitions = (
        by_loan.thinned(standing_reports)
        .rows()
        .withColumn("step", months_to_next)
        .filter("NOT step <=> 0")
        .select(
            months_to_next.alias("step"),
            status.alias("from_status"),
            lead(status).over(loan_window).alias("to_status"),
        )
        .filter("step = 1")
    )
    counts = roll_up(
        transitions, ["from_status", "to_status"], {"n_transitions": count("*")}
    )
    from_status_total = F.sum("n_transitions").over(Window.partitionBy("from_status"))
    return counts.withColumn("share", col("n_transitions") / from_status_total)


def profile_arrears(loans: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the severity, frequency and recency of arrears per applicant with bureau loans.

    Reports are aggregated or deduplicated before joining to loans, so duplicates never reach a join.
    """
    loan_applicants = loans.select(LOAN_ID_COL, APPLICANT_ID_COL)
    status = col("status")
    bucket = when(status.isin(*_DELINQUENCY_BUCKETS), status.try_cast("int"))
    loan_stats = roll_up(
        reports, LOAN_ID_COL, {"n_reports": count("*"), "bucket": F.max(bucket)}
    )
    severity = roll_up(
        join_summaries(loan_applicants, [loan_stats], LOAN_ID_COL),
        APPLICANT_ID_COL,
        {
            "n_loans": count("*"),
            "n_reported_loans": count("n_reports"),
            "n_arrears_loans": count_if(col("bucket") > 0),
            "worst_bucket": F.max("bucket"),
        },
    )
    arrears_months = roll_up(
        reports.filter(status.isin(*_ARREARS_STATUSES))
        .select(LOAN_ID_COL, MONTH_COL)
        .distinct()
        .join(loan_applicants, LOAN_ID_COL),
        APPLICANT_ID_COL,
        {
            "n_arrears_months": count_distinct(MONTH_COL),
            "last_arrears_month": F.max(MONTH_COL),
        },
    )
    return join_summaries(severity, [arrears_months], APPLICANT_ID_COL).select(
        APPLICANT_ID_COL,
        "n_loans",
        "n_reported_loans",
        "n_arrears_loans",
        null_to_zero("n_arrears_months").alias("n_arrears_months"),
        "worst_bucket",
        "last_arrears_month",
    )
