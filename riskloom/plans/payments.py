"""Features from instalment payments, the largest history table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when

from riskloom.functions.arithmetic import mean, ratio, share, total
from riskloom.functions.missing import nan_to_null, null_to_zero
from riskloom.operators.aggregate import (
    MAX,
    MIN,
    ROW_COUNT_COL,
    SUM,
    SummaryStats,
    roll_up,
    aggregate_with_distinct_counts,
)
from riskloom.operators.combine import join_summaries
from riskloom.operators.groups import SkewAwareGroups
from riskloom.operators.schema import numeric_columns, replace_nan_with_null
from riskloom.tables import APPLICANT_ID_COL, CONTRACT_ID_COL

INSTALMENT_COL = "num_instalment_number"
DAY_DUE_COL = "days_instalment"
DAY_PAID_COL = "days_entry_payment"
AMOUNT_DUE_COL = "amt_instalment"
AMOUNT_PAID_COL = "amt_payment"


def payment_summary(payments: DataFrame) -> SummaryStats:
    """Define the mean, max and min of each numeric column, omitting the mean for the contract id."""
    numeric_cols = numeric_columns(payments, [APPLICANT_ID_COL])
    return SummaryStats(
        [name for name in numeric_cols if name != CONTRACT_ID_COL],
        numeric_cols,
        numeric_cols,
    )


def roll_up_payments(payments: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and the ``payment_summary`` per applicant. Supports streaming input."""
    aggregates = {ROW_COUNT_COL: count("*")} | payment_summary(payments).aggregates()
    return roll_up(replace_nan_with_null(payments), APPLICANT_ID_COL, aggregates)


def summarise_payment_behaviour(payments: DataFrame) -> DataFrame:
    """Summarise late payments and underpayments per applicant. Early payments count as 0 days late."""
    delay = col(DAY_PAID_COL) - col(DAY_DUE_COL)
    days_late = when(delay < 0, 0).otherwise(delay)
    return roll_up(
        replace_nan_with_null(payments),
        APPLICANT_ID_COL,
        {
            ROW_COUNT_COL: count("*"),
            "n_unpaid": count("*") - count(AMOUNT_PAID_COL),
            "late_share": share(days_late > 0),
            "mean_days_late": mean(days_late),
            "max_days_late": F.max(days_late),
            "short_share": share(col(AMOUNT_PAID_COL) < col(AMOUNT_DUE_COL)),
            "paid_ratio": ratio(total(AMOUNT_PAID_COL), total(AMOUNT_DUE_COL)),
        },
    )


def roll_up_by_contract(payments: DataFrame, previous: DataFrame) -> DataFrame:
    """Aggregate payments by contract, then applicant, weighting contracts equally regardless of length."""
    contract_stats = aggregate_with_distinct_counts(
        replace_nan_with_null(payments),
        [APPLICANT_ID_COL, CONTRACT_ID_COL],
        {
            "paid": (SUM, null_to_zero(AMOUNT_PAID_COL)),
            "first_due": (MIN, col(DAY_DUE_COL)),
            "last_due": (MAX, col(DAY_DUE_COL)),
        },
        distinct={"instalments": INSTALMENT_COL, "versions": "num_instalment_version"},
    )
    credit_amounts = replace_nan_with_null(previous).select(
        CONTRACT_ID_COL, "amt_credit", lit(True).alias("known")
    )
    paid_to_credit = when(col("amt_credit") > 0, try_divide("paid", "amt_credit"))
    # Both sides of this join are shuffled, which lets adaptive query execution split the skewed
    # partition caused by a placeholder contract id that many applicants share.
    return roll_up(
        join_summaries(contract_stats, [credit_amounts], CONTRACT_ID_COL),
        APPLICANT_ID_COL,
        {
            "n_contracts": count("*"),
            "n_unknown_contracts": count("*") - count("known"),
            "mean_instalments": mean("instalments"),
            "max_versions": F.max("versions"),
            "mean_paid": mean("paid"),
            "mean_span_days": mean(col("last_due") - col("first_due")),
            "mean_paid_to_credit": mean(paid_to_credit),
        },
    )


def compute_payment_gaps(payments: DataFrame) -> DataFrame:
    """Number each applicant's payments by date (``seq``) and add the days since the previous one."""
    by_applicant = SkewAwareGroups.of(
        payments.select(
            APPLICANT_ID_COL, CONTRACT_ID_COL, INSTALMENT_COL, DAY_PAID_COL
        ),
        APPLICANT_ID_COL,
    )
    with_gaps = by_applicant.with_gap(
        "gap_days", DAY_PAID_COL, ties=[CONTRACT_ID_COL, INSTALMENT_COL], rank="seq"
    )
    return with_gaps.rows().select(
        APPLICANT_ID_COL,
        "seq",
        CONTRACT_ID_COL,
        INSTALMENT_COL,
        DAY_PAID_COL,
        "gap_days",
    )


def with_applicant_statistics(payments: DataFrame) -> DataFrame:
    """Add the applicant's counts, total and mean to each payment, plus its ratio to that mean.

    Payments with a NULL applicant id are retained, with NULL in all the added columns.
    """
    cleaned = replace_nan_with_null(
        payments.select(
            CONTRACT_ID_COL, APPLICANT_ID_COL, INSTALMENT_COL, AMOUNT_PAID_COL
        )
    )
    aggregates = {
        "n_payments": count(AMOUNT_PAID_COL),
        "total_paid": F.sum(null_to_zero(AMOUNT_PAID_COL)),
        "mean_paid": avg(AMOUNT_PAID_COL),
    }
    by_applicant = SkewAwareGroups.of(cleaned, APPLICANT_ID_COL).with_totals(
        aggregates, distinct={"n_contracts": CONTRACT_ID_COL}
    )
    null_key_rows = cleaned.filter(col(APPLICANT_ID_COL).isNull())
    all_payments = by_applicant.rows().unionByName(
        null_key_rows, allowMissingColumns=True
    )
    return all_payments.select(
        *cleaned.columns,
        "n_payments",
        "n_contracts",
        nan_to_null("total_paid").alias("total_paid"),
        nan_to_null("mean_paid").alias("mean_paid"),
        ratio(AMOUNT_PAID_COL, "mean_paid").alias("payment_to_mean"),
    )
