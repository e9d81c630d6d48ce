"""Queries on bureau loans (loans from other lenders) and their monthly status reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.aggregate import value_counts
from riskloom.operators.combine import join_summaries
from riskloom.operators.groups import SkewAwareGroups
from riskloom.plans import bureau_loans as loans
from riskloom.plans.applications import union_applications
from riskloom.plans.bureau_reports import (
    profile_arrears,
    summarise_status_history,
    compute_status_transitions,
)
from riskloom.plans.bureau_rollup import compute_debt_ratios, roll_up_loans
from riskloom.queries.inputs import load
from riskloom.sources.dataset import load_table
from riskloom.tables import (
    APPLICANT_ID_COL,
    BUREAU,
    BUREAU_BALANCE,
    LOAN_ID_COL,
    TEST,
    TRAIN,
)


def _compute_loan_features(
    spark: SparkSession,
    data_dir: str,
    step: Callable[[SkewAwareGroups], SkewAwareGroups],
    *columns: str,
) -> DataFrame:
    grouped = loans.group_loans_by_applicant(load_table(spark, data_dir, BUREAU))
    return step(grouped).rows().select(LOAN_ID_COL, APPLICANT_ID_COL, *columns)


def bureau_loan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan with the applicant's loan count, loan type count and loans per type."""
    columns = ("bureau_loan_count", "bureau_loan_types", "average_loan_type")
    return _compute_loan_features(
        spark, data_dir, loans.with_owner_statistics, *columns
    )


def bureau_active_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each loan as open or closed and add the applicant's fraction of open loans."""
    columns = ("credit_active_binary", "active_loans_percentage_test")
    return _compute_loan_features(
        spark, data_dir, loans.with_owner_statistics, *columns
    )


def bureau_credit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's age in days and the days until the applicant's next loan."""
    return _compute_loan_features(
        spark, data_dir, loans.with_credit_gap, "days_ago", "days_diff"
    )


def bureau_future_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loans ending after the application date and add their fraction per applicant."""
    columns = ("credit_enddate_binary", "credit_enddate_percentage")
    return _compute_loan_features(
        spark, data_dir, loans.with_owner_statistics, *columns
    )


def bureau_enddate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each future loan end date and the applicant's previous one."""
    return _compute_loan_features(
        spark, data_dir, loans.with_end_gap, "days_enddate_diff"
    )


def bureau_avg_enddate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan with the applicant's mean gap between future end dates."""
    return _compute_loan_features(
        spark, data_dir, loans.with_mean_end_gap, "avg_enddate_future"
    )


def bureau_debt_credit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan with the applicant's debt-to-credit ratio across bureau loans."""
    columns = ("total_customer_debt", "total_customer_credit", "debt_credit_ratio")
    return _compute_loan_features(
        spark, data_dir, loans.with_owner_statistics, *columns
    )


def bureau_overdue_debt_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan with the applicant's overdue-to-debt ratio across bureau loans."""
    columns = ("total_customer_overdue", "total_customer_debt", "overdue_debt_ratio")
    return _compute_loan_features(
        spark, data_dir, loans.with_owner_statistics, *columns
    )


def bureau_avg_prolonged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's extension count and the mean across the applicant's loans."""
    columns = (loans.EXTENSIONS_COL, "avg_creditdays_prolonged")
    return _compute_loan_features(
        spark, data_dir, loans.with_owner_statistics, *columns
    )


def bureau_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's month count per status, total month count, and first and last month."""
    bureau, reports = load(spark, data_dir, BUREAU, BUREAU_BALANCE)
    return join_summaries(
        bureau.select(LOAN_ID_COL, APPLICANT_ID_COL),
        [summarise_status_history(reports)],
        LOAN_ID_COL,
    )


def bureau_enriched_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each loan with its status history and all derived features."""
    return loans.enrich_loans(*load(spark, data_dir, BUREAU, BUREAU_BALANCE))


def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix's bureau loan features, one row per applicant and feature."""
    return roll_up_loans(*load(spark, data_dir, BUREAU, BUREAU_BALANCE)).long("ordinal")


def applicant_debt_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's debt-to-credit and debt-to-income ratios from bureau loans."""
    train, test, bureau = load(spark, data_dir, TRAIN, TEST, BUREAU)
    return compute_debt_ratios(union_applications(train, test), bureau)


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each loan's reports by raw status value, including unrecognised spellings."""
    return value_counts(
        load_table(spark, data_dir, BUREAU_BALANCE), LOAN_ID_COL, "status"
    )


def bureau_arrears_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the severity, frequency and recency of each applicant's bureau loan arrears."""
    return profile_arrears(*load(spark, data_dir, BUREAU, BUREAU_BALANCE))


def bureau_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute roll rates: how often loans transition from one monthly status to another."""
    return compute_status_transitions(load_table(spark, data_dir, BUREAU_BALANCE))
