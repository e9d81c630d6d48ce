"""Queries on internal credit history: previous applications, monthly balances and payments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.missing import to_category_string
from riskloom.operators.aggregate import ROW_COUNT_COL
from riskloom.operators.combine import union_with_tag
from riskloom.operators.encoding import OneHotEncoder, OrdinalEncoder
from riskloom.operators.schema import numeric_columns
from riskloom.plans import balances, payments
from riskloom.plans.previous import pivot_decisions, roll_up_previous
from riskloom.queries.inputs import load
from riskloom.runtime import run_concurrently
from riskloom.sources.dataset import load_table
from riskloom.tables import (
    APPLICANT_ID_COL,
    CONTRACT_ID_COL,
    CONTRACT_STATUS_COL,
    CREDIT_CARD,
    MONTH_COL,
    PAYMENTS,
    POS_CASH,
    PREVIOUS,
)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each previous application's active one-hot indicators and their column positions."""
    previous = load_table(spark, data_dir, PREVIOUS)
    ordinal = col("place") + len(numeric_columns(previous))
    indicators = OneHotEncoder.fit(previous).indicators(previous, [CONTRACT_ID_COL])
    return indicators.select(
        CONTRACT_ID_COL, ordinal.alias("ordinal"), col("feature").alias("indicator")
    )


def previous_application_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix's previous application features, one row per applicant and feature."""
    return roll_up_previous(load_table(spark, data_dir, PREVIOUS)).long("ordinal")


def previous_decision_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each applicant's previous applications by decision, with amounts and recency."""
    return pivot_decisions(load_table(spark, data_dir, PREVIOUS))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the status of monthly POS/cash and card records, with one encoder per table."""

    def encode_status(name: str) -> DataFrame:
        df = load_table(spark, data_dir, name)
        encoded_df = OrdinalEncoder.fit(df, CONTRACT_STATUS_COL).encode(
            df, "status_code"
        )
        status_text = to_category_string(CONTRACT_STATUS_COL).alias("status_text")
        return encoded_df.select(
            CONTRACT_ID_COL, APPLICANT_ID_COL, MONTH_COL, status_text, "status_code"
        )

    table_names = (POS_CASH, CREDIT_CARD)
    tables = run_concurrently(
        spark, (partial(encode_status, name) for name in table_names)
    )
    return union_with_tag(dict(zip(table_names, tables)), "table_name")


def pos_cash_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate POS/cash records per applicant: means, status count and maximum status code."""
    return balances.roll_up_balances(load_table(spark, data_dir, POS_CASH))


def credit_card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate card records per applicant: means, status count and maximum status code."""
    return balances.roll_up_balances(load_table(spark, data_dir, CREDIT_CARD))


def pos_recent_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's POS/cash loans over the last 3, 6, 12 and 24 months."""
    return balances.roll_up_by_horizon(load_table(spark, data_dir, POS_CASH))


def card_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's credit card utilisation."""
    return balances.compute_credit_utilisation(load_table(spark, data_dir, CREDIT_CARD))


def payments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and minimum of every payment column per applicant."""
    return payments.roll_up_payments(load_table(spark, data_dir, PAYMENTS)).drop(
        ROW_COUNT_COL
    )


def payment_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each applicant's late payments and underpayments."""
    return payments.summarise_payment_behaviour(load_table(spark, data_dir, PAYMENTS))


def contract_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by contract and then by applicant, so long contracts don't dominate."""
    return payments.roll_up_by_contract(*load(spark, data_dir, PAYMENTS, PREVIOUS))


def payment_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's full ordered payment history with the days between payments."""
    return payments.compute_payment_gaps(load_table(spark, data_dir, PAYMENTS))


def payment_group_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with the applicant-level counts, total and mean."""
    return payments.with_applicant_statistics(load_table(spark, data_dir, PAYMENTS))
