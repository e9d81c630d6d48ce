"""Output tables of the streaming jobs after replaying all historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import scratch_folder
from riskloom.sources.dataset import load_table, load_tables
from riskloom.streaming import features
from riskloom.streaming.arrivals import replay_history
from riskloom.tables import (
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_CARD,
    RAW_FILE_SCHEMAS,
    PAYMENTS,
    PREVIOUS,
    TEST,
)

# The monitor has one state key per calendar month, regardless of data volume. The other jobs use
# the session's shuffle partition count for their state stores.
MONITOR_STATE_PARTITIONS = 2


def _replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    history = load_table(spark, data_dir, name)
    return replay_history(
        history, scratch_folder(spark, "landing"), RAW_FILE_SCHEMAS.get(name)
    )


def stream_payments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's payment means, maxima and minima, updated per micro-batch."""
    payments = _replay_table(spark, data_dir, PAYMENTS)
    job = features.payments_rollup_job(payments, scratch_folder(spark, "payments"))
    return job.catch_up()


def stream_bureau_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported loan's status summary, updated per micro-batch."""
    reports = _replay_table(spark, data_dir, BUREAU_BALANCE)
    loans = load_table(spark, data_dir, BUREAU)
    job = features.status_history_job(reports, loans, scratch_folder(spark, "statuses"))
    return job.catch_up()


def stream_card_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's latest balance and status count, handling out-of-order records."""
    cards = _replay_table(spark, data_dir, CREDIT_CARD)
    job = features.card_state_job(cards, scratch_folder(spark, "cards"))
    return job.catch_up()


def stream_missing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card column's missing rate per arrival month, flagging excessive rates."""
    cards = _replay_table(spark, data_dir, CREDIT_CARD)
    job = features.missing_monitor_job(cards, scratch_folder(spark, "missing"))
    return job.catch_up(MONITOR_STATE_PARTITIONS)


def stream_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each test application with ratio and history features as it arrives."""
    applications = _replay_table(spark, data_dir, TEST)
    history_tables = load_tables(spark, data_dir, [PREVIOUS, BUREAU, PAYMENTS])
    folder = scratch_folder(spark, "applications")
    return features.application_features_job(
        applications, history_tables, folder
    ).catch_up()
