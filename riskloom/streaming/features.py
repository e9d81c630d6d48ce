"""Streaming feature jobs. Each applies the same plan as its batch counterpart."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.aggregate import roll_up
from riskloom.operators.combine import join_summaries
from riskloom.operators.pruning import MISSING_THRESHOLD
from riskloom.plans.applications import loan_to_income
from riskloom.plans.balances import get_latest_card_state
from riskloom.plans.bureau_reports import summarise_status_history
from riskloom.plans.bureau_rollup import compute_credit_exposure
from riskloom.plans.diagnostics import compute_monthly_missing_rates
from riskloom.plans.payments import roll_up_payments
from riskloom.runtime import settings
from riskloom.streaming.sinks import AppendSink, UpsertSink
from riskloom.tables import (
    APPLICANT_ID_COL,
    BUREAU,
    CONTRACT_ID_COL,
    LOAN_ID_COL,
    PAYMENTS,
    PREVIOUS,
    Tables,
)

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Keys are never evicted, so the state store must be able to grow beyond available memory.
_ROCKSDB_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serialise query startup so no job mistakes another's temporary overrides for the session config.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame and the sink table it writes to.

    The state configuration is fixed on the first start. It uses RocksDB unless the session sets
    another provider, with ``state_partitions`` partitions (by default, the session's shuffle
    partition count).

    ``lookups`` are the static sides of stream-static joins, partitioned by join key. They are
    cached while the job runs to avoid recomputing and reshuffling them in every micro-batch.
    """

    results: DataFrame
    table: UpsertSink | AppendSink
    lookups: Sequence[DataFrame] = ()

    def start(
        self, trigger_interval: str | None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query, polling for new files every ``trigger_interval``."""
        spark = self.results.sparkSession
        for lookup_df in self.lookups:
            lookup_df.persist()
        with _query_start_lock:
            conf_overrides = (
                {}
                if spark.conf.get(STATE_STORE_SETTING, None)
                else dict(_ROCKSDB_SETTINGS)
            )
            if state_partitions:
                conf_overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
            # A streaming query copies the session config at startup.
            with settings(spark, conf_overrides):
                return self.table.follow(self.results, trigger_interval)

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all files that have arrived since the last run and return the sink table."""
        try:
            self.start(None, state_partitions).awaitTermination()
        finally:
            self.release()
        return self.table.read()

    def release(self) -> None:
        """Unpersist the cached lookup tables. Call this after stopping the query."""
        for lookup_df in self.lookups:
            lookup_df.unpersist()


def payments_rollup_job(payments: DataFrame, path: str) -> StreamingJob:
    """Build a job that upserts mean, max and min payment aggregates per applicant."""
    sink = UpsertSink(payments.sparkSession, path, [APPLICANT_ID_COL])
    return StreamingJob(roll_up_payments(payments), sink)


def status_history_job(reports: DataFrame, loans: DataFrame, path: str) -> StreamingJob:
    """Build a job that upserts a status summary for each reported loan.

    The applicant ID is left-joined from ``loans`` after aggregation, so it is looked up once per
    changed loan instead of once per report.
    """
    history_df = summarise_status_history(reports)
    owners_df = _repartition_and_sort(
        loans.select(LOAN_ID_COL, APPLICANT_ID_COL), LOAN_ID_COL
    )
    result_df = join_summaries(history_df, [owners_df], LOAN_ID_COL).select(
        LOAN_ID_COL, APPLICANT_ID_COL, *history_df.drop(LOAN_ID_COL).columns
    )
    return StreamingJob(
        result_df, UpsertSink(reports.sparkSession, path, [LOAN_ID_COL]), [owners_df]
    )


def card_state_job(cards: DataFrame, path: str) -> StreamingJob:
    """Build a job that upserts each card's latest record and distinct status count."""
    return StreamingJob(
        get_latest_card_state(cards),
        UpsertSink(cards.sparkSession, path, [CONTRACT_ID_COL]),
    )


def missing_monitor_job(
    records: DataFrame, path: str, threshold: float = MISSING_THRESHOLD
) -> StreamingJob:
    """Build a job that tracks each column's missing-value rate by arrival month."""
    sink = UpsertSink(records.sparkSession, path, ["delivery_month", "column_name"])
    return StreamingJob(compute_monthly_missing_rates(records, threshold), sink)


def application_features_job(
    applications: DataFrame, history_tables: Tables, path: str
) -> StreamingJob:
    """Build a job that appends each application's loan-to-income ratio and main history features."""
    ratio_df = applications.select(
        APPLICANT_ID_COL, loan_to_income().alias("loan_to_income")
    )
    history_features_df = _build_history_features(history_tables)
    sink = AppendSink(applications.sparkSession, path)
    return StreamingJob(
        join_summaries(ratio_df, [history_features_df], APPLICANT_ID_COL),
        sink,
        [history_features_df],
    )


def _build_history_features(history_tables: Tables) -> DataFrame:
    previous_df = roll_up(
        history_tables[PREVIOUS], APPLICANT_ID_COL, {"nb_app": count("*")}
    )
    loans_df = compute_credit_exposure(history_tables[BUREAU]).select(
        APPLICANT_ID_COL, col("loan_count").alias("buro_count"), "debt_credit_ratio"
    )
    payments_df = roll_up_payments(history_tables[PAYMENTS]).select(
        APPLICANT_ID_COL, "mean_amt_payment"
    )
    features_df = previous_df.join(loans_df, APPLICANT_ID_COL, "full").join(
        payments_df, APPLICANT_ID_COL, "full"
    )
    return _repartition_and_sort(features_df, APPLICANT_ID_COL)


def _repartition_and_sort(lookup_df: DataFrame, join_key: str) -> DataFrame:
    return lookup_df.repartition(join_key).sortWithinPartitions(join_key)
