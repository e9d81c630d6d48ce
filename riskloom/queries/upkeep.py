"""Table maintenance queries: upserts, incremental refreshes and backfills."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.jobs.backfill import PaymentSnapshots
from riskloom.jobs.deliveries import (
    REFRESHED_BY,
    BureauFeatureStore,
    ingest_delivery,
    merge_delivery,
)
from riskloom.jobs.incremental import MonthlyStatusStore, PaymentRollupStore
from riskloom.plans.payments import payment_summary
from riskloom.queries.inputs import load
from riskloom.runtime import run_concurrently, scratch_folder
from riskloom.sources.dataset import load_table
from riskloom.tables import (
    BUREAU,
    BUREAU_BALANCE,
    BUREAU_CSV,
    PAYMENTS,
    RECEIVED_AT_COL,
)

# Batch boundaries: each date starts a new batch.
REPORT_BATCH_STARTS = ("2024-01-01", "2025-01-01")
PAYMENT_BATCH_STARTS = ("2024-01-01", "2024-07-01", "2025-01-01")

SNAPSHOT_YEARS = range(2018, 2026)


def _batch_by_arrival_time(
    df: DataFrame, starts: tuple[str, ...]
) -> Iterator[DataFrame]:
    """Split ``df`` into consecutive, non-overlapping batches by arrival time."""
    for start, end in pairwise([None, *starts, None]):
        batch_df = (
            df.filter(f"{RECEIVED_AT_COL} >= TIMESTAMP_NTZ '{start}'") if start else df
        )
        yield (
            batch_df.filter(f"{RECEIVED_AT_COL} < TIMESTAMP_NTZ '{end}'")
            if end
            else batch_df
        )


def bureau_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bureau CSV delivery and return all loans, marked inserted, updated or kept."""
    loans, lines = load(spark, data_dir, BUREAU, BUREAU_CSV)
    return merge_delivery(spark, loans, lines, scratch_folder(spark, "bureau"))


def bureau_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored loan features from the bureau delivery and flag the affected applicants."""
    loans, lines = load(spark, data_dir, BUREAU, BUREAU_CSV)
    folder = scratch_folder(spark, "bureau-features")
    store = BureauFeatureStore(spark, f"{folder}/features")
    _, delivery = run_concurrently(
        spark,
        [
            lambda: store.initialise(loans),
            lambda: ingest_delivery(spark, lines, f"{folder}/delivery"),
        ],
    )
    store.refresh(loans, delivery, BUREAU_CSV)
    is_refreshed = col(REFRESHED_BY).eqNullSafe(BUREAU_CSV)
    return store.read().withColumn("refreshed", is_refreshed).drop(REFRESHED_BY)


def bureau_balance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches of reports and return the current status per loan and month."""
    reports = load_table(spark, data_dir, BUREAU_BALANCE)
    store = MonthlyStatusStore(spark, scratch_folder(spark, "monthly-statuses"))
    for batch_number, batch_df in enumerate(
        _batch_by_arrival_time(reports, REPORT_BATCH_STARTS)
    ):
        store.merge(batch_df, batch_number)
    return store.read()


def payments_rollup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge four batches of payments and return each applicant's statistics."""
    payments = load_table(spark, data_dir, PAYMENTS)
    store = PaymentRollupStore(
        spark, scratch_folder(spark, "payments"), payment_summary(payments)
    )
    for batch_number, batch_df in enumerate(
        _batch_by_arrival_time(payments, PAYMENT_BATCH_STARTS)
    ):
        store.merge(batch_df, batch_number)
    return store.read()


def payments_rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each applicant's payment features as of the start of each year, 2018 to 2025."""
    snapshots = PaymentSnapshots(spark, scratch_folder(spark, "payment-snapshots"))
    snapshots.backfill(load_table(spark, data_dir, PAYMENTS), SNAPSHOT_YEARS)
    return snapshots.read(SNAPSHOT_YEARS)
