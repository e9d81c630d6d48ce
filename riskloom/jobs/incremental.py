"""Persisted aggregates that are updated incrementally, without rereading earlier batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.functions.columns import alias_columns
from riskloom.operators.aggregate import (
    MAX,
    ROW_COUNT_COL,
    AggregateSpecs,
    SummaryStats,
    merge_batch_aggregates,
    build_partial_aggregates,
    roll_up,
)
from riskloom.operators.schema import replace_nan_with_null
from riskloom.plans.bureau_reports import report_aggregate_specs
from riskloom.runtime import stage
from riskloom.sources.keyed_table import BatchId, KeyedTable
from riskloom.tables import APPLICANT_ID_COL, LOAN_ID_COL, MONTH_COL


def _upsert_batch(
    table: KeyedTable, batch_df: DataFrame, agg_specs: AggregateSpecs, batch_number: int
) -> None:
    """Aggregate a batch by key, merge it with the stored aggregates and upsert the result."""
    batch_id = BatchId(f"batch {batch_number}")
    if table.has_applied(batch_id):
        return
    changes = roll_up(batch_df, table.keys, build_partial_aggregates(agg_specs))
    if table.exists():
        changes = stage(changes)
        changes = merge_batch_aggregates(
            table.read(wanted=changes), changes, table.keys, agg_specs
        )
    table.upsert(changes, batch_id)


class PaymentRollupStore:
    """Per-applicant payment statistics. Stores sums and counts so that means stay exact."""

    def __init__(self, spark: SparkSession, path: str, summary: SummaryStats) -> None:
        self._table = KeyedTable(spark, path, [APPLICANT_ID_COL])
        self._summary = summary

    def merge(self, payments: DataFrame, batch_number: int) -> None:
        """Merge a payment batch unless already applied. Batches may arrive out of order."""
        agg_specs = {**self._summary.folds(), "last_batch": (MAX, lit(batch_number))}
        _upsert_batch(
            self._table, replace_nan_with_null(payments), agg_specs, batch_number
        )

    def read(self) -> DataFrame:
        """Return each applicant's ``n_rows``, statistics and the ``last_batch`` they appear in."""
        stat_cols = alias_columns(self._summary.finished())
        return self._table.read().select(
            APPLICANT_ID_COL, ROW_COUNT_COL, "last_batch", *stat_cols
        )


class MonthlyStatusStore:
    """Current status per external loan and month, resolved from duplicate and corrected reports."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, [LOAN_ID_COL, MONTH_COL])

    def merge(self, reports: DataFrame, batch_number: int) -> None:
        """Merge a report batch unless already applied. Batches may arrive out of order."""
        _upsert_batch(self._table, reports, report_aggregate_specs(), batch_number)

    def read(self) -> DataFrame:
        """Return the current status per loan and month.

        Includes the arrival times of the current report and the first report.
        """
        return self._table.read().select(
            LOAN_ID_COL,
            MONTH_COL,
            "standing.status",
            "standing.received_at",
            "first_received_at",
        )
