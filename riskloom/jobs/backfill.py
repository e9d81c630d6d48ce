"""Point-in-time snapshots of payment features at the start of past years, for backtesting."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.operators.aggregate import (
    ROW_COUNT_COL,
    SummaryStats,
    build_merge_aggregates,
    build_partial_aggregates,
    roll_up,
)
from riskloom.operators.combine import union_with_tag
from riskloom.operators.schema import replace_nan_with_null
from riskloom.plans.payments import DAY_PAID_COL, AMOUNT_DUE_COL, AMOUNT_PAID_COL
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.sources.versions import VersionedFolder
from riskloom.tables import APPLICANT_ID_COL, RECEIVED_AT_COL

SNAPSHOT_YEAR = "snapshot_year"

_SUMMARY = SummaryStats(
    means=[AMOUNT_DUE_COL, AMOUNT_PAID_COL],
    maxima=[AMOUNT_PAID_COL, DAY_PAID_COL],
    minima=[AMOUNT_PAID_COL],
)
_FEATURES = (
    f"mean_{AMOUNT_DUE_COL}",
    f"mean_{AMOUNT_PAID_COL}",
    f"max_{AMOUNT_PAID_COL}",
    f"min_{AMOUNT_PAID_COL}",
    f"max_{DAY_PAID_COL}",
)


class PaymentSnapshots:
    """Snapshots partitioned by year, each covering payments received before 1 January that year."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def backfill(
        self,
        payments: DataFrame,
        years: Sequence[int],
        rebuild_years: Collection[int] = (),
    ) -> list[int]:
        """Build the ``years`` that are unpublished or in ``rebuild_years``, and return those years.

        Payments are scanned once and pre-aggregated by applicant and year received. Each snapshot
        is merged from these partial aggregates and published independently.
        """
        pending_years = [
            y
            for y in years
            if y in rebuild_years or not self._folder(y).latest().folders
        ]
        if not pending_years:
            return []
        agg_specs = _SUMMARY.folds()
        received_payments = payments.filter(
            f"{RECEIVED_AT_COL} < TIMESTAMP_NTZ '{max(pending_years)}-01-01'"
        )
        payments_with_year = replace_nan_with_null(received_payments).withColumn(
            "arrived", F.year(RECEIVED_AT_COL)
        )
        partial_aggs = checkpoint(
            roll_up(
                payments_with_year,
                [APPLICANT_ID_COL, "arrived"],
                build_partial_aggregates(agg_specs),
            )
        )
        merge_exprs = build_merge_aggregates(agg_specs)
        final_exprs = _SUMMARY.finished()

        def build_snapshot(year: int) -> None:
            merged_aggs = roll_up(
                partial_aggs.filter(col("arrived") < year),
                APPLICANT_ID_COL,
                merge_exprs,
            )
            snapshot = merged_aggs.withColumns(final_exprs).select(
                APPLICANT_ID_COL, ROW_COUNT_COL, *_FEATURES
            )
            with self._folder(year).publish() as folder:
                snapshot.write.parquet(folder)

        run_concurrently(
            self._spark, (partial(build_snapshot, year) for year in pending_years)
        )
        return pending_years

    def read(self, years: Sequence[int]) -> DataFrame:
        """Read and union the snapshots for the given years, adding a ``snapshot_year`` column."""

        def read_snapshot(year: int) -> DataFrame:
            return self._spark.read.parquet(self._folder(year).current())

        snapshots = run_concurrently(
            self._spark, (partial(read_snapshot, year) for year in years)
        )
        return union_with_tag(dict(zip(years, snapshots)), SNAPSHOT_YEAR)

    def _folder(self, year: int) -> VersionedFolder:
        return VersionedFolder(self._spark, f"{self._path}/{SNAPSHOT_YEAR}={year}")
