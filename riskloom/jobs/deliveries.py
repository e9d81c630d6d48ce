"""Ingest CSV deliveries of external loans: validate records, upsert loans and refresh features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from riskloom.operators.combine import join_summaries, prefilter_by_keys
from riskloom.plans.bureau_rollup import compute_credit_exposure
from riskloom.plans.deliveries import (
    upsert_loans,
    find_affected_applicants,
    validate_delivery,
)
from riskloom.runtime import BROADCAST_ROWS, stage
from riskloom.sources.keyed_table import DELETED_COL, BatchId, KeyedTable
from riskloom.sources.records import REJECT_REASON_COL
from riskloom.sources.versions import VersionedFolder
from riskloom.tables import APPLICANT_ID_COL, FILE_POSITION_COL

STORED_FEATURES = ("loan_count", "active_share", "debt_credit_ratio")
REFRESHED_BY = "refreshed_by"


@dataclass(frozen=True)
class Delivery:
    """A validated, persisted delivery. ``records`` has one row per input line, valid or not."""

    records: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Valid records, with ``file_pos`` and the typed fields."""
        return self.records.filter("outcome = 'accepted'").drop(
            "outcome", "line", REJECT_REASON_COL
        )

    @property
    def quarantined(self) -> DataFrame:
        """Rejected records, with ``file_pos``, the raw ``line`` and the ``reject_reason``."""
        rejected = self.records.filter("outcome = 'quarantined'")
        return rejected.select(FILE_POSITION_COL, "line", REJECT_REASON_COL)


def ingest_delivery(
    spark: SparkSession, lines: DataFrame, output_folder: str
) -> Delivery:
    """Publish valid lines as typed records, and invalid ones with their raw text and reject reason.

    Both are written to one table, in the ``outcome=accepted`` and ``outcome=quarantined``
    partitions, so each line is parsed only once.
    """
    is_rejected = col(REJECT_REASON_COL).isNotNull()
    records = validate_delivery(lines).withColumns(
        {
            "line": when(is_rejected, col("line")),
            "outcome": when(is_rejected, "quarantined").otherwise("accepted"),
        }
    )
    with VersionedFolder(spark, output_folder).publish() as folder:
        records.write.partitionBy("outcome").parquet(folder)
    return Delivery(spark.read.schema(records.schema).parquet(folder))


def merge_delivery(
    spark: SparkSession, loans: DataFrame, lines: DataFrame, output_folder: str
) -> DataFrame:
    """Publish the validated ``delivery`` and the merged ``loans`` under the output folder.

    The input ``loans`` is never modified and only seeds the first merge; later deliveries are
    upserted into the published loans. The merge is idempotent.
    """
    delivery = ingest_delivery(spark, lines, f"{output_folder}/delivery")
    loans_folder = VersionedFolder(spark, f"{output_folder}/loans")
    if loans_folder.latest().folders:
        loans = spark.read.parquet(loans_folder.current())
    merged_loans = upsert_loans(loans, delivery.accepted)
    with loans_folder.publish() as folder:
        merged_loans.write.parquet(folder)
    return spark.read.schema(merged_loans.schema).parquet(folder)


class BureauFeatureStore:
    """Per-applicant external loan features, updated incrementally with each delivery."""

    def __init__(
        self, spark: SparkSession, path: str, max_broadcast: int = BROADCAST_ROWS
    ) -> None:
        self._table = KeyedTable(spark, path, [APPLICANT_ID_COL])
        self._max_broadcast = max_broadcast

    def initialise(self, loans: DataFrame) -> None:
        """Run the initial feature load from ``loans``. Does nothing if already initialised."""
        features = compute_credit_exposure(loans).select(
            APPLICANT_ID_COL, *STORED_FEATURES
        )
        null_string = lit(None).cast("string")
        self._table.upsert(
            features.withColumn(REFRESHED_BY, null_string), BatchId("initial")
        )

    def refresh(self, loans: DataFrame, delivery: Delivery, delivery_name: str) -> None:
        """Update the features for a delivery. ``loans`` must be the state before that delivery.

        Only affected applicants are upserted, and those with no remaining loans are deleted.
        Features are recomputed from their loans, because adjusting stored sums would leave
        floating-point error where a divisor should be exactly 0.
        """
        batch_id = BatchId(f"delivery {delivery_name}")
        if self._table.has_applied(batch_id):
            return
        affected_applicants = stage(find_affected_applicants(loans, delivery.accepted))
        # Affected applicants include previous owners, so the filter keeps every updated loan. If
        # there are too many to broadcast, aggregating all applicants is cheaper than shuffling raw
        # loans by applicant, and it avoids skew from hot keys.
        (filtered_loans,) = prefilter_by_keys(
            [loans], affected_applicants, self._max_broadcast
        )
        merged_loans = upsert_loans(filtered_loans, delivery.accepted)
        changes = join_summaries(
            affected_applicants,
            [compute_credit_exposure(merged_loans)],
            APPLICANT_ID_COL,
        ).select(
            APPLICANT_ID_COL,
            *STORED_FEATURES,
            lit(delivery_name).alias(REFRESHED_BY),
            col("loan_count").isNull().alias(DELETED_COL),
        )
        self._table.upsert(changes, batch_id)

    def read(self) -> DataFrame:
        """Return each applicant's features and the name of the last delivery that updated them."""
        return self._table.read()
