"""A merge-on-read Parquet table that supports upserts and applies each batch exactly once.

An upsert writes only the changed rows. Reads merge these deltas with the latest base snapshot, and
periodic compaction writes a new base snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from riskloom.operators.combine import prefilter_by_keys, union_with_tag
from riskloom.sources.versions import Version, VersionedFolder

# Optional boolean tombstone column in an upsert; a row where it is true deletes its key.
DELETED_COL = "_deleted"


@dataclass(frozen=True)
class BatchId:
    """Identifies a batch by ``source`` and an optional ``number`` that increases per source."""

    source: str
    number: int = 0


class KeyedTable:
    """A persisted table with ``keys`` as its primary key. Key columns must not be NULL."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        self.keys = list(keys)
        self._spark = spark
        self._path = path
        self._versions = VersionedFolder(spark, path)
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._versions.latest().folders)

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been applied."""
        return _is_batch_applied(self._versions.latest(), batch_id)

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later commits.

        If ``wanted``, a materialised table of keys, is given, the scan may filter out other keys.
        """
        version = self._versions.latest()
        if not version.folders:
            raise FileNotFoundError(f"No table has been stored in {self._path}.")
        schema = StructType.fromJson(version.notes["schema"])
        scans = [
            self._spark.read.schema(schema).parquet(folder)
            for folder in version.folders
        ]
        df, *deltas = (
            scans
            if wanted is None
            else prefilter_by_keys(scans, wanted.select(self.keys))
        )
        if deltas:
            changes_df = union_with_tag(dict(enumerate(deltas)), "_change")
            latest_first = Window.partitionBy(*self.keys).orderBy(desc("_change"))
            ranked_df = changes_df.withColumn(
                "_change", row_number().over(latest_first)
            )
            unchanged_df = df.join(changes_df, self.keys, "left_anti")
            df = (
                ranked_df.filter("_change = 1")
                .drop("_change")
                .unionByName(unchanged_df)
            )
        return df.filter(~col(DELETED_COL)).drop(DELETED_COL)

    def upsert(self, changes_df: DataFrame, batch_id: BatchId) -> None:
        """Upsert ``changes_df`` (one row per key), unless the batch has already been applied."""
        version = self._versions.latest()
        if _is_batch_applied(version, batch_id):
            return
        applied_batches = {
            **version.notes.get("applied", {}),
            batch_id.source: batch_id.number,
        }
        self._store(changes_df, version, version.folders, applied_batches)
        if len(version.folders) >= self._compact_after:
            self.compact()

    def compact(self) -> None:
        """Rewrite the current rows as a new base snapshot so that reads need no merge."""
        version = self._versions.latest()
        self._store(self.read(), version, [], version.notes["applied"])

    def _store(
        self,
        df: DataFrame,
        parent_version: Version,
        retained_folders: Sequence[str],
        applied_batches: dict,
    ) -> None:
        if DELETED_COL not in df.columns:
            df = df.withColumn(DELETED_COL, lit(False))
        folder = self._versions.new_folder()
        df.write.parquet(folder)
        metadata = {"applied": applied_batches, "schema": df.schema.jsonValue()}
        self._versions.commit(parent_version, [*retained_folders, folder], metadata)


def _is_batch_applied(version: Version, batch_id: BatchId) -> bool:
    return version.notes.get("applied", {}).get(batch_id.source, -1) >= batch_id.number
