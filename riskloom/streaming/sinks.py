"""Checkpointed table sinks that let a streaming query resume exactly where it stopped.

Each sink stores its table and checkpoint under the same folder to keep them in sync.
``trigger_interval`` is a processing-time interval such as ``"5 minutes"``. Without one, the query
processes all available data and then terminates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.sources.keyed_table import BatchId, KeyedTable


def _build_stream_writer(
    stream_df: DataFrame, path: str, trigger_interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", f"{path}/checkpoint")
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval)
    return writer.trigger(availableNow=True)


class UpsertSink:
    """A sink that maintains the latest row per key of a streaming aggregation.

    Each micro-batch upserts only the keys it changed. There is no watermark because records can
    arrive over a year late and must all be included, so state is retained for every key.
    """

    def __init__(self, spark: SparkSession, path: str, key_cols: Sequence[str]) -> None:
        self._path = path
        self._table = KeyedTable(spark, f"{path}/table", key_cols)

    def follow(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        writer = _build_stream_writer(stream_df, self._path, trigger_interval)
        return writer.outputMode("update").foreachBatch(self._store).start()

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self._table.read()

    def _store(self, batch_df: DataFrame, batch_number: int) -> None:
        batch_id = BatchId("stream", batch_number)
        if self._table.has_applied(batch_id):
            # The previous run stopped after the upsert. The replayed batch must still be
            # executed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.upsert(batch_df, batch_id)


class AppendSink:
    """An exactly-once append sink. Readers see only files from committed micro-batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def follow(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return (
            _build_stream_writer(stream_df, self._path, trigger_interval)
            .format("parquet")
            .start(f"{self._path}/table")
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self._spark.read.parquet(f"{self._path}/table")
