"""Streaming file sources that read from a landing folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.sources.files import Folder


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_history(
    history_df: DataFrame,
    folder: str,
    schema: StructType | str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Write history to a new landing folder and stream it in about ``num_batches`` micro-batches.

    This bootstraps a streaming job's state: the job processes the historical data, then
    continues with any new files that arrive in the folder.
    """
    spark = history_df.sparkSession
    rows_per_batch = math.ceil(history_df.count() / num_batches)
    history_df.write.option("maxRecordsPerFile", rows_per_batch).parquet(folder)
    num_files = Folder(spark, folder).count("*.parquet")
    return read_landing_stream(
        spark, folder, schema or history_df.schema, max(1, num_files // num_batches)
    )
