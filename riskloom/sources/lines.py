"""Capture the row order of source files as a column.

Spark reads a file in splits and schedules them in any order, so a row's position in its file is
lost unless it is recorded at scan time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from riskloom.operators.ordering import number_rows
from riskloom.sources.files import is_parquet
from riskloom.tables import FILE_POSITION_COL

FILE_SORT_KEY_COL = "_file_place"


def with_file_sort_key(scan: DataFrame) -> DataFrame:
    """Add a struct sort key that orders a file scan by path, then by position within the file."""
    sort_key = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    )
    return scan.withColumn(FILE_SORT_KEY_COL, sort_key)


def number_in_file_order(df: DataFrame) -> DataFrame:
    """Replace the sort key added by ``with_file_sort_key`` with a zero-based ``file_pos``."""
    return number_rows(
        df.orderBy(FILE_SORT_KEY_COL).drop(FILE_SORT_KEY_COL), FILE_POSITION_COL
    ).frame


def with_file_position(scan: DataFrame) -> DataFrame:
    """Number the rows of a file scan, ordered by path and then by position within the file."""
    return number_in_file_order(with_file_sort_key(scan))


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read ``file_pos`` and ``line`` from a text file, a folder of part files or a Parquet table.

    A Parquet table must have both columns. If ``line_end`` is omitted, LF, CR or CRLF ends a line.
    """
    if is_parquet(spark, path):
        return spark.read.parquet(path).select(FILE_POSITION_COL, "line")
    numbered_df = with_file_position(spark.read.text(path, lineSep=line_end))
    return numbered_df.select(FILE_POSITION_COL, col("value").alias("line"))
