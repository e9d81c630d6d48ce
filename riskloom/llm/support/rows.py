"""DataFrame helpers that preserve input columns and tolerate NULL or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from riskloom.functions.columns import alias_columns
from riskloom.runtime import broadcast_if_small, stage


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_or_empty() -> Column:
    """Return the ``text`` column with NULL replaced by an empty string."""
    return coalesce("text", lit(""))


def content_hash(*columns: Column | str) -> Column:
    """Return a 64-bit hash of the columns' values and their NULL flags."""
    return xxhash64(*columns, *map(isnull, columns))


def row_key(*columns: Column | str) -> Column:
    """Build a non-NULL join key that distinguishes rows sharing a ``doc_id`` by content hash.

    Add the key as a column before joining. Using it directly in a join condition shuffles the
    content columns, and the sort rehashes them on every comparison.
    """
    return struct(col("doc_id").alias("id"), content_hash(*columns).alias("content"))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def with_computed_columns(frame: DataFrame, **expressions: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    The optimizer may inline a plain projection into a later lambda or filter, which then
    re-evaluates it for every array element. Wrapping the expressions in a generator prevents this.
    """
    return frame.select("*", inline(array(struct(*alias_columns(expressions)))))


def exclude_keys(frame: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join on ``key`` against ``excluded_keys``, which has a single fixed-width column."""
    key_name = unique_column_name(frame, "unwanted")
    staged_keys = broadcast_if_small(stage(excluded_keys.toDF(key_name)))
    return (
        frame.withColumn(key_name, key)
        .join(staged_keys, key_name, "anti")
        .drop(key_name)
    )
