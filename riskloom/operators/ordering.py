"""Row numbers and running aggregates over ordered data that is too large for one task.

A window sends each of its partitions to a single task. These operators instead range-partition the
data, process the ranges in parallel, and propagate one summary row per range across the boundaries.
The boundaries come from sampling, so the ranges are checkpointed to keep them stable across later
reads and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from riskloom.functions.columns import column, array_literal, alias_columns
from riskloom.operators.aggregate import (
    AggregateSpecs,
    build_merge_aggregates,
    build_partial_aggregates,
)
from riskloom.runtime import checkpoint, get_shuffle_partitions, repartition_for_compute

ROW_POSITION_COL = "row_pos"

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID above.
_PARTITION_SHIFT = 33
_RANGE_COL = "_range"


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame whose rows are numbered from 0 to ``count - 1`` and stored in that order."""

    frame: DataFrame
    count: int


def number_rows(
    sorted_df: DataFrame, output_col: str = ROW_POSITION_COL
) -> NumberedRows:
    """Add consecutive 0-based row numbers to a sorted DataFrame without shuffling it.

    Pass the result of ``orderBy``, or sorted range partitions, projected as needed. When the result
    is written, its part files preserve that order.
    """
    with_ids_df = checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _PARTITION_SHIFT).cast("int")
    sizes = dict(with_ids_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    local_index = col(output_col) % (1 << _PARTITION_SHIFT)
    global_index = array_literal(offsets, "bigint")[partition_id] + local_index
    return NumberedRows(with_ids_df.withColumn(output_col, global_index), offsets[-1])


def sort_and_number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str = ROW_POSITION_COL
) -> DataFrame:
    """Sort a wide, materialized ``df`` by numeric or string columns and add 0-based row numbers.

    Range boundaries and sizes are computed from the ``order_by`` columns alone and embedded as
    literals. The wide rows are therefore read and shuffled only once, by the next action, and never
    checkpointed. When the result is written, its part files preserve the sort order.
    """
    sort_key = struct(*map(column, order_by))
    keys_df = repartition_for_compute(
        df.select(sort_key.alias("place")), "place", by_range=True
    )
    range_stats_df = keys_df.groupBy(spark_partition_id()).agg(
        F.min("place"), F.count("*")
    )
    _, min_keys, sizes = zip(*(sorted(range_stats_df.collect()) or [(0, None, 0)]))
    bounds = array_literal(
        (min_key.asDict() for min_key in min_keys[1:]), keys_df.dtypes[0][1]
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= sort_key, index + step).otherwise(
            index
        )

    steps = array_literal(
        (1 << bit for bit in reversed(range(len(sizes).bit_length()))), "int"
    )
    offset = array_literal(accumulate(sizes, initial=0), "bigint")[col(_RANGE_COL)]
    local_index = (
        row_number().over(
            Window.partitionBy(_RANGE_COL).orderBy(*map(column, order_by))
        )
        - 1
    )
    return (
        df.withColumn(_RANGE_COL, F.aggregate(steps, lit(0), binary_search_step))
        .repartitionById(len(sizes), _RANGE_COL)
        .withColumn(output_col, offset + local_index)
        # The window's sort is optimized away if a downstream query omits the row numbers.
        .sortWithinPartitions(_RANGE_COL, *map(column, order_by))
        .drop(_RANGE_COL)
    )


def build_preceding_aggregates(
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, Column],
) -> dict[str, Column]:
    """Build window aggregates over strictly preceding rows, for partitions that fit in one task."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {name: aggregate.over(window) for name, aggregate in aggregates.items()}


def with_preceding_aggregates(
    df: DataFrame, key: str, order_by: Sequence[Column | str], agg_specs: AggregateSpecs
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, regardless of group size.

    Keys must not be NULL. Ties in ``order_by`` are ordered arbitrarily.
    """
    # Break ties by input partition ID so that even many equal rows are split across ranges. Unlike
    # a random salt, it sends a row to the same range when its task is retried.
    tagged_df = df.withColumn(_RANGE_COL, spark_partition_id())
    partitioned_df = repartition_for_compute(
        tagged_df, key, *order_by, _RANGE_COL, by_range=True
    )
    ranged_df = checkpoint(partitioned_df.withColumn(_RANGE_COL, spark_partition_id()))
    preceding_range_aggs = build_preceding_aggregates(
        [key],
        [_RANGE_COL],
        build_merge_aggregates(agg_specs) | {"_ranges": F.count("*")},
    )
    # A boundary splits at most one key, so this has fewer rows than there are shuffle partitions.
    carryover_df = (
        ranged_df.groupBy(key, _RANGE_COL)
        .agg(*alias_columns(build_partial_aggregates(agg_specs)))
        .select(
            key,
            _RANGE_COL,
            struct(*alias_columns(preceding_range_aggs)).alias("_carried"),
        )
        .filter("_carried._ranges > 0")
    )
    combined_aggs = {
        name: aggregator.combine(col("_carried")[name], column(name))
        for name, (aggregator, _) in agg_specs.items()
    }
    # Partition by range ID, as the window's hash partitioning would put several ranges in one task.
    return (
        ranged_df.repartitionById(get_shuffle_partitions(df.sparkSession), _RANGE_COL)
        .withColumns(
            build_preceding_aggregates(
                [key, _RANGE_COL], order_by, build_partial_aggregates(agg_specs)
            )
        )
        .join(broadcast(carryover_df), [key, _RANGE_COL], "left")
        .select(*map(column, df.columns), *alias_columns(combined_aggs))
    )
