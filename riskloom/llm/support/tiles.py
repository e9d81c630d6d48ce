"""Partition the pairwise comparisons within a large group into tasks of bounded size.

A group's rows are hashed into blocks. A tile compares either the rows within one block or the rows
of one block against another. Every pair of rows is compared in exactly one tile, and no task holds
more than two blocks of a group at once. The exception is the group's core, whose rows are known to
be in the same component. They are only compared with non-core rows, so the cost is linear for a
group of many duplicates and a few outliers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.support.batches import runs, segment_offsets
from riskloom.runtime import get_shuffle_partitions

BLOCK_ROWS = 2_048

# Two rows in a tile are compared if their sides sum to 0.
LEFT, BOTH, RIGHT = -1, 0, 1

_TILE_BATCH_BYTES = 1 << 21


def assign_block(
    key: Column | str, num_blocks: Column | str, seed: Column | int = 0
) -> Column:
    """Hash a row's key to a block index. Different seeds give independent assignments."""
    return pmod(xxhash64(lit(seed), key), num_blocks)


def compute_tile_layouts(component_sizes: DataFrame) -> DataFrame:
    """Compute core, core_blocks and stray_blocks per ``group`` from (group, label, size) rows.

    Sizes are in blocks. The core is the label of the largest component with a non-NULL label.
    """
    largest = F.max(when(col("label").isNotNull(), struct("size", "label")))
    core_size = coalesce("largest.size", lit(0.0))
    return (
        component_sizes.groupBy("group")
        .agg(largest.alias("largest"), F.sum("size").alias("total"))
        .select(
            "group",
            col("largest.label").alias("core"),
            ceil(core_size).alias("core_blocks"),
            ceil(col("total") - core_size).alias("stray_blocks"),
        )
    )


def explode_tiles(key: Column | str) -> Column:
    """Explode a row into ``tile`` and ``side`` assignments using its group, label and group layout.

    If the layout is NULL, the whole group is assigned to a single tile.
    """
    non_core_blocks = coalesce("stray_blocks", lit(1))
    core_blocks = coalesce("core_blocks", lit(0))
    in_core = expr("label = core")
    core_block = non_core_blocks + assign_block(key, core_blocks)
    block = when(in_core, core_block).otherwise(assign_block(key, non_core_blocks))
    num_tiles = when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks)

    def build_tile(other_block: Column) -> Column:
        tile_id = xxhash64(
            "group", least(block, other_block), greatest(block, other_block)
        )
        side = (
            when(block < other_block, LEFT)
            .when(block > other_block, RIGHT)
            .otherwise(BOTH)
        )
        return struct(tile_id.alias("tile"), side.cast("byte").alias("side"))

    return inline(
        transform(when(num_tiles > 0, sequence(lit(0), num_tiles - 1)), build_tile)
    )


def map_tiles(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, sorted by ``tile``.

    Most tiles are tiny, so they are packed into batches with a few megabytes of ``payload``.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            tile_ids = batch["tile"].to_numpy()
            offsets = segment_offsets(pc.binary_length(batch["payload"]).to_numpy())
            for start, stop in runs(
                offsets[np.searchsorted(tile_ids, tile_ids)] // _TILE_BATCH_BYTES
            ):
                yield func(batch.slice(start, stop - start))

    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        process_partition, schema
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start or (buffer and buffer[0]["tile"][0].as_py() != tile_ids[0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_tile_start)])
            buffer = []
        buffer.append(batch.slice(last_tile_start))
    if buffer:
        yield pa.concat_batches(buffer)
