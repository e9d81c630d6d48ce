"""Link group members that pass a pairwise test, without materialising all pairs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    xxhash64,
)

from riskloom.llm.support.batches import concat_ranges
from riskloom.llm.support.components import (
    EDGE_SCHEMA,
    connected_components,
    merge_labels,
    build_star_edges,
)
from riskloom.llm.support.tiles import (
    BOTH,
    assign_block,
    compute_tile_layouts,
    map_tiles,
    explode_tiles,
)
from riskloom.runtime import broadcast_if_small, stage

# Takes pairs of row indices, sorted by the first index, and returns the matching pairs.
PairTest = Callable[[np.ndarray], np.ndarray]

# Payloads larger than this count as multiple rows when sizing blocks.
_ROW_BYTES = 2_048
_PAIR_BATCH_SIZE = 1 << 17


def link_within_groups(
    members: DataFrame, make_test: Callable[[pa.Array], PairTest], block_rows: int
) -> DataFrame:
    """Return edges with the same connected components as all matching pairs within each group.

    ``members`` has a group number, an id and a string or binary payload, in that order.
    ``make_test`` builds the pairwise test from a batch's payloads.

    A group that fits in one block is processed in a single task. A larger group is first hashed
    into blocks twice, with independent seeds, which connects a dense group at linear cost. Only
    the rows left outside its largest component are then compared with all other members.
    """
    row_size = greatest(octet_length("payload") / _ROW_BYTES, lit(1)) / block_rows
    members = stage(
        members.toDF("group", "id", "payload").distinct().withColumn("size", row_size)
    )
    group_sizes = members.groupBy("group").agg(ceil(F.sum("size")).alias("blocks"))
    large_groups = broadcast_if_small(stage(group_sizes.filter("blocks > 1")))
    build_forest = partial(_build_spanning_forest, make_test)

    num_blocks = coalesce("blocks", lit(1))
    replicated = members.join(large_groups, "group", "left").withColumn(
        "deal", explode(sequence(lit(1), least(num_blocks, lit(2))))
    )
    tile_id = xxhash64("group", "deal", assign_block("id", num_blocks, col("deal")))
    side = lit(BOTH).cast("byte")
    tiled = replicated.select(
        tile_id.alias("tile"), side.alias("side"), "id", "payload"
    )
    edges = map_tiles(tiled, build_forest, EDGE_SCHEMA)
    if large_groups.isEmpty():
        return edges
    components = connected_components(edges)
    return components.union(
        map_tiles(
            _build_non_core_tiles(members.join(large_groups, "group"), components),
            build_forest,
            EDGE_SCHEMA,
        )
    )


def _build_non_core_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles pairing each non-core row with its whole group, using component roots as ids."""
    labelled = members.join(
        broadcast_if_small(components), expr("id = node"), "left"
    ).select("group", coalesce("root", "id").alias("label"), "size", "payload")
    component_sizes = labelled.groupBy("group", "label").agg(
        F.sum("size").alias("size")
    )
    with_layout = labelled.join(
        broadcast_if_small(stage(compute_tile_layouts(component_sizes))), "group"
    )
    keyed = with_layout.withColumn("identity", xxhash64("label", "payload"))
    return keyed.select(explode_tiles("identity"), col("label").alias("id"), "payload")


def _build_spanning_forest(
    make_test: Callable[[pa.Array], PairTest], rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Compare each tile's rows at increasing offsets, skipping pairs that are already connected."""
    pair_test = make_test(rows["payload"])
    tile_ids = rows["tile"].to_numpy()
    sides = rows["side"].to_numpy()
    ids, nodes = np.unique(rows["id"].to_numpy(), return_inverse=True)
    labels = np.arange(len(ids))
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    active, offset = np.arange(len(rows)), 1
    while len(active := active[active + offset < tile_ends[active]]):
        step = max(1, min(offset, _PAIR_BATCH_SIZE // len(active)))
        counts = np.minimum(step, tile_ends[active] - active - offset)
        left = np.repeat(active, counts)
        right = concat_ranges(active + offset, counts)
        row_labels = labels[nodes]
        is_candidate = (row_labels[left] != row_labels[right]) & (
            sides[left] + sides[right] == 0
        )
        matches = nodes[
            pair_test(np.column_stack([left[is_candidate], right[is_candidate]]))
        ]
        merge_labels(labels, matches[:, 0], matches[:, 1])
        offset += step
    return build_star_edges(ids, ids[labels])
