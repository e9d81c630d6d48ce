"""Distributed connected components, computed without collecting edges to the driver."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from riskloom.runtime import stage

EDGE_SCHEMA = "node long, root long"

# Approximate maximum number of edges a task buffers in memory.
EDGES_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest id in its component.

    ``input_edges`` has two non-NULL id columns, in any order and with duplicates allowed. Each
    iteration redirects every edge to the smallest neighbour of its smaller endpoint, then contracts
    the edges in each task to stars. Both steps preserve the components without adding edges, and
    long paths are halved. The centre of a large star is only used as a key in a join that Spark can
    split to handle skew.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    edges = stage(input_edges.toDF("node", "root"))
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    edges = stage(
        edges.coalesce(num_partitions).mapInArrow(contract_partition, EDGE_SCHEMA)
    )
    while not _is_star_forest(edges):
        min_neighbours = stage(
            edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
        )
        redirected = edges.join(min_neighbours, "root", "left").select(
            "node", coalesce("lowest", "root").alias("root")
        )
        by_node = redirected.repartition(num_partitions, "node").sortWithinPartitions(
            "node"
        )
        edges = stage(by_node.mapInArrow(contract_partition, EDGE_SCHEMA))
    return edges


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find to row pairs in place, labelling each set with its smallest row index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal set of ``EDGE_SCHEMA`` edges with the same components as the id pairs."""
    ids, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    labels = np.arange(len(ids))
    merge_labels(labels, indices[: len(left)], indices[len(left) :])
    is_leaf = labels != np.arange(len(ids))
    return pa.record_batch({"node": ids[is_leaf], "root": ids[labels[is_leaf]]})


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.concat_batches(batches)
    return build_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id in the ``node`` column appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("links")
    )
    return degrees.filter("end = 0 AND links > 1").count() == 0
