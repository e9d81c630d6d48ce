"""Near-duplicate embedding detection with multi-table p-stable LSH and exact cosine similarity.

Similarities within a bucket are computed as a matrix product. A pair is counted only in the first
table where it collides, so tasks emit link counts and spanning forests rather than the pairs.

A dense cluster of near-duplicates would still have quadratic cost. However, by the triangle
inequality, all vectors within half the threshold angle of a centre match each other. Links inside
such a ball are counted without comparison, and within buckets its members are only compared with
vectors outside the ball.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, posexplode

from riskloom.llm.stable_hashing import PStableLSH
from riskloom.llm.support.batches import (
    from_binary,
    runs,
    segment_offsets,
    to_list_array,
)
from riskloom.llm.support.components import connected_components, merge_labels
from riskloom.llm.support.tiles import (
    BLOCK_ROWS,
    BOTH,
    LEFT,
    RIGHT,
    compute_tile_layouts,
    map_tiles,
    explode_tiles,
)
from riskloom.runtime import broadcast_if_small, stage

# Sample size for finding cluster centres. All vectors are still hashed and searched.
CENTRE_SAMPLE = 1_024
_MIN_SAMPLED_MEMBERS = 4
_CHUNK_ROWS = 256


def find_near_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_probability: float = 1e-3,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group ``embeddings`` (vec_id, embedding) linked by cosine similarity >= ``threshold``.

    Returns one row per input row: vec_id, n_links (the number of other rows matched directly),
    component_id (the smallest vec_id in the connected component) and kept (whether vec_id equals
    component_id). Similarities are computed in double precision, with no false positives. At any
    input size, the false negative rate is at most ``miss_probability`` for a pair exactly at the
    threshold, and much lower for closer pairs.

    Vectors that are NULL, empty or zero, or contain a NULL or non-finite element, never match; nor
    do vectors of different lengths. Identical vectors, including duplicate rows, are hashed once
    and match each other. Rows that share a vec_id belong to the same component. Rows with a NULL
    vec_id never match, have no component and are kept. Empty input returns an empty result.
    ``block_rows`` limits how much of a bucket one task processes and does not affect the result.
    """
    # Shuffle vectors in their input precision and normalise them at the point of use.
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    element_type, dtype = ("float", "<f4") if is_float32 else ("double", "<f8")
    inputs = embeddings.selectExpr(
        "bigint(vec_id)", f"CAST(embedding AS array<{element_type}>)"
    )
    rows = stage(
        inputs.mapInArrow(
            _serialize_valid_vectors, "vec_id long, point binary, payload binary"
        )
    )
    points = stage(
        rows.filter("point IS NOT NULL")
        .groupBy("point", "payload")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )
    lsh = PStableLSH.sized(points.count(), threshold, miss_probability)
    search = _VectorSearch(lsh, threshold, dtype)
    bucketed = points.mapInArrow(
        partial(search.locate, search.dense_centres(points)),
        f"{points.schema.toDDL()}, label int, buckets array<long>",
    )
    tile_links = map_tiles(
        _assign_bucket_tiles(bucketed, block_rows),
        search.compare,
        "point binary, first_id long, root long, links long",
    )
    duplicates = points.filter("copies > 1").selectExpr(
        "point", "first_id", "first_id", "copies - 1"
    )
    links = stage(tile_links.union(duplicates).union(_compute_ball_links(bucketed)))

    link_counts = stage(
        links.groupBy("point", "first_id").agg(F.sum("links").alias("n_links"))
    )
    with_counts = rows.join(broadcast_if_small(link_counts), "point", "left")
    duplicate_edges = with_counts.filter("vec_id > first_id").select(
        "vec_id", "first_id"
    )
    components = connected_components(
        duplicate_edges.union(links.select("first_id", "root").distinct())
    )
    component_id = coalesce("root", "vec_id")
    return with_counts.join(
        broadcast_if_small(components), expr("vec_id = node"), "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _VectorSearch:
    """Similarity search over vectors serialised as binary payloads of ``dtype``."""

    hashing: PStableLSH
    threshold: float
    dtype: str

    def dense_centres(self, points: DataFrame) -> list[np.ndarray]:
        """Return the centres of clusters large enough to be detected in a sample."""
        sample = points.orderBy("point").limit(CENTRE_SAMPLE).toArrow()["payload"]
        centres = []
        for _, unit_vectors in self._units(sample.combine_chunks()):
            similar = unit_vectors @ unit_vectors.T >= self.threshold
            while (
                members := similar[similar.sum(axis=1).argmax()]
            ).sum() >= _MIN_SAMPLED_MEMBERS:
                centres.append(_l2_normalize(unit_vectors[members].sum(axis=0)))
                similar = similar & ~members
        return centres

    def locate(
        self, centres: list[np.ndarray], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add each point's LSH buckets and ``label``, the first ball that contains it, if any."""
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-9
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                chunk = batch.slice(start, BLOCK_ROWS)
                labels = np.full(len(chunk), -1, np.int32)
                buckets = np.empty((len(chunk), self.hashing.tables), np.int64)
                for rows, unit_vectors in self._units(chunk["payload"]):
                    buckets[rows] = self.hashing.buckets(unit_vectors)
                    for label, centre in reversed(list(enumerate(centres))):
                        if len(centre) == unit_vectors.shape[1]:
                            labels[
                                rows[
                                    (unit_vectors * centre).sum(axis=1)
                                    >= half_angle_cosine
                                ]
                            ] = label
                labelled = chunk.append_column(
                    "label", pa.array(labels, mask=labels < 0)
                )
                yield labelled.append_column("buckets", to_list_array(buckets))

    def compare(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compare rows within each tile; return the link count and root of rows with new links."""
        tile, side, table = (
            batch[name].to_numpy() for name in ("tile", "side", "table")
        )
        copies = batch["copies"].to_numpy()
        labels = batch["label"].fill_null(-1).to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for rows, unit_vectors in self._units(batch["payload"]):
            for start, stop in runs(tile[rows]):
                tile_rows = rows[start:stop]
                for left, right in self._new_pairs(
                    unit_vectors[start:stop], side[tile_rows], table[tile_rows[0]]
                ):
                    left, right = tile_rows[left], tile_rows[right]
                    uncounted = (labels[left] != labels[right]) | (labels[left] < 0)
                    left, right = left[uncounted], right[uncounted]
                    np.add.at(link_counts, left, copies[right])
                    np.add.at(link_counts, right, copies[left])
                    merge_labels(roots, left, right)
        linked_rows = np.flatnonzero(link_counts)
        return (
            batch.select(["point", "first_id"])
            .take(linked_rows)
            .append_column("root", batch["first_id"].take(roots[linked_rows]))
            .append_column("links", pa.array(link_counts[linked_rows]))
        )

    def _new_pairs(
        self, unit_vectors: np.ndarray, side: np.ndarray, table: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a tile's pairs that meet the threshold and did not collide in an earlier table."""
        prev_buckets = None
        for left, right in _find_similar_pairs(unit_vectors, side, self.threshold):
            prev_buckets = (
                self.hashing.buckets(unit_vectors).T[:table]
                if prev_buckets is None
                else prev_buckets
            )
            for buckets in prev_buckets:
                unseen = buckets[left] != buckets[right]
                left, right = left[unseen], right[unseen]
            yield left, right

    def _units(self, payloads: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, matrix in _iter_matrices_by_length(
            *from_binary(payloads, self.dtype)
        ):
            yield rows, _l2_normalize(matrix.astype(np.float64))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest absolute element first to avoid overflow or underflow when squaring.
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _iter_matrices_by_length(
    values: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of vectors for each distinct non-zero vector length."""
    starts = segment_offsets(lengths)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[starts[rows, None] + np.arange(length)]


def _serialize_valid_vectors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialise each vector to ``payload`` with digest ``point``; both NULL for invalid rows."""
    for batch in batches:
        vectors = batch["embedding"]
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        has_id = np.asarray(batch["vec_id"].is_valid())
        payloads: list[bytes | None] = [None] * len(batch)
        for rows, matrix in _iter_matrices_by_length(
            values, vectors.value_lengths().fill_null(0).to_numpy()
        ):
            is_valid = (
                np.isfinite(matrix).all(axis=1) & matrix.any(axis=1) & has_id[rows]
            )
            for row, vector in zip(rows[is_valid], matrix[is_valid]):
                payloads[row] = vector.tobytes()
        digests = [
            data and hashlib.blake2b(data, digest_size=16).digest() for data in payloads
        ]
        yield pa.record_batch(
            [
                batch["vec_id"],
                pa.array(digests, pa.binary()),
                pa.array(payloads, pa.binary()),
            ],
            ["vec_id", "point", "payload"],
        )


def _assign_bucket_tiles(bucketed: DataFrame, block_rows: int) -> DataFrame:
    """Explode each point into its bucket in every LSH table, splitting large buckets into tiles."""
    entries = bucketed.select("*", posexplode("buckets").alias("table", "group")).drop(
        "buckets"
    )
    sizes = entries.groupBy("group", "label").agg(
        (count("*") / block_rows).alias("size")
    )
    layouts = stage(
        compute_tile_layouts(sizes).filter("stray_blocks > 1 OR core_blocks > 1")
    )
    with_layouts = entries.join(broadcast_if_small(layouts), "group", "left")
    return with_layouts.select(explode_tiles("point"), *entries.drop("group").columns)


def _compute_ball_links(bucketed: DataFrame) -> DataFrame:
    """For each point in a ball, return the ball's smallest id and link count to other members."""
    members = stage(bucketed.filter("label IS NOT NULL").drop("payload", "buckets"))
    # Safe to broadcast: there are fewer balls than sampled vectors.
    ball_stats = members.groupBy("label").agg(F.min("first_id"), F.sum("copies"))
    joined = members.join(broadcast(ball_stats.toDF("label", "root", "rows")), "label")
    return joined.selectExpr("point", "first_id", "root", "rows - copies")


def _find_similar_pairs(
    unit_vectors: np.ndarray, side: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs in one tile that meet the threshold, one chunk of rows at a time."""
    is_self_join = side[0] == BOTH
    left_rows = np.flatnonzero(side != RIGHT)
    right_rows = np.flatnonzero(side != LEFT)
    for start in range(0, len(left_rows), _CHUNK_ROWS):
        chunk = left_rows[start : start + _CHUNK_ROWS]
        candidates = right_rows[start:] if is_self_join else right_rows
        left, right = np.nonzero(
            unit_vectors[chunk] @ unit_vectors[candidates].T >= threshold
        )
        left, right = chunk[left], candidates[right]
        if is_self_join:
            left, right = left[left < right], right[left < right]
        if len(left):
            yield left, right
