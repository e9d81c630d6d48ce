"""Pack documents into training windows using best-fit decreasing (Ding et al., 2024).

Only documents longer than a window are split, into full windows and one remainder. Pieces are
hash-partitioned into shards. Each shard processes its pieces in descending length order and assigns
each to the open window with the smallest sufficient capacity. A shard holds at most one integer
per window in memory, and a few thousand documents are enough to pack windows tightly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from riskloom.llm.support.batches import (
    limit_arrow_batch_size,
    concat_ranges,
    text_slices,
    to_binary,
)
from riskloom.llm.tokens import TextEncoder
from riskloom.runtime import get_shuffle_partitions

WINDOW = 2_048
DOCUMENTS_PER_SHARD = 4_096

# A sequence id stores the shard in its high bits and the shard's window index in its low bits.
_SHARD_SHIFT = 32


def pack_documents(
    documents: DataFrame, encoder: TextEncoder, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenise, split and pack ``documents`` (doc_id, text) in one pass and one shuffle.

    See ``cut_pieces`` and ``pack_pieces`` for the output columns and edge cases.
    """
    pieces = cut_pieces(documents, encoder, end_id, window)
    return pack_pieces(pieces, compute_shard_count(documents), window)


def compute_shard_count(
    documents: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return the number of shards for packing ``documents``, independent of cluster size."""
    return max(1, math.ceil(documents.count() / documents_per_shard))


def cut_pieces(
    documents: DataFrame, encoder: TextEncoder, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenise each full text, append ``end_id`` and split into full windows and a remainder.

    Returns doc_id, start (the piece's token offset), length, doc_tokens and ids (little-endian
    uint32). A NULL or empty text yields only ``end_id``. All rows are processed, including
    duplicates and rows with a NULL doc_id. Empty input returns an empty result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        partial(_tokenize_and_split, encoder, end_id, window),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces: DataFrame, shards: int, window: int = WINDOW) -> DataFrame:
    """Assign each of ``pieces`` (doc_id, start, length) a sequence_id and an offset within it.

    Existing sequence_id and offset columns are replaced; other columns pass through. Sequence ids
    are unique but not consecutive. Ties on length are broken by doc_id and start, so the result is
    deterministic and independent of input partitioning.
    """
    limit_arrow_batch_size(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType([*pieces.schema])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    # sequence_id temporarily holds the shard id until the piece is assigned to a window.
    shard = pmod(xxhash64("doc_id", "start", "length"), lit(shards))
    num_partitions = min(shards, get_shuffle_partitions(pieces.sparkSession))
    return (
        pieces.withColumn("sequence_id", shard)
        .repartitionById(
            num_partitions, (col("sequence_id") % num_partitions).cast("int")
        )
        .sortWithinPartitions("sequence_id", desc("length"), "doc_id", "start")
        .mapInArrow(partial(_assign_windows, window), schema)
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per packed sequence: sequence_id, doc_ids, offsets, n_tokens and ids.

    The ids are padded to the window size unless the token count is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            n_tokens,
            rpad(token_ids, padded_length * 4, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
        )
    )


class WindowCapacityIndex:
    """An index of one shard's windows by remaining capacity, with logarithmic-time lookup.

    Leaf c of a segment tree holds c if some window has exactly that capacity, and 0 otherwise.
    Internal nodes hold their subtree's maximum, so the best fit takes one root-to-leaf traversal.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: defaultdict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting window and return the window index and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"A piece of {length} tokens fits no window of {self._window}."
            )
        if self._tree[1] < length:
            capacity, window_id = self._window, self._opened
            self._opened += 1
        else:
            capacity = self._tightest(length)
            window_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._with_room[capacity - length].append(window_id)
            self._refresh(capacity - length)
        return window_id, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._tree[node] != max_capacity:
            self._tree[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._tree[node ^ 1])


def _tokenize_and_split(
    encoder: TextEncoder, end_id: int, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        ids, token_counts = encoder.encode(batch["text"])
        # The encoder reallocates buffers on every slice; the worker would otherwise retain them.
        pa.default_memory_pool().release_unused()
        ids = np.insert(ids, np.cumsum(token_counts), end_id)
        token_counts = token_counts + 1
        piece_counts = -(-token_counts // window)
        rows = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
        lengths = np.minimum(window, token_counts[rows] - starts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[rows],
                "ids": to_binary(ids.astype("<u4", copy=False), lengths),
            }
        )


def _assign_windows(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard = None
    capacity_index = WindowCapacityIndex(window)
    for batch in batches:
        shards = batch["sequence_id"].to_numpy()
        assignments = []
        for shard, length in zip(shards.tolist(), batch["length"].to_pylist()):
            if shard != current_shard:
                current_shard = shard
                capacity_index = WindowCapacityIndex(window)
            assignments.append(capacity_index.place(length))
        window_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
        yield (
            batch.drop_columns("sequence_id")
            .append_column(
                "sequence_id", pa.array((shards << _SHARD_SHIFT) + window_ids)
            )
            .append_column("offset", pa.array(offsets))
        )
