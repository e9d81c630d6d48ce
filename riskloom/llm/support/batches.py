"""Utilities for slicing, converting and aggregating Arrow batches with bounded task memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, spark_partition_id

VECTOR_CHUNK_SCHEMA = "part int, numbers array<double>"
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Leaves headroom for the row that exceeds the limit, so a batch usually fits a 2 MiB buffer and slice.
BATCH_BYTES = 2_000_000

_CHUNK_LENGTH = 16_384
_TASKS_PER_SUM = 1_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default, a text batch can reach 64 MB. It is copied off-heap several times, and the executor
    and its workers retain that memory. The setting is not restored, because Spark only reads it at
    execution time. A row larger than the limit is still sent intact.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 21
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text``."""
    for batch in batches:
        text_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in runs(segment_offsets(text_bytes) // target_bytes):
            yield batch.slice(start, stop - start)


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the (start, stop) indices of each run of equal values."""
    bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return list(zip(bounds, bounds[1:])) if len(values) else []


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    return np.repeat(starts - segment_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment, returning 0 for empty segments."""
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(values, segment_offsets(lengths)[lengths > 0])
    return sums


def to_binary(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Encode matrix rows, or contiguous segments of a flat array, as a binary column."""
    if lengths is None:
        lengths = np.full(len(values), values.shape[1])
    offsets = np.append(0, np.cumsum(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary(column: pa.Array, dtype: str | type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column without NULLs into flat values and per-row counts."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, np.diff(bounds).astype(np.int64) // values.itemsize


def to_matrix(column: pa.Array, dtype: str | type) -> np.ndarray:
    """Decode a binary column into a matrix with one row per value."""
    return from_binary(column, dtype)[0].reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def chunk_vector(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's vector into ``VECTOR_CHUNK_SCHEMA`` rows for ``sum_vectors``."""
    offsets = np.append(np.arange(0, len(vector), _CHUNK_LENGTH), len(vector)).astype(
        np.int32
    )
    chunks = pa.ListArray.from_arrays(offsets, vector.astype(np.float64))
    return pa.record_batch(
        {"part": np.arange(len(chunks), dtype=np.int32), "numbers": chunks}
    )


def sum_vectors(parts: DataFrame) -> np.ndarray:
    """Sum equal-length vectors with a two-level tree aggregation, collecting only the result."""
    bucketed = parts.withColumn("share", floor(spark_partition_id() / _TASKS_PER_SUM))
    partial_sums = bucketed.groupBy("part", "share").applyInArrow(
        _sum_chunks, VECTOR_CHUNK_SCHEMA
    )
    total = (
        partial_sums.groupBy("part")
        .applyInArrow(_sum_chunks, VECTOR_CHUNK_SCHEMA)
        .toArrow()
    )
    return pc.list_flatten(total.sort_by("part")["numbers"]).to_numpy()


def _sum_chunks(parts: pa.Table) -> pa.Table:
    total = (
        pc.list_flatten(parts["numbers"]).to_numpy().reshape(len(parts), -1).sum(axis=0)
    )
    return pa.table({"part": parts["part"][:1], "numbers": to_list_array(total[None])})
