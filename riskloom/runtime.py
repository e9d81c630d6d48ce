"""Cluster runtime utilities: shared storage, checkpoints and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from statistics import median_low
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.columns import column
from riskloom.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A million rows with a few numeric columns produce a hash table well under 100 MB.
BROADCAST_ROWS = 1_000_000

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder on storage shared by all executors.

    The folder is under ``spark.checkpoint.dir``. That setting is optional only in local mode,
    which falls back to a temporary folder that is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or ""
    with _shared_folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        if (
            checkpoint_dir is None
            or urlparse(configured_dir).path.strip("./") not in checkpoint_dir
        ):
            sc.setCheckpointDir(configured_dir or _create_local_folder(sc.master))
        return sc.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="riskloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for this application's temporary files."""
    return f"{Folder(spark, get_shared_folder(spark)).new_temporary()}/{label}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as Parquet in the shared folder and read it back.

    Unlike a checkpoint, the staged table has a known size and row count and supports column
    pruning. Row order is not preserved.
    """
    spark = frame.sparkSession
    path = scratch_folder(spark, "stage")
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def stage_partitioned(frame: DataFrame, part: str) -> DataFrame:
    """Like ``stage``, but partition by the ``part`` column to enable partition pruning."""
    spark = frame.sparkSession
    path = scratch_folder(spark, "stage")
    frame.write.parquet(path, partitionBy=part)
    return (
        spark.read.schema(frame.schema)
        .parquet(path)
        .select(*map(column, frame.columns))
    )


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table of fixed-width rows if its row count is small.

    Larger tables are returned unchanged and use a shuffle join, where Spark handles skewed keys.
    """
    return (
        staged_df.hint("broadcast")
        if staged_df.count() <= BROADCAST_ROWS
        else staged_df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(
    frame: DataFrame, *keys: Column | str, by_range: bool = False
) -> DataFrame:
    """Repartition by ``keys`` before work that is compute-heavy relative to its data size.

    Adaptive execution coalesces partitions by size. If all partitions can already run in parallel,
    coalescing would only leave cores idle, so the partition count is pinned in that case.
    """
    spark = frame.sparkSession
    repartition = frame.repartitionByRange if by_range else frame.repartition
    if (
        num_partitions := get_shuffle_partitions(spark)
    ) <= spark.sparkContext.defaultParallelism:
        return repartition(num_partitions, *keys)
    return repartition(*keys)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Executors left idle by one action, in its last stage or between stages, can run the others.
    """
    with ThreadPoolExecutor() as pool:
        # Each call copies the job group and tags; threads must not share one copy.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def cache_memory(spark: SparkSession) -> int:
    """Estimate the total bytes that the executors can cache without spilling to disk."""
    memory_status = spark._jsc.sc().getExecutorMemoryStatus().values().toList()
    capacities = [memory_status.apply(i)._1() for i in range(memory_status.size())]
    # On a cluster, the list includes the driver, which runs no tasks.
    return median_low(capacities) * max(1, len(capacities) - 1)


class MemoryBudget:
    """A byte budget shared by concurrent actions; each blocks until its reservation fits."""

    def __init__(self, size: int):
        self._size = self._free = size
        self._changed = threading.Condition()

    @contextmanager
    def reserve(self, size: int) -> Iterator[None]:
        """Reserve ``size`` bytes until the context exits. Over-budget requests run exclusively."""
        size = min(size, self._size)
        with self._changed:
            self._changed.wait_for(lambda: self._free >= size)
            self._free -= size
        try:
            yield
        finally:
            with self._changed:
                self._free += size
                self._changed.notify_all()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as per-feature fitted values, without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
