"""Test helpers for comparing results, inspecting Spark jobs and simulating commit failures."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.versions import VersionedFolder


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that the data has no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with NULLs first."""
    return sorted(
        map(tuple, df.collect()), key=lambda r: [(v is not None, v) for v in r]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing doubles with a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: field.type == pa.float64()
    )
    sort_keys = [(field.name, "ascending") for field in fields_doubles_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_doubles_last:
        left = actual[field.name]
        right = expected[field.name]
        if field.type == pa.float64():
            assert left.is_null().equals(
                right.is_null()
            ), f"NULLs differ in {field.name}"
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not left.equals(right):
            pairs = zip(left.to_pylist(), right.to_pylist())
            raise AssertionError(
                f"{field.name}: {next(p for p in pairs if p[0] != p[1])}"
            )


def read_part_file_lines(directory: str | Path) -> list[str]:
    """Read the lines of all part files in a directory, in filename order."""
    part_files = sorted(Path(str(directory).removeprefix("file:")).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text().split("\n")[:-1]
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records written across all of its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_collect_stages(spark, action)
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the compressed shuffle bytes written across all of its jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_collect_stages(spark, action)
    )


def _run_and_collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    status_store, stages = jvm_sc.statusStore(), {}
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(job_tag):
        lookup_errors = []
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
            try:
                stages[stage_id] = status_store.lastStageAttempt(stage_id)
            except Py4JJavaError as error:
                lookup_errors.append(error)
        # Long sessions evict skipped stages first. Those did no work; all others must be present.
        assert (
            len(lookup_errors) <= status_store.job(job_id).numSkippedStages()
        ), lookup_errors
    return list(stages.values())


@contextmanager
def stop_at_commit(after: int = 0, committed: bool = False) -> Iterator[None]:
    """Allow the first ``after`` commits, then raise ``InterruptedError`` on each later one.

    The error is raised just after the commit if ``committed`` is true, otherwise just before it.
    """
    original_commit = VersionedFolder.commit
    call_counter = itertools.count()

    def commit_with_failure(*args) -> None:
        should_succeed = next(call_counter) < after
        if should_succeed or committed:
            original_commit(*args)
        if not should_succeed:
            raise InterruptedError

    with mock.patch.object(VersionedFolder, "commit", commit_with_failure):
        yield
