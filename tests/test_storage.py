"""Tests for atomic publishing, idempotent upserts, shared storage and concurrent actions."""

from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from riskloom.runtime import (
    checkpoint,
    run_concurrently,
    scratch_folder,
    get_shared_folder,
    create_small_dataframe,
)
from riskloom.sources.keyed_table import DELETED_COL, BatchId, KeyedTable
from riskloom.sources.versions import VersionedFolder
from tests.support import rows


def test_publish_replaces_output_only_on_success(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError):
        output.current()
    with output.publish() as first_path:
        spark.range(1).write.parquet(first_path)
    with pytest.raises(InterruptedError), output.publish() as aborted_path:
        spark.range(2).write.parquet(aborted_path)
        raise InterruptedError
    assert output.current() == first_path
    with output.publish() as second_path:
        spark.range(3).write.parquet(second_path)
    assert spark.read.parquet(output.current()).count() == 3
    assert output.unused_folders() == sorted([first_path, aborted_path])


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(
        FileExistsError
    ), output.publish(), output.publish() as committed_path:
        pass
    assert output.current() == committed_path


@pytest.mark.parametrize("compact_after", [1, 2, 16])
def test_upsert_applies_changes_and_skips_replayed_batches(
    spark, tmp_path, compact_after
):
    def upsert(batch_number, *changes):
        df = create_small_dataframe(
            spark, changes, f"id long, value string, {DELETED_COL} boolean"
        )
        table = KeyedTable(spark, str(tmp_path), ["id"], compact_after)
        table.upsert(df, BatchId("feed", batch_number))
        return table.read()

    first_snapshot = upsert(0, (1, "a", False), (2, "b", False), (3, "c", False))
    upsert(1, (1, None, False), (2, None, True), (4, "d", False))
    upsert(1, (3, "offered again", False))
    assert rows(upsert(2)) == [(1, None), (3, "c"), (4, "d")]
    assert rows(upsert(3, (2, "e", False), (4, None, True))) == [
        (1, None),
        (2, "e"),
        (3, "c"),
    ]
    assert rows(first_snapshot) == [(1, "a"), (2, "b"), (3, "c")]


def test_failed_upsert_is_not_committed(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    failing_df = spark.range(8).filter(assert_true(col("id") < 7).isNull())
    with pytest.raises(Exception, match="is not true"):
        table.upsert(failing_df, BatchId("first"))
    assert not table.exists()
    table.upsert(spark.range(2), BatchId("first"))
    assert rows(table.read()) == [(0,), (1,)]


def test_checkpoints_and_scratch_use_configured_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_folder(spark, "x").removeprefix("file:").startswith(checkpoint_dir)
    before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(5))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - before
    assert checkpointed_df.count() == 5


def test_local_mode_creates_checkpoint_dir_when_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert Path(get_shared_folder(session)).is_dir()
    assert get_shared_folder(session) == checkpoint_dirs[1]
    session.conf["spark.checkpoint.dir"] = "hdfs://cluster/shared"
    assert get_shared_folder(session) == "hdfs://cluster/shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    context, barrier = spark.sparkContext, Barrier(2)

    def action(name):
        context.setLocalProperty("own", name)
        barrier.wait()
        return context.getLocalProperty("own"), context.getLocalProperty("inherited")

    context.setLocalProperty("inherited", "yes")
    results = run_concurrently(spark, [partial(action, "a"), partial(action, "b")])
    assert results == [("a", "yes"), ("b", "yes")]
