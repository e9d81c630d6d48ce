"""Tests that streaming jobs resume from checkpoints with exactly-once results."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.cli import main
from riskloom.queries import sql, streams
from riskloom.runtime import settings
from riskloom.sources.dataset import load_table, load_tables
from riskloom.streaming import features
from riskloom.streaming.arrivals import read_landing_stream
from riskloom.streaming.sinks import UpsertSink
from riskloom.tables import RAW_FILE_SCHEMAS
from tests.support import assert_tables_equal, run_duckdb_query, stop_at_commit

HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


class LandingFolder:
    """A landing folder that receives a source table as three Parquet files."""

    def __init__(self, data_dir, table, base_dir):
        self.rows = pq.read_table(f"{data_dir}/{table}.parquet")
        self.folder = base_dir / "landing"
        self.folder.mkdir()

    def deliver(self, part):
        part_rows = self.rows.take(list(range(part, self.rows.num_rows, 3)))
        pq.write_table(part_rows, self.folder / f"_{part}")
        (self.folder / f"_{part}").rename(self.folder / f"{part}.parquet")


@pytest.mark.parametrize(
    ("query", "table", "make_job"),
    [
        (
            "stream_payments_rollup",
            "installments_payments",
            features.payments_rollup_job,
        ),
        ("stream_card_latest_state", "credit_card_balance", features.card_state_job),
        ("stream_missing_monitor", "credit_card_balance", features.missing_monitor_job),
        ("stream_bureau_status_history", "bureau_balance", features.status_history_job),
    ],
)
def test_recovers_from_failure_before_and_after_commit(
    spark, awkward_dir, tmp_path, query, table, make_job
):
    landing = LandingFolder(awkward_dir, table, tmp_path)
    static_dfs = (
        [load_table(spark, awkward_dir, "bureau")] if table == "bureau_balance" else []
    )

    def catch_up():
        stream = read_landing_stream(
            spark, str(landing.folder), RAW_FILE_SCHEMAS[table]
        )
        return make_job(stream, *static_dfs, str(tmp_path / "out")).catch_up()

    landing.deliver(0)
    catch_up()
    landing.deliver(1)
    for committed in (False, True):
        with stop_at_commit(committed=committed), pytest.raises(
            StreamingQueryException
        ):
            catch_up()
    landing.deliver(2)
    assert_tables_equal(
        catch_up(), run_duckdb_query(sql.load_statement(query), awkward_dir)
    )


def test_cli_resumes_from_checkpoint(spark, tiny_dir, tmp_path):
    landing = LandingFolder(tiny_dir, "credit_card_balance", tmp_path)
    output = str(tmp_path / "out")
    for part in range(3):
        landing.deliver(part)
        assert (
            main(
                [
                    "stream",
                    "cards",
                    "--landing",
                    str(landing.folder),
                    "--output",
                    output,
                ]
            )
            == 0
        )
    actual = UpsertSink(spark, output, ["sk_id_prev"]).read()
    assert_tables_equal(
        actual,
        run_duckdb_query(sql.load_statement("stream_card_latest_state"), tiny_dir),
    )


def test_applications_are_appended_exactly_once(spark, awkward_dir, tmp_path):
    landing = LandingFolder(awkward_dir, "application_test", tmp_path)
    tables = load_tables(spark, awkward_dir)
    stream = read_landing_stream(
        spark, str(landing.folder), tables["application_test"].schema
    )
    job = features.application_features_job(stream, tables, str(tmp_path / "out"))
    landing.deliver(0)
    job.catch_up()
    landing.deliver(1)
    job.catch_up()
    # Delete the last batch's commit log entry so Spark treats it as incomplete and replays it.
    for entry in ("1", ".1.crc"):
        (tmp_path / "out" / "checkpoint" / "commits" / entry).unlink()
    landing.deliver(2)
    expected = run_duckdb_query(
        sql.load_statement("stream_application_features"), awkward_dir
    )
    assert_tables_equal(job.catch_up(), expected)


def test_running_stream_uses_caller_state_store_settings(spark, tiny_dir, tmp_path):
    landing = LandingFolder(tiny_dir, "installments_payments", tmp_path)
    stream = read_landing_stream(
        spark, str(landing.folder), RAW_FILE_SCHEMAS["installments_payments"]
    )
    job = features.payments_rollup_job(stream, str(tmp_path / "out"))
    with settings(spark, {features.STATE_STORE_SETTING: HDFS_STATE_STORE_PROVIDER}):
        query = job.start("100 milliseconds", state_partitions=2)
    try:
        for part in range(3):
            landing.deliver(part)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_tables_equal(
        job.table.read(),
        run_duckdb_query(sql.load_statement("stream_payments_rollup"), tiny_dir),
    )
    offset_log = (tmp_path / "out" / "checkpoint" / "offsets" / "0").read_text()
    assert (
        HDFS_STATE_STORE_PROVIDER in offset_log
        and '"spark.sql.shuffle.partitions":"2"' in offset_log
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_state_partitions_are_independent_of_file_count(
    spark, tiny_dir, tmp_path, monkeypatch
):
    payments = spark.read.parquet(f"{tiny_dir}/installments_payments.parquet")
    payments.repartition(20).write.parquet(
        str(tmp_path / "installments_payments.parquet")
    )
    monkeypatch.setattr(
        streams, "scratch_folder", lambda _, label: str(tmp_path / label)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        streams.stream_payments_rollup(spark, str(tmp_path))
    assert len(list(tmp_path.glob("landing/*.parquet"))) > 2
    assert len(list(tmp_path.glob("payments/checkpoint/state/0/[0-9]*"))) == 2
