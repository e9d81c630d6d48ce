"""Tests that merges, refreshes and backfills are idempotent and recover from interruptions."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import day, lit, pmod, xxhash64

from riskloom.cli import main
from riskloom.jobs.backfill import PaymentSnapshots
from riskloom.jobs.deliveries import BureauFeatureStore, ingest_delivery, merge_delivery
from riskloom.jobs.incremental import MonthlyStatusStore, PaymentRollupStore
from riskloom.plans.payments import payment_summary
from riskloom.queries import sql
from riskloom.runtime import settings, create_small_dataframe
from riskloom.sources.csv_files import write_csv
from riskloom.sources.dataset import load_table
from riskloom.sources.versions import VersionedFolder
from tests.support import (
    assert_tables_equal,
    rows,
    run_duckdb_query,
    measure_shuffle_rows,
    stop_at_commit,
)
from tests.test_bureau_features import LOAN_SCHEMA, LOANS


def merge_with_failure_and_replay(store, df):
    """Merge three batches out of order, interrupting the second once and replaying the first."""
    batch_col = pmod(xxhash64(*df.columns), lit(3))
    store.merge(df.filter(batch_col == 2), 2)
    with stop_at_commit(), pytest.raises(InterruptedError):
        store.merge(df.filter(batch_col == 0), 0)
    for batch_number in (0, 2, 1):
        store.merge(df.filter(batch_col == batch_number), batch_number)
    return store.read()


def test_payment_batches_are_merged_exactly_once(spark, awkward_dir, tmp_path):
    payments = load_table(spark, awkward_dir, "installments_payments")
    store = PaymentRollupStore(spark, str(tmp_path), payment_summary(payments))
    actual = merge_with_failure_and_replay(store, payments)
    expected = run_duckdb_query(
        sql.load_statement("stream_payments_rollup"), awkward_dir
    )
    assert_tables_equal(actual.drop("last_batch"), expected)
    assert all(str(tmp_path) in file for file in actual.inputFiles())


def test_incremental_report_merges_match_full_upsert(spark, awkward_dir, tmp_path):
    reports = load_table(spark, awkward_dir, "bureau_balance")
    actual = merge_with_failure_and_replay(
        MonthlyStatusStore(spark, str(tmp_path)), reports
    )
    assert_tables_equal(
        actual,
        run_duckdb_query(sql.load_statement("bureau_balance_upsert"), awkward_dir),
    )


def test_cli_merges_csv_batches(spark, tiny_dir, tmp_path):
    def merge_via_cli(command, name):
        df = load_table(spark, tiny_dir, name)
        output = str(tmp_path / name)
        for batch_number in (0, 1):
            batch_path = str(tmp_path / f"{name}-{batch_number}.csv")
            write_csv(df.filter(day("received_at") % 2 == batch_number), batch_path)
            cli_args = ["--batch", batch_path, "--output", output]
            assert main([command, *cli_args, "--number", str(batch_number)]) == 0
        return df, output

    payments, output = merge_via_cli("merge-payments", "installments_payments")
    actual = (
        PaymentRollupStore(spark, output, payment_summary(payments))
        .read()
        .drop("last_batch")
    )
    assert_tables_equal(
        actual, run_duckdb_query(sql.load_statement("stream_payments_rollup"), tiny_dir)
    )
    actual = MonthlyStatusStore(
        spark, merge_via_cli("merge-reports", "bureau_balance")[1]
    ).read()
    assert_tables_equal(
        actual, run_duckdb_query(sql.load_statement("bureau_balance_upsert"), tiny_dir)
    )


def test_rejected_lines_are_quarantined_verbatim(spark, awkward_dir, tmp_path):
    lines = load_table(spark, awkward_dir, "bureau_csv")
    delivery = ingest_delivery(spark, lines, str(tmp_path))
    raw_lines = dict(lines.collect())
    quarantined = delivery.quarantined.collect()
    assert {row.reject_reason for row in quarantined} == {
        "malformed",
        "bad_number",
        "missing_id",
    }
    assert all(row.line == raw_lines[row.file_pos] for row in quarantined)
    assert delivery.accepted.filter("sk_id_bureau IS NULL").isEmpty()
    assert delivery.accepted.count() + len(quarantined) == delivery.records.count()


def test_delivery_merge_is_idempotent(spark, awkward_dir, tmp_path, capsys):
    source = pq.read_table(f"{awkward_dir}/bureau_csv.parquet").sort_by("file_pos")
    file = tmp_path / "delivery.csv"
    output = str(tmp_path / "out")
    file.write_text("\n".join(source["line"].to_pylist()))
    cli_args = ["--input", awkward_dir, "--delivery", str(file), "--output", output]
    with stop_at_commit(after=1), pytest.raises(InterruptedError):
        main(["merge-delivery", *cli_args])
    assert main(["merge-delivery", *cli_args]) == 0
    merged = spark.read.parquet(capsys.readouterr().out.strip())
    assert_tables_equal(
        merged,
        run_duckdb_query(sql.load_statement("bureau_delivery_upsert"), awkward_dir),
    )
    remerged = merge_delivery(
        spark, merged, load_table(spark, awkward_dir, "bureau_csv"), output
    )
    assert_tables_equal(remerged.drop("merge_action"), merged.drop("merge_action"))


def test_delivery_merge_preserves_earlier_deliveries(spark, tiny_dir, tmp_path, capsys):
    for loan_id in (1, 2):
        file = tmp_path / f"{loan_id}.csv"
        file.write_text(f"{loan_id},7,Active,car,-5,1,4,2,0,0,,\n")
        cli_args = [
            "--input",
            tiny_dir,
            "--delivery",
            str(file),
            "--output",
            str(tmp_path / "out"),
        ]
        assert main(["merge-delivery", *cli_args]) == 0
    merged = spark.read.parquet(capsys.readouterr().out.split()[-1])
    delivered = merged.filter("sk_id_curr = 7").select("sk_id_bureau", "merge_action")
    assert rows(delivered) == [(1, "kept"), (2, "inserted")]
    assert merged.count() == load_table(spark, tiny_dir, "bureau").count() + 2


def test_small_batch_shuffles_only_affected_keys(spark, regular_dir, tmp_path):
    names = ("installments_payments", "bureau_balance", "bureau")
    payments, reports, loans = (load_table(spark, regular_dir, name) for name in names)
    rollup_store = PaymentRollupStore(
        spark, str(tmp_path / "payments"), payment_summary(payments)
    )
    status_store = MonthlyStatusStore(spark, str(tmp_path / "statuses"))
    feature_store = BureauFeatureStore(spark, str(tmp_path / "features"))
    line = f"{loans.first().sk_id_bureau},7,Active,car,-5,1,4,2,0,0,,"
    lines = create_small_dataframe(spark, [(0, line)], "file_pos long, line string")
    delivery = ingest_delivery(spark, lines, str(tmp_path / "delivery"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for store, df in ((rollup_store, payments), (status_store, reports)):
            small_batch = create_small_dataframe(spark, df.take(3), df.schema.toDDL())
            assert measure_shuffle_rows(spark, partial(store.merge, df, 0)) > 1000
            store.merge(df, 1)
            assert (
                measure_shuffle_rows(spark, partial(store.merge, small_batch, 2)) < 30
            )
        assert (
            measure_shuffle_rows(spark, partial(feature_store.initialise, loans)) > 1000
        )
        assert (
            measure_shuffle_rows(
                spark, partial(feature_store.refresh, loans, delivery, "monday")
            )
            < 300
        )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_refresh_reassigns_loans_between_applicants(spark, tmp_path, max_broadcast):
    loans = create_small_dataframe(spark, LOANS, LOAN_SCHEMA)
    records = ["21,3,Active,car,-5,1,4,2,0,0,,", "51,5,Closed,car,-5,1,0,0,0,0,,"]
    lines = create_small_dataframe(
        spark, enumerate(records), "file_pos long, line string"
    )
    delivery = ingest_delivery(spark, lines, str(tmp_path / "delivery"))
    store = BureauFeatureStore(spark, str(tmp_path / "features"), max_broadcast)
    store.initialise(loans)
    for delivery_name in ("monday", "monday", "sent again"):
        store.refresh(loans, delivery, delivery_name)
        assert rows(store.read()) == [
            (1, 4, 0.75, 0.25, None),
            (3, 2, 1.0, -1.5, delivery_name),
            (4, 4, 1.0, 1.0, None),
            (5, 1, 0.0, None, delivery_name),
        ]


def test_backfill_resumes_and_rebuilds_selected_years(spark, tiny_dir, tmp_path):
    payments = load_table(spark, tiny_dir, "installments_payments")
    years = [2017, 2023, 2024]
    snapshots = PaymentSnapshots(spark, str(tmp_path))

    def get_snapshot_paths():
        return [
            VersionedFolder(spark, f"{tmp_path}/snapshot_year={y}").current()
            for y in years
        ]

    with stop_at_commit(after=1), pytest.raises(InterruptedError):
        snapshots.backfill(payments, years)
    assert len(snapshots.backfill(payments, years)) == 2
    assert snapshots.backfill(payments, years) == []

    before = get_snapshot_paths()
    cli_args = ["--input", tiny_dir, "--output", str(tmp_path)]
    assert main(["backfill", *cli_args, "--years", "2023", "--rebuild"]) == 0
    assert [old == new for old, new in zip(before, get_snapshot_paths())] == [
        True,
        False,
        True,
    ]
    expected_sql = f"FROM ({sql.load_statement('payments_rollup_backfill')}) WHERE snapshot_year IN {years}"
    assert_tables_equal(snapshots.read(years), run_duckdb_query(expected_sql, tiny_dir))
