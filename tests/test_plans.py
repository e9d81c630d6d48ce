"""Tests for physical plan scalability: shuffles, skew handling, pruning and pushdown."""

import re

import pytest

from riskloom.jobs.export import export_features
from riskloom.operators.groups import SkewAwareGroups
from riskloom.plans import bureau_loans
from riskloom.plans.applications import union_applications
from riskloom.plans.matrix import Encoders, join_features
from riskloom.plans.payments import roll_up_by_contract, roll_up_payments
from riskloom.queries import bureau, histories, steps
from riskloom.runtime import settings
from riskloom.sources.dataset import load_table, load_tables
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so small tables are planned like large ones."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_shuffle_keys(plan: str) -> list[str]:
    """Return a sorted list of the partitioning keys of each shuffle in a plan."""
    keys = re.findall(r"Exchange \w+partitioning\((.*?), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def test_feature_matrix_shuffles_each_table_once_by_applicant(spark, tiny_dir):
    tables = load_tables(spark, tiny_dir)
    applications = union_applications(
        tables["application_train"], tables["application_test"]
    )
    joined, _ = join_features(applications, tables, Encoders.fit(applications, tables))
    plan = get_physical_plan(joined.frame)
    # Applications, five rollups and end dates shuffle by applicant; loans join reports on loan ID.
    assert get_shuffle_keys(plan) == ["sk_id_bureau"] * 2 + ["sk_id_curr"] * 7 + [
        "sk_id_curr, day"
    ]
    for forbidden in (
        "Broadcast",
        "SortAggregate",
        "ObjectHashAggregate",
        "SinglePartition",
    ):
        assert forbidden not in plan
    assert "received_at" not in plan


def test_export_prunes_partitions_without_materializing_lines(
    spark, tiny_dir, tmp_path
):
    lines = export_features(spark, tiny_dir, str(tmp_path))
    plan = get_physical_plan(lines)
    assert "ExistingRDD" not in plan
    assert re.findall(r"PartitionFilters: \[[^\]]* = (\w+)\)\]", plan) == [
        "train",
        "test",
    ]
    positions_plan = get_physical_plan(lines.select("row_pos", "sk_id_curr"))
    assert not any(
        "array" in schema for schema in re.findall("ReadSchema: .*", positions_plan)
    )


def test_loan_features_share_one_shuffle_without_hot_keys(spark, tiny_dir):
    loans = bureau_loans.clean_loans(load_table(spark, tiny_dir, "bureau"))
    grouped = bureau_loans.with_owner_statistics(
        SkewAwareGroups.of(loans, "sk_id_curr", hot_keys=[])
    )
    grouped = bureau_loans.with_mean_end_gap(bureau_loans.with_credit_gap(grouped))
    assert get_shuffle_keys(get_physical_plan(grouped.rows())) == ["sk_id_curr"]


def test_hot_key_aggregates_use_broadcast_join_instead_of_window(spark, awkward_dir):
    grouped = bureau_loans.group_loans_by_applicant(
        load_table(spark, awkward_dir, "bureau")
    )
    plan = get_physical_plan(bureau_loans.with_owner_statistics(grouped).hot)
    assert "BroadcastHashJoin" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "query",
    [
        histories.payments_rollup,
        histories.pos_cash_rollup,
        histories.previous_application_rollup,
        histories.payment_discipline,
    ],
)
def test_rollups_partially_aggregate_before_single_shuffle(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert get_shuffle_keys(plan) == ["sk_id_curr"]
    assert "partial_" in plan.partition("Exchange")[2]


def test_hot_contract_id_triggers_adaptive_skew_join(spark):
    payments = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS sk_id_curr",
        "IF(id % 2 = 0, 0, id) AS sk_id_prev",
        "1L AS num_instalment_number",
        "1L AS num_instalment_version",
        "id AS days_instalment",
        "double(id) AS amt_payment",
    )
    previous = spark.range(1000).selectExpr("id AS sk_id_prev", "1D AS amt_credit")
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_skew_thresholds):
        rollup = roll_up_by_contract(payments, previous)
        assert len(rollup.collect()) == 60_000
    assert "skew=true" in get_physical_plan(rollup)


def test_bucketing_by_applicant_avoids_shuffle(spark, tiny_dir):
    payments = load_table(spark, tiny_dir, "installments_payments")
    payments.write.bucketBy(4, "sk_id_curr").saveAsTable("bucketed_payments")
    assert "Exchange" not in get_physical_plan(
        roll_up_payments(spark.table("bucketed_payments"))
    )


def test_scans_prune_columns_and_push_down_filters(spark, tiny_dir):
    plan = get_physical_plan(bureau.bureau_active_share(spark, tiny_dir))
    assert "struct<sk_id_bureau:bigint,sk_id_curr:bigint,credit_active:string>" in plan
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(histories.pos_recent_rollups(spark, tiny_dir))
    assert "GreaterThanOrEqual(months_balance,-24)" in plan


@pytest.mark.parametrize("query", [steps.filter_rows, bureau.bureau_rollup])
def test_future_end_date_filter_is_pushed_down(spark, tiny_dir, query):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThan(days_credit_enddate,0.0)" in get_physical_plan(
            query(spark, tiny_dir)
        )


def test_distinct_count_avoids_collect_set(spark):
    value_expr = "if(key = 0, NULL, id % 4 DIV key) AS value"
    df = spark.range(30).selectExpr("id % 3 AS key", value_expr)
    counts = (
        SkewAwareGroups.of(df, "key", hot_keys=[])
        .with_totals({}, {"n": "value"})
        .rows()
    )
    plan = get_physical_plan(counts)
    assert "collect_set" not in plan and get_shuffle_keys(plan) == ["key"]
    assert dict(counts.select("key", "n").collect()) == {0: 0, 1: 4, 2: 2}
