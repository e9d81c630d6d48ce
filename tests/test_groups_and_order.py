"""Tests that group aggregates, gaps and row numbers are exact under any plan and distributed."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from riskloom.operators.aggregate import SUM, aggregate_with_distinct_counts
from riskloom.operators.groups import SkewAwareGroups, find_hot_keys
from riskloom.operators.ordering import (
    sort_and_number_rows,
    number_rows,
    with_preceding_aggregates,
)
from riskloom.operators.ranking import area_under_roc
from riskloom.runtime import create_small_dataframe
from tests.support import rows

SKEWED_KEY = 7


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    values = [None, *range(-20, 20)]
    return [
        (row_id, rng.choice([SKEWED_KEY, rng.randrange(200), None]), rng.choice(values))
        for row_id in range(3000)
    ]


@pytest.fixture(scope="module")
def table(spark, records):
    return create_small_dataframe(
        spark, records, "id long, key long, value long"
    ).repartition(5, "id")


def test_find_hot_keys_returns_only_skewed_key(spark, table):
    assert find_hot_keys(table, "key") == [SKEWED_KEY]
    assert find_hot_keys(spark.range(5000), "id") == []
    assert find_hot_keys(spark.range(0), "id") == []


@pytest.mark.parametrize("hot_keys", [None, [], [SKEWED_KEY, 3, 999], list(range(200))])
def test_results_are_independent_of_hot_key_selection(table, records, hot_keys):
    groups = defaultdict(list)
    for row_id, key, value in records:
        if key is not None:
            groups[key].append((value is None, value, row_id))
    expected = []
    for key, group_rows in groups.items():
        non_null = [value for _, value, _ in group_rows if value is not None]
        prev_value = None
        for rank, (_, value, row_id) in enumerate(sorted(group_rows), start=1):
            gap = None if None in (value, prev_value) else value - prev_value
            expected.append(
                (row_id, key, value, len(non_null), len(set(non_null)), gap, rank)
            )
            prev_value = value

    result = (
        SkewAwareGroups.of(table, "key", hot_keys)
        .with_totals({"present": count("value")}, distinct={"different": "value"})
        .with_gap("gap", "value", ties=["id"], rank="rank")
    )
    assert rows(result.rows()) == sorted(expected)


def test_ranks_are_stable_after_shuffle_output_loss(spark, table):
    ranked_df = (
        SkewAwareGroups.of(table, "key")
        .with_gap("gap", "value", ties=["id"], rank="rank")
        .rows()
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    actual = []
    for index, row in enumerate(ranked_df.toLocalIterator()):
        actual.append(tuple(row))
        if index % 200 == 0:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(actual) == rows(ranked_df)


def test_lookup_joins_both_hot_and_regular_keys(spark, table, records):
    lookup_df = spark.range(100).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    actual_df = (
        SkewAwareGroups.of(table, "key")
        .with_lookup(lookup_df)
        .rows()
        .select("id", "twice")
    )
    keyed_rows = [(row_id, key) for row_id, key, _ in records if key is not None]
    assert rows(actual_df) == [
        (row_id, key * 2 if key < 100 else None) for row_id, key in keyed_rows
    ]


def test_bitmap_distinct_counts_match_spark_count_distinct(spark):
    rng = random.Random(4)
    values = [None, -(2**63), 2**63 - 1, -65, -64, -1, 0, 63, 64, *range(200, 230)]
    data = [(rng.randrange(40), *rng.choices(values, k=2)) for _ in range(900)]
    df = create_small_dataframe(
        spark, [*data, (99, None, None)], "key long, a long, b long"
    )
    actual_df = aggregate_with_distinct_counts(
        df, ["key"], {"n": (SUM, lit(1))}, {"x": "a", "y": "b"}
    )
    expected_df = df.groupBy("key").agg(
        count("*"), count_distinct("a"), count_distinct("b")
    )
    assert rows(actual_df) == rows(expected_df)


def test_numbering_duplicate_rows_is_distributed_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=16).select(
        lit(1).alias("k"), lit(5).alias("v")
    )
    numbered_df = with_preceding_aggregates(
        duplicates_df, "k", ["v"], {"before": (SUM, lit(1))}
    )
    actual = numbered_df.select("before", spark_partition_id()).collect()
    assert sorted(n_preceding or 0 for n_preceding, _ in actual) == list(range(8000))
    assert max(Counter(partition_id for _, partition_id in actual).values()) <= 4000


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_row_numbers_are_consecutive_and_preserve_order(spark, size):
    positions = random.Random(2).sample(range(-(2**61), 2**61), size)
    df = create_small_dataframe(
        spark, [(position,) for position in positions], "position long"
    )
    numbered = number_rows(df.repartition(6).orderBy("position"))
    assert numbered.count == size
    assert [(row.row_pos, row.position) for row in numbered.frame.collect()] == list(
        enumerate(sorted(positions))
    )


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_sort_and_number_rows_handles_ties_and_nulls(spark, size):
    df = spark.range(size).selectExpr(
        "nullif(id * 37 % 101, 5) AS day", "string(id % 7) AS tag"
    )
    actual = [tuple(row) for row in sort_and_number_rows(df, ["day", "tag"]).collect()]
    assert actual == [(*row, index) for index, row in enumerate(rows(df))]


def test_area_under_roc_matches_pairwise_computation(spark):
    rng = random.Random(3)
    data = [("ties", float(rng.randrange(30)), rng.random() < 0.3) for _ in range(400)]
    positives = [score for _, score, is_positive in data if is_positive]
    negatives = [score for _, score, is_positive in data if not is_positive]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    data += [("ties", None, True), ("ties", float("nan"), False)]
    data += [("one class", 1.0, True), ("unscored", None, True)]
    df = create_small_dataframe(
        spark, data, "name string, score double, positive boolean"
    )
    assert rows(area_under_roc(df, "name", "score", col("positive"))) == [
        ("one class", 1, 0, None),
        (
            "ties",
            len(positives),
            len(negatives),
            u_statistic / (len(positives) * len(negatives)),
        ),
        ("unscored", 0, 0, None),
    ]
