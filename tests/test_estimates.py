"""Tests that approximate profiling results stay within their error bounds."""

import bisect
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col, when

from riskloom.operators import profiling
from riskloom.queries import audits
from riskloom.tables import INPUT_TABLES
from tests.support import rows


def load_non_missing_values(data_dir, tables):
    """Return column values keyed by (table, column), excluding NULL and NaN."""
    return {
        (table, col_name): [
            value for value in values if value is not None and value == value
        ]
        for table in tables
        for col_name, values in pq.read_table(f"{data_dir}/{table}.parquet")
        .to_pydict()
        .items()
    }


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    column_values = load_non_missing_values(data_dir, INPUT_TABLES)
    actual = rows(audits.approx_column_cardinality(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(column_values)
    for table, col_name, n_present, approx_count in actual:
        exact_count = len(set(column_values[table, col_name]))
        assert n_present == len(column_values[table, col_name])
        assert abs(approx_count - exact_count) <= (
            max(0.05 * exact_count, 2) if exact_count else 0
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    column_values = load_non_missing_values(data_dir, audits.AMOUNT_TABLES)
    amounts = {
        key: sorted(values)
        for key, values in column_values.items()
        if key[1].startswith("amt_")
    }
    actual = rows(audits.approx_amount_quantiles(spark, data_dir))
    expected_keys = [
        (*key, percentile)
        for key in sorted(amounts)
        for percentile in audits.PERCENTILES
    ]
    assert [row[:3] for row in actual] == expected_keys
    for table, col_name, percentile, n_values, value in actual:
        values = amounts[table, col_name]
        min_rank = bisect.bisect_left(values, value) + 1
        max_rank = bisect.bisect_right(values, value)
        target_rank = len(values) * percentile / 100
        tolerance = 0.001 * len(values) + 1
        assert n_values == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    expected = []
    for (table, col_name), keys in load_non_missing_values(
        data_dir, INPUT_TABLES[2:]
    ).items():
        if col_name == ("sk_id_bureau" if table == "bureau_balance" else "sk_id_curr"):
            counts = Counter(keys).items()
            expected += [
                (table, key, len(keys), n) for key, n in counts if n * 200 >= len(keys)
            ]
    assert rows(audits.approx_heavy_keys(spark, data_dir)) == sorted(expected)


def test_error_bounds_hold_when_merging_sketches_across_partitions(spark):
    n_rows = 400_000
    df = spark.range(n_rows, numPartitions=64).select(
        (col("id") * 7919 % n_rows).alias("rank"),
        when(col("id") % 200 == 0, -1).otherwise(col("id")).alias("key"),
    )
    assert (
        abs(rows(profiling.cardinality_profile(df.drop("key")))[0][2] - n_rows)
        <= 0.05 * n_rows
    )
    for _, percentile, _, value in rows(
        profiling.profile_quantiles(df, ["rank"], [1, 50, 99])
    ):
        assert abs(value - n_rows * percentile / 100) <= 0.001 * n_rows
    assert rows(profiling.find_heavy_hitters(df, "key", 0.005)) == [
        (-1, n_rows, n_rows // 200)
    ]


def test_profiling_handles_empty_dataframe(spark):
    empty_df = spark.range(0)
    assert rows(profiling.missing_profile(empty_df)) == [("id", 0, 0, None)]
    assert rows(profiling.profile_cardinality(empty_df)) == [("id", 0, 0, 0, 0)]
    assert rows(profiling.cardinality_profile(empty_df)) == [("id", 0, 0)]
    assert rows(profiling.profile_quantiles(empty_df, ["id"], [50])) == [
        ("id", 50, 0, None)
    ]
    assert rows(profiling.find_heavy_hitters(empty_df, "id", 0.1)) == []
