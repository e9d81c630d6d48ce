"""Tests for feature encoding, joins, pruning and sparse output against hand-computed values."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count

from riskloom.operators.combine import (
    join_feature_blocks,
    union_with_tag,
    suffix_duplicate_names,
    filter_by_tag,
)
from riskloom.operators.encoding import SHARES_COL, OneHotEncoder, OrdinalEncoder
from riskloom.operators.features import FeatureTable
from riskloom.operators.pruning import MissingRatePruner
from riskloom.operators.schema import conform_to_schema
from riskloom.operators.sparse import SparseFormat, entry_counts, to_row_major_entries
from riskloom.plans.applications import prune_applications
from riskloom.runtime import create_small_dataframe
from tests.support import rows

INF = math.inf


def test_one_hot_sorts_by_code_point_and_encodes_unknown_values_as_zeros(spark):
    values = ["b", None, "\U0001f600", "B", "Ａ", ""]
    encoder = OneHotEncoder.fit(
        create_small_dataframe(spark, enumerate(values), "id long, c string")
    )
    assert encoder.names == ["c_", "c_B", "c_b", "c_Ａ", "c_\U0001f600"]
    test_df = create_small_dataframe(
        spark, enumerate(["", "\U0001f600", None, "new"]), "id long, c string"
    )
    assert rows(encoder.encode(test_df, [], ["id"]).frame) == [
        ([0, 1, 0, 0, 0, 0],),
        ([1, 0, 0, 0, 0, 1],),
        ([2, 0, 0, 0, 0, 0],),
        ([3, 0, 0, 0, 0, 0],),
    ]


@pytest.mark.parametrize("n_levels", [3, 400])
def test_category_shares_match_one_hot_means(spark, n_levels):
    data = [
        (n % 7, f"v{n % n_levels}", ["x", "y", None][n % 7 % 3]) for n in range(900)
    ]
    df = create_small_dataframe(
        spark, [*data, (9, None, None)], "key long, `a.a` string, b string"
    )
    encoder = OneHotEncoder.fit(df)
    expected = (
        encoder.encode(df, ["key"], []).dense().wide().toPandas().groupby("key").mean()
    )
    rollup_df = encoder.roll_up(df, "key", {"n": count("*")})
    rollup_df = rollup_df.withColumn("features", col(SHARES_COL))
    means = FeatureTable(rollup_df, encoder.names).values()
    actual = rows(
        rollup_df.select(
            "key", means, encoder.levels_seen("a.a"), encoder.levels_seen("b")
        )
    )
    assert [row[0] for row in actual] == list(expected.index)
    for key, shares, n_distinct_a, n_distinct_b in actual:
        assert shares == pytest.approx(expected.loc[key].tolist())
        assert n_distinct_a == len({a for row_key, a, _ in data if row_key == key})
        assert n_distinct_b == len(
            {b for row_key, _, b in data if row_key == key and b}
        )


def test_one_hot_handles_empty_vocabulary(spark):
    df = create_small_dataframe(spark, [(1, None)], "id long, c string")
    for input_df in (df, df.drop("c")):
        assert rows(
            OneHotEncoder.fit(input_df).encode(input_df, [], ["id"]).wide()
        ) == [(1.0,)]


def test_wide_table_resolves_case_insensitive_name_collisions(spark):
    df = create_small_dataframe(
        spark, enumerate(["Ab", "ab", "a.`b"]), "id long, c string"
    )
    wide_df = OneHotEncoder.fit(df).encode(df, ["id"], []).wide()
    assert wide_df.columns == ["id", "c_Ab", "c_a.`b", "c_ab~2"]
    assert rows(wide_df) == [(0, 1, 0, 0), (1, 0, 0, 1), (2, 0, 1, 0)]


@pytest.mark.parametrize("extra_levels", [0, 61, 62, 400])
def test_ordinal_encoding_is_consistent_across_vocabulary_sizes(spark, extra_levels):
    values = (
        ["Active"] * 300 + ["XNA", None, "nan"] + [f"s{n}" for n in range(extra_levels)]
    )
    df = create_small_dataframe(spark, enumerate(values), "id long, status string")
    levels = sorted({value or "nan" for value in values})
    encoder = OrdinalEncoder.fit(df, "status")
    encoded_df = encoder.encode(df, "code")
    assert rows(encoded_df.select("id", "code")) == [
        (row_id, levels.index(value or "nan")) for row_id, value in enumerate(values)
    ]
    assert encoded_df.agg(encoder.count_distinct("code")).first()[0] == len(levels)
    unseen_df = create_small_dataframe(spark, [(0, "new")], "id long, status string")
    assert encoder.encode(unseen_df, "code").first().code is None


def test_duplicate_names_are_suffixed_in_pairs_leaving_third_unchanged():
    blocks = [["a", "b"], ["a", "A"], ["a"], ["b", "c"]]
    assert suffix_duplicate_names(blocks) == ["a_x", "b_x", "a_y", "A", "a", "b_y", "c"]


def test_feature_blocks_are_left_joined(spark):
    def make_feature_table(data):
        return FeatureTable.from_columns(
            create_small_dataframe(spark, data, "id long, n double"), ["id"]
        )

    joined = join_feature_blocks(
        make_feature_table([(1, 1.0), (2, 2.0)]),
        [make_feature_table([(1, 5.0), (9, 9.0)])],
        "id",
    )
    assert joined.names == ["n_x", "n_y"]
    assert rows(joined.wide()) == [(1, 1.0, 5.0), (2, 2.0, None)]


def test_union_aligns_columns_by_name_and_can_be_split_by_tag(spark):
    upper_df = create_small_dataframe(spark, [(1, "a"), (1, "a")], "id long, c string")
    lower_df = create_small_dataframe(spark, [(0.5, 2)], "x double, id long")
    union_df = union_with_tag({"upper": upper_df, "lower": lower_df}, "part")
    assert rows(filter_by_tag(union_df, "part", "upper")) == [(1, "a", None)] * 2
    assert rows(filter_by_tag(union_df, "part", "lower")) == [(2, None, 0.5)]


def test_conform_to_schema_reorders_adds_and_casts_columns_without_truncation(spark):
    df = create_small_dataframe(
        spark, [(1.5, None, "2", 0)], "n double, c double, m string, extra long"
    )
    actual_df = conform_to_schema(
        df, {"c": "string", "m": "bigint", "n": "bigint", "absent": "double"}
    )
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "string",
        "double",
        "double",
        "double",
    ]
    assert rows(actual_df) == [(None, 2.0, 1.5, None)]


@pytest.fixture(scope="module")
def gappy(spark):
    data = [
        (n, None if n < 16 else 1.0, math.nan if n < 17 else 1.0, INF)
        for n in range(20)
    ]
    return create_small_dataframe(
        spark, data, "sk_id_curr long, p80 double, p85 double, infinite double"
    )


def test_pruning_uses_strict_threshold_on_train_missing_rates(spark, gappy):
    test_df = create_small_dataframe(
        spark, [(1, None, 1.0, None)], gappy.schema.toDDL()
    )
    pruned = prune_applications(gappy, test_df)
    assert (
        pruned.train.columns == pruned.test.columns == ["sk_id_curr", "p80", "infinite"]
    )
    assert (pruned.train.count(), pruned.test.count()) == (20, 1)
    assert prune_applications(gappy, test_df, 0.8).test.columns == [
        "sk_id_curr",
        "infinite",
    ]
    assert prune_applications(gappy, test_df, 0.9).test.columns == gappy.columns


def test_pruner_rejects_mismatched_features_and_drops_all_when_fit_on_empty_input(
    gappy,
):
    features = FeatureTable.from_columns(gappy, ["sk_id_curr"])
    with pytest.raises(ValueError, match="differ"):
        MissingRatePruner.fit_features(features).prune_features(features.keep([2, 0]))
    pruned = MissingRatePruner.fit_features(
        features.with_frame(features.frame.limit(0))
    ).prune_features(features)
    assert (pruned.names, pruned.frame.count(), pruned.long().count()) == ([], 20, 0)


@pytest.fixture(scope="module")
def sparse_rows(spark):
    data = [
        (1, 2.5, 0.0, None),
        (2, 0.0, -0.0, 0.0),
        (3, 1.0, INF, -INF),
        (4, -1e-9, 0.0078125, 1234567.0),
    ]
    df = create_small_dataframe(spark, data, "id long, a double, b double, c double")
    return FeatureTable.from_columns(df.repartition(3), ["id"])


def test_formats_rows_as_sparse_text(sparse_rows):
    def format_lines(sparse_format, label_col=None):
        lines_df = sparse_rows.frame.select(
            "id", sparse_format.line(sparse_rows, label_col)
        )
        return [line for _, line in rows(lines_df)]

    assert format_lines(SparseFormat(), "id") == [
        "1 0:2.500000 2:-1.000000",
        "2 ",
        "3 0:1.000000 1:inf 2:-inf",
        "4 0:-0.000000 1:0.007812 2:1234567.000000",
    ]
    assert format_lines(SparseFormat("\t", "=>"))[:2] == [
        "0=>2.500000\t2=>-1.000000",
        "",
    ]


def test_null_label_raises_instead_of_dropping_line(sparse_rows):
    null_label_df = sparse_rows.frame.selectExpr("nullif(id, 2) AS label", "features")
    with pytest.raises(PySparkException, match="label"):
        null_label_df.select(SparseFormat().line(sparse_rows, "label")).collect()


def test_entries_are_counted_and_numbered_across_empty_rows(sparse_rows):
    counts_df = sparse_rows.frame.select("id", *entry_counts(sparse_rows).values())
    assert rows(counts_df) == [(1, 2, 1, 0), (2, 0, 0, 0), (3, 3, 0, 2), (4, 3, 0, 0)]
    assert rows(to_row_major_entries(sparse_rows, "id"))[:3] == [
        (0, 0, 1, 0, 2.5),
        (1, 0, 1, 2, None),
        (2, 2, 3, 0, 1.0),
    ]
