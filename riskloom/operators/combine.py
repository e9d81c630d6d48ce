"""Combine DataFrames by union, by join key, or by row position."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate, chain, pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    when,
)

from riskloom.functions.columns import alias_columns
from riskloom.operators.features import (
    ENTRIES_COL,
    ENTRIES_SCHEMA,
    FEATURES_COL,
    FeatureTable,
    Slots,
    SparseFeatureGroup,
    build_feature_name_table,
)
from riskloom.operators.ordering import ROW_POSITION_COL, NumberedRows
from riskloom.runtime import BROADCAST_ROWS, repartition_for_compute, stage


def union_with_tag(dfs_by_tag: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union the DataFrames by column name, storing each one's tag in ``tag_col``.

    Columns missing from an input are filled with NULL.
    """
    tagged_dfs = (
        df.select(lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def filter_by_tag(df: DataFrame, tag_col: str, tag: object) -> DataFrame:
    """Return the rows of a tagged union that match ``tag``, without the tag column."""
    return df.filter(col(tag_col) == tag).drop(tag_col)


def join_summaries(
    parent_df: DataFrame, summaries: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left join summaries with one row per key onto the parent; unmatched keys get NULL.

    Summaries grow with the parent table, so no broadcast hint is used. Their aggregations already
    partition them by the join key, so the chain of joins shuffles only the parent.
    """
    return reduce(
        lambda acc, summary_df: acc.join(summary_df, key, "left"), summaries, parent_df
    )


def prefilter_by_keys(
    dfs: Sequence[DataFrame],
    keys_df: DataFrame,
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> list[DataFrame]:
    """Prefilter without a shuffle, keeping at least the rows matching the stored ``keys_df``.

    A min/max filter on each key column enables file skipping. If the key count is small enough,
    a broadcast semi join also removes the remaining unmatched rows.
    """
    ranges = (array(F.min(name), F.max(name)) for name in keys_df.columns)
    key_count, *bounds = keys_df.agg(count("*"), *ranges).first()
    for name, (lower, upper) in zip(keys_df.columns, bounds):
        dfs = [df.filter(col(name).between(lower, upper)) for df in dfs]
    if key_count > max_broadcast_rows:
        return dfs
    return [df.join(broadcast(keys_df), keys_df.columns, "semi") for df in dfs]


def join_feature_blocks(
    parent: FeatureTable, blocks: Sequence[FeatureTable], key: str
) -> FeatureTable:
    """Append the features of each block to those of the parent; see ``suffix_duplicate_names``."""
    summaries = []
    values = [col(FEATURES_COL)]
    entries = list(parent.runs.values())
    for i, block in enumerate(blocks):
        sparse_cols = {f"_run_{i}_{slot}": expr for slot, expr in block.runs.items()}
        block_values = col(FEATURES_COL).alias(f"_block_{i}")
        summaries.append(
            block.frame.select(key, block_values, *alias_columns(sparse_cols))
        )
        nulls = array_repeat(lit(None).cast("double"), len(block.names))
        values.append(coalesce(f"_block_{i}", nulls))
        entries += [
            coalesce(name, array().cast(ENTRIES_SCHEMA)) for name in sparse_cols
        ]
    # The joins need this shuffle anyway. An explicit repartition keeps the wide output distributed
    # even when the narrow parent table fits in one partition and every block is broadcast.
    joined_df = join_summaries(
        repartition_for_compute(parent.frame, key), summaries, key
    )
    features = {FEATURES_COL: concat(*values)} | (
        {ENTRIES_COL: array(*entries)} if entries else {}
    )
    names = suffix_duplicate_names(table.names for table in (parent, *blocks))
    return FeatureTable(
        joined_df.select(*parent.carried, *alias_columns(features)), names
    )


def suffix_duplicate_names(blocks: Iterable[Slots]) -> Slots:
    """Concatenate the blocks' feature names, suffixing duplicates as each block is appended.

    On a collision, the existing feature becomes ``<name>_x`` and the new one ``<name>_y``. The
    original name is then available again, so a third occurrence gets no suffix.
    """
    blocks = list(blocks)
    if any(isinstance(slot, SparseFeatureGroup) for slot in chain(*blocks)):
        return _suffix_duplicate_names_distributed(blocks)
    names: list[str] = []
    for block in blocks:
        duplicates = set(names) & set(block)
        names = [f"{name}_x" if name in duplicates else name for name in names]
        names += [f"{name}_y" if name in duplicates else name for name in block]
    return names


def _suffix_duplicate_names_distributed(blocks: Sequence[Slots]) -> Slots:
    """Suffix duplicate names on the executors. Each name occurs at most a few times."""
    slots, slot = list(chain(*blocks)), col("slot")
    names_df, window = build_feature_name_table(
        SparkSession.active(), slots
    ), Window.partitionBy("feature")
    for start, stop in pairwise(accumulate(map(len, blocks))):
        suffix = when(slot < start, "_x").when(slot < stop, "_y")
        is_duplicate = F.min(suffix).over(window) != F.max(suffix).over(window)
        names_df = names_df.withColumn(
            "feature", concat_ws("", "feature", when(is_duplicate, suffix))
        )
    names_df = stage(names_df)
    first_name_by_slot = dict(
        names_df.filter("place = 0").select("slot", "feature").collect()
    )
    return [
        (
            SparseFeatureGroup(
                names_df.filter(slot == i).select("place", "feature"), slot_spec.size
            )
            if isinstance(slot_spec, SparseFeatureGroup)
            else first_name_by_slot[i]
        )
        for i, slot_spec in enumerate(slots)
    ]


def join_by_position(left: NumberedRows, right: NumberedRows) -> DataFrame:
    """Join two tables on row position, padding the shorter one with NULL."""
    join_type = "left" if left.count >= right.count else "right"
    return left.frame.join(right.frame, ROW_POSITION_COL, join_type)
