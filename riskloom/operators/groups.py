"""Skew-aware operators that add group aggregates and lag differences to every row.

For non-skewed keys a window is the cheapest plan: one shuffle serves any number of aggregates and
sort orders. But a pooled account with a third of all rows would land in a single task.
``SkewAwareGroups`` detects such hot keys first and processes their rows with a separate plan. Both
plans are exact, so the sample used for detection affects only the run time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
)

from riskloom.functions.columns import column, alias_columns
from riskloom.functions.missing import null_to_zero
from riskloom.operators.aggregate import MAX, SUM, build_partial_aggregates
from riskloom.operators.ordering import (
    build_preceding_aggregates,
    with_preceding_aggregates,
)
from riskloom.runtime import get_shuffle_partitions

# Maximum number of hot keys, which bounds the size of the data broadcast for them.
MAX_HOT_KEYS = 10_000

# Expected sample count for a key at the threshold; enough to estimate its size within 20%.
_SAMPLED_ROWS_PER_HOT_KEY = 100

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys that each fill more than about half of an average shuffle partition."""
    max_keys = min(2 * get_shuffle_partitions(df.sparkSession), MAX_HOT_KEYS)
    fraction = min(1.0, max_keys * _SAMPLED_ROWS_PER_HOT_KEY / max(df.count(), 1))
    top_keys_df = (
        df.select(key)
        .sample(fraction=fraction, seed=0)
        .groupBy(key)
        .agg(count(key).alias("_sampled"))
        .filter(col("_sampled") >= _SAMPLED_ROWS_PER_HOT_KEY)
        .orderBy(desc("_sampled"))
        .limit(max_keys)
    )
    return [row[key] for row in top_keys_df.collect()]


@dataclass(frozen=True)
class SkewAwareGroups:
    """A DataFrame split into rows with hot keys and rows with non-skewed keys."""

    key: str
    hot_keys: Sequence
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, key: str, hot_keys: Sequence | None = None
    ) -> SkewAwareGroups:
        """Group ``df`` by ``key``, dropping NULL keys. Pass ``hot_keys`` to skip detection."""
        hot_keys = find_hot_keys(df, key) if hot_keys is None else hot_keys
        keyed_df = df.filter(column(key).isNotNull())
        if not hot_keys:
            return cls(key, hot_keys, keyed_df, None)
        is_hot = column(key).isin(*hot_keys)
        return cls(key, hot_keys, keyed_df.filter(~is_hot), keyed_df.filter(is_hot))

    def rows(self) -> DataFrame:
        """Return the union of the non-skewed and hot-key rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def with_columns(self, columns: Mapping[str, Column]) -> SkewAwareGroups:
        """Add or replace columns using row-level expressions."""
        return self._apply(lambda df: df.withColumns(dict(columns)))

    def with_totals(
        self,
        aggregates: Mapping[str, Column],
        distinct: Mapping[str, str] | None = None,
    ) -> SkewAwareGroups:
        """Add group-level aggregates and distinct counts of the columns named in ``distinct``.

        Each aggregate must be a bare aggregate function, as a window requires. Hot-key rows are
        not shuffled: their aggregates are added with a broadcast join.
        """
        distinct_specs = (distinct or {}).items()

        def add_window_totals(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(self.key)
            totals = {
                name: aggregate.over(window) for name, aggregate in aggregates.items()
            }
            # In sorted order, a value first occurs where it differs from the previous one. NULLs
            # sort first and equal the NULL lag of the first row, so they are never counted.
            is_first_occurrence = {
                name: ~column(source_col).eqNullSafe(
                    lag(column(source_col)).over(window.orderBy(column(source_col)))
                )
                for name, source_col in distinct_specs
            }
            counts = {
                name: count_if(column(name)).over(window)
                for name in is_first_occurrence
            }
            columns = map(column, (*df.columns, *totals, *counts))
            return (
                df.withColumns(is_first_occurrence)
                .withColumns(totals | counts)
                .select(*columns)
            )

        def add_broadcast_totals(df: DataFrame) -> DataFrame:
            counts = {
                name: count_distinct(column(source_col))
                for name, source_col in distinct_specs
            }
            totals_df = df.groupBy(self.key).agg(
                *alias_columns({**aggregates, **counts})
            )
            columns = map(column, (*df.columns, *aggregates, *counts))
            return df.join(broadcast(totals_df), self.key, "left").select(*columns)

        return self._apply(add_window_totals, add_broadcast_totals)

    def with_gap(
        self,
        output_col: str,
        value: Column | str,
        ties: Sequence[str] = (),
        rank: str | None = None,
    ) -> SkewAwareGroups:
        """Add ``value`` minus the previous value in its group, sorted ascending with NULLs last.

        The difference is NULL for a group's first row and for a NULL value. ``ties`` lists the
        tie-breaker columns. ``rank`` names an optional column for the 1-based row number.
        """
        order_by = [column(sort_col).asc_nulls_last() for sort_col in ("_value", *ties)]
        # In ascending order, the previous value is the maximum over all preceding rows.
        agg_specs = {"_before": (MAX, col("_value"))}
        output_exprs = {output_col: col("_value") - col("_before")}
        if rank:
            agg_specs["_rows_before"] = (SUM, lit(1))
            output_exprs[rank] = null_to_zero("_rows_before") + 1
        window_exprs = build_preceding_aggregates(
            [self.key], order_by, build_partial_aggregates(agg_specs)
        )
        return (
            self.with_columns({"_value": column(value)})
            ._apply(
                lambda df: df.withColumns(window_exprs),
                lambda df: with_preceding_aggregates(df, self.key, order_by, agg_specs),
            )
            ._apply(lambda df: df.withColumns(output_exprs).drop("_value", *agg_specs))
        )

    def with_lookup(self, lookup_df: DataFrame) -> SkewAwareGroups:
        """Left-join a lookup table of any size with one row per key; unmatched keys get NULL."""

        def broadcast_join(df: DataFrame) -> DataFrame:
            hot_lookup_df = lookup_df.filter(column(self.key).isin(*self.hot_keys))
            return df.join(broadcast(hot_lookup_df), self.key, "left")

        return self._apply(
            lambda df: df.join(lookup_df, self.key, "left"), broadcast_join
        )

    def thinned(self, pre_aggregate: Transform) -> SkewAwareGroups:
        """Pre-aggregate only the hot groups, for cases where they then fit a regular window."""
        return self._apply(lambda df: df, pre_aggregate)

    def _apply(
        self, transform: Transform, hot_transform: Transform | None = None
    ) -> SkewAwareGroups:
        hot_df = None if self.hot is None else (hot_transform or transform)(self.hot)
        return replace(self, ordinary=transform(self.ordinary), hot=hot_df)
