"""A table of numeric features, stored as one array per row.

Feature names contain raw category values, so they may differ only in case, which Spark column names
cannot. Storing the values in an array and the names separately avoids this. It also keeps query
plans narrow enough for whole-stage code generation, regardless of the number of features.

The indicators of a large vocabulary are too numerous to list or store densely. They share one array
slot as a ``SparseFeatureGroup``: their names stay in a DataFrame, and each row stores only its
non-zero values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, groupby, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    try_element_at,
    when,
)

from riskloom.functions.columns import array_literal, quoted
from riskloom.runtime import create_small_dataframe

FEATURES_COL = "features"

# A row's non-zero values for each sparse group in order, sorted by index in the group (``place``).
ENTRIES_COL = "entries"
ENTRIES_SCHEMA = "array<struct<place:int,value:double>>"


@dataclass(frozen=True, eq=False)
class SparseFeatureGroup:
    """``size`` consecutive features, named by a table of zero-based ``place`` and ``feature``.

    The group's slot holds 0, or NULL if all of its features are missing.
    """

    names: DataFrame
    size: int


# The feature name or sparse group for each slot of the features array.
Slots = Sequence[str | SparseFeatureGroup]


def get_slot_offsets(slots: Slots) -> list[int]:
    """Return the starting feature index of each slot, followed by the total feature count."""
    return list(
        accumulate((1 if isinstance(s, str) else s.size for s in slots), initial=0)
    )


def build_feature_name_table(spark: SparkSession, slots: Slots) -> DataFrame:
    """Return each feature's ``slot``, ``place`` in that slot, ``feature_index`` and ``feature``."""
    indexed_slots = list(enumerate(zip(get_slot_offsets(slots), slots)))
    dense_rows = [
        (slot, 0, start, name)
        for slot, (start, name) in indexed_slots
        if isinstance(name, str)
    ]
    names_df = create_small_dataframe(
        spark, dense_rows, "slot int, place int, feature_index int, feature string"
    )
    for slot, (start, group) in indexed_slots:
        if isinstance(group, SparseFeatureGroup):
            group_df = group.names.select(
                lit(slot), "place", col("place") + start, "feature"
            )
            names_df = names_df.union(group_df)
    return names_df


def feature_array(expressions: Iterable[str]) -> Column:
    """Combine SQL expressions into one array of doubles."""
    values = ", ".join(f"CAST({expression} AS DOUBLE)" for expression in expressions)
    return expr(f"CAST(array({values}) AS ARRAY<DOUBLE>)")


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Append ``~2``, ``~3``... to names that repeat an earlier or ``taken`` name, ignoring case."""
    seen = {name.casefold() for name in taken}
    result = []
    for name in names:
        candidate, occurrence = name, 1
        while candidate.casefold() in seen:
            occurrence += 1
            candidate = f"{name}~{occurrence}"
        seen.add(candidate.casefold())
        result.append(candidate)
    return result


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame with a ``features`` array, plus the feature name or sparse group of each slot.

    A table with sparse groups also has an ``entries`` column. All other columns of ``frame``, such
    as the ID and label, are passthrough columns and are never treated as features.
    """

    frame: DataFrame
    names: Slots

    @classmethod
    def from_columns(
        cls,
        df: DataFrame,
        passthrough_cols: Sequence[str],
        feature_cols: Sequence[str] | None = None,
    ) -> FeatureTable:
        """Assemble features from ``feature_cols``, by default all non-passthrough columns."""
        if feature_cols is None:
            feature_cols = [name for name in df.columns if name not in passthrough_cols]
        values = feature_array(map(quoted, feature_cols))
        return cls(
            df.select(*passthrough_cols, values.alias(FEATURES_COL)), list(feature_cols)
        )

    @property
    def carried(self) -> list[str]:
        """The names of the passthrough (non-feature) columns."""
        return [
            name
            for name in self.frame.columns
            if name not in (FEATURES_COL, ENTRIES_COL)
        ]

    @property
    def runs(self) -> dict[int, Column]:
        """The entries expression of each sparse group, keyed by slot."""
        slots = (
            slot
            for slot, name in enumerate(self.names)
            if isinstance(name, SparseFeatureGroup)
        )
        return {slot: col(ENTRIES_COL)[i] for i, slot in enumerate(slots)}

    @property
    def width(self) -> int:
        """The number of features."""
        return get_slot_offsets(self.names)[-1]

    def with_frame(self, df: DataFrame) -> FeatureTable:
        """Return a copy backed by ``df``, which may have different rows or passthrough columns."""
        return replace(self, frame=df)

    def keep(self, slots: Sequence[int]) -> FeatureTable:
        """Select the features in the given slots and reindex them in that order."""
        # Consecutive slots are copied as one slice, which keeps the generated code small.
        consecutive_slots = groupby(enumerate(slots), lambda pair: pair[1] - pair[0])
        spans = ([slot for _, slot in span] for _, span in consecutive_slots)
        slices = [F.slice(FEATURES_COL, span[0] + 1, len(span)) for span in spans]
        df = self.frame.withColumn(
            FEATURES_COL, concat(*slices) if slices else feature_array([])
        )
        sparse_groups = self.runs
        entries = [sparse_groups[slot] for slot in slots if slot in sparse_groups]
        df = (
            df.withColumn(ENTRIES_COL, array(*entries))
            if entries
            else df.drop(ENTRIES_COL)
        )
        return FeatureTable(df, [self.names[slot] for slot in slots])

    def piecewise(
        self,
        dense_fn: Callable[[Column, range], Column],
        sparse_fn: Callable[[Column, Column, range], Column],
    ) -> list[Column]:
        """Build one expression per sparse group and per contiguous dense range, in index order.

        ``dense_fn`` receives the range's values and feature indices. ``sparse_fn`` receives a flag
        for whether the group is missing, its entries and its feature indices.
        """
        sparse_groups = self.runs
        offsets = get_slot_offsets(self.names)
        exprs = []
        if not sparse_groups:
            return [dense_fn(col(FEATURES_COL), range(len(self.names)))]
        for prev_slot, slot in pairwise([-1, *sparse_groups, len(self.names)]):
            if indices := range(offsets[prev_slot + 1], offsets[slot]):
                exprs.append(
                    dense_fn(
                        F.slice(FEATURES_COL, prev_slot + 2, len(indices)), indices
                    )
                )
            if slot in sparse_groups:
                indices = range(offsets[slot], offsets[slot + 1])
                exprs.append(
                    sparse_fn(
                        get(FEATURES_COL, slot).isNull(), sparse_groups[slot], indices
                    )
                )
        return exprs

    def values(self) -> Column:
        """Return a dense array of all of a row's feature values, expanding sparse groups."""

        def densify(is_missing: Column, entries: Column, indices: range) -> Column:
            nulls = array_repeat(lit(None).cast("double"), len(indices))
            return when(is_missing, nulls).otherwise(
                to_dense_array(entries, len(indices))
            )

        return reduce(concat, self.piecewise(lambda values, _: values, densify))

    def dense(self) -> FeatureTable:
        """Return the table in dense form, for models that store a number per feature anyway."""
        if not self.runs:
            return self
        df = self.frame.withColumn(FEATURES_COL, self.values()).drop(ENTRIES_COL)
        return FeatureTable(df, collect_feature_names(self.names))

    def wide(self) -> DataFrame:
        """Return passthrough columns, then one column per slot; see ``deduplicate_column_names``.

        A sparse group's column is named for its first feature index and holds its entries, or NULL.
        """
        sparse_groups = self.runs
        slots = zip(self.names, get_slot_offsets(self.names))
        raw_names = (
            name if isinstance(name, str) else f"entries_{start}"
            for name, start in slots
        )
        values = [f"get({FEATURES_COL}, {slot})" for slot in range(len(self.names))]
        for i, slot in enumerate(sparse_groups):
            values[slot] = f"IF({values[slot]} IS NULL, NULL, {ENTRIES_COL}[{i}])"
        names = map(quoted, deduplicate_column_names(raw_names, self.carried))
        columns = map("{} AS {}".format, values, names)
        return self.frame.selectExpr(*map(quoted, self.carried), *columns)

    def cells(self, index_col: str = "feature_index") -> DataFrame:
        """Explode to one row per feature value: passthrough columns, ``index_col``, ``value``."""
        # For a non-outer explode, Catalyst adds a size filter that builds the whole array again.
        explode = posexplode_outer if self.names else posexplode
        return self.frame.select(
            *self.carried, explode(self.values()).alias(index_col, "value")
        )

    def long(self, index_col: str = "feature_index") -> DataFrame:
        """Return the output of ``cells`` with a ``feature`` name column before ``value``."""
        named_df = self.with_names(self.cells(index_col), index_col)
        return named_df.select(*self.carried, index_col, "feature", "value")

    def with_names(
        self, df: DataFrame, index_col: str, name_col: str = "feature"
    ) -> DataFrame:
        """Look up the feature name for each index in ``index_col`` and add it as ``name_col``."""
        if not self.runs:
            return df.withColumn(
                name_col, array_literal(self.names, "string")[col(index_col)]
            )
        names_df = build_feature_name_table(df.sparkSession, self.names).select(
            "feature_index", "feature"
        )
        return df.join(names_df.toDF(index_col, name_col), index_col, "left")


def collect_feature_names(slots: Slots) -> list[str]:
    """Collect all feature names to the driver. Only models with a weight per feature need this."""
    names: list[str] = []
    for slot_spec in slots:
        if isinstance(slot_spec, str):
            names.append(slot_spec)
        else:
            names += slot_spec.names.orderBy("place").toArrow()["feature"].to_pylist()
    return names


def to_dense_array(entries: Column, size: int) -> Column:
    """Expand sparse ``entries`` into a zero-filled array of length ``size``."""

    def get_next_index(entry: Column) -> Column:
        return coalesce(entry["place"] + 1, lit(0))

    def with_leading_zeros(entry: Column, i: Column) -> Column:
        zeros = array_repeat(
            lit(0.0), entry["place"] - get_next_index(get(entries, i - 1))
        )
        return array_append(zeros, entry["value"])

    trailing_zeros = array_repeat(
        lit(0.0), size - get_next_index(try_element_at(entries, lit(-1)))
    )
    return concat(flatten(transform(entries, with_leading_zeros)), trailing_zeros)
