"""One-hot and ordinal encoding of categorical columns.

Categories are matched exactly, so case, whitespace and Unicode form all matter, and they sort by
code point. Neither encoder depends on value frequency, and neither drops a value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    transform,
)

from riskloom.functions.columns import column, array_literal, quoted
from riskloom.functions.missing import to_category_string
from riskloom.operators.aggregate import ROW_COUNT_COL, roll_up, value_counts
from riskloom.operators.features import (
    ENTRIES_COL,
    ENTRIES_SCHEMA,
    FEATURES_COL,
    FeatureTable,
    Slots,
    SparseFeatureGroup,
    feature_array,
)
from riskloom.operators.groups import SkewAwareGroups
from riskloom.operators.ordering import number_rows
from riskloom.operators.schema import category_columns
from riskloom.runtime import create_small_dataframe, stage

# Up to this many levels are inlined in expressions; more are joined from a lookup table.
MAX_INLINE_LEVELS = 256

SHARES_COL = "_shares"


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and non-NULL ``value``, for all columns in one pass."""
    unpivoted_df = df.unpivot(
        [], [column(name) for name in columns], "column_name", "value"
    )
    return value_counts(unpivoted_df, "column_name", "value")


@dataclass(frozen=True, eq=False)
class LevelTable:
    """A lookup table from ``value`` to zero-based ``code`` for the ``size`` levels of a column."""

    codes: DataFrame
    size: int

    def __len__(self) -> int:
        return self.size


@dataclass(frozen=True)
class OneHotEncoder:
    """Encodes each known level as a 0/1 indicator; NULL and unknown values encode as all zeros.

    Cardinality is unlimited. A high-cardinality column keeps its levels in a lookup table that is
    joined to the rows, and a large set of indicators is stored as one ``SparseFeatureGroup``.
    Names, indices and values are the same in either representation.
    """

    levels: Mapping[str, Sequence[str] | LevelTable]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] | None = None) -> OneHotEncoder:
        """Learn the levels of ``columns``, which defaults to all string columns."""
        columns = category_columns(df) if columns is None else columns
        return (
            cls.from_vocabulary(count_categories(df, columns), columns)
            if columns
            else cls({})
        )

    @classmethod
    def from_vocabulary(
        cls, vocabulary_df: DataFrame, columns: Sequence[str]
    ) -> OneHotEncoder:
        """Build an encoder for ``columns`` from distinct ``column_name`` and ``value`` pairs."""
        rank = row_number().over(Window.partitionBy("column_name").orderBy("value"))
        # Spark applies this limit in every task before the window's shuffle.
        ranked_df = vocabulary_df.select(rank.alias("rank"), "column_name", "value")
        first_levels: dict[str, list[str]] = {}
        for _, name, value in sorted(
            ranked_df.filter(f"rank <= {MAX_INLINE_LEVELS + 1}").collect()
        ):
            first_levels.setdefault(name, []).append(value)

        def get_levels(name: str) -> Sequence[str] | LevelTable:
            if len(first_levels[name]) <= MAX_INLINE_LEVELS:
                return first_levels[name]
            values_df = vocabulary_df.filter(col("column_name") == name).select("value")
            numbered = number_rows(values_df.orderBy("value"), "code")
            return LevelTable(stage(numbered.frame), numbered.count)

        return cls({name: get_levels(name) for name in columns if name in first_levels})

    @property
    def width(self) -> int:
        """The number of indicators."""
        return sum(map(len, self.levels.values()))

    @cached_property
    def names(self) -> Slots:
        """The indicator names, ``<column>_<level>``, as strings if few, else one sparse group."""
        if not self._is_sparse:
            return [
                f"{name}_{level}"
                for name, levels in self.levels.items()
                for level in levels
            ]
        feature = concat_ws("_", "column_name", "value").alias("feature")
        names_df = self.vocabulary(SparkSession.active()).select("place", feature)
        return [SparseFeatureGroup(names_df, self.width)]

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return each indicator's index (``place``), ``column_name`` and ``value``."""
        tables = {
            name: levels
            for name, levels in self.levels.items()
            if isinstance(levels, LevelTable)
        }
        inline_rows = (
            (index, name, level)
            for name, start in self._offsets.items()
            if name not in tables
            for index, level in enumerate(self.levels[name], start)
        )
        df = create_small_dataframe(
            spark, inline_rows, "place int, column_name string, value string"
        )
        for name, table in tables.items():
            index = (col("code") + self._offsets[name]).cast("int")
            df = df.union(table.codes.select(index, lit(name), "value"))
        return df

    def indicators(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return one row per active indicator: passthrough columns, ``place`` and ``feature``."""
        joined_df, indices = self._with_places(df)
        structs = (
            struct(index, concat(lit(f"{name}_"), column(name)))
            for name, index in indices.items()
        )
        indicators = array(*structs).cast("array<struct<place:int,feature:string>>")
        return joined_df.select(*passthrough_cols, inline(indicators)).filter(
            "place IS NOT NULL"
        )

    def encode(
        self,
        df: DataFrame,
        passthrough_cols: Sequence[str],
        numeric_cols: Sequence[str],
    ) -> FeatureTable:
        """Encode each row as the values of ``numeric_cols`` followed by the indicators."""
        joined_df, indices = self._with_places(df)
        blocks = [feature_array(map(quoted, numeric_cols))]
        sparse_cols = []
        if self._is_sparse:
            active_indices = array_compact(array(*indices.values()))
            entries = transform(active_indices, lambda i: struct(i, lit(1.0))).cast(
                ENTRIES_SCHEMA
            )
            blocks.append(array(lit(0.0)))
            sparse_cols.append(array(entries).alias(ENTRIES_COL))
        else:
            for name, start in self._offsets.items():
                # Every one-hot vector of a column, including all zeros, is a slice of this array.
                width = len(self.levels[name])
                pattern = array_literal([0] * (width - 1) + [1] + [0] * width, "double")
                slice_start = coalesce(width + start - indices[name], lit(width + 1))
                blocks.append(F.slice(pattern, slice_start, width))
        encoded_df = joined_df.select(
            *passthrough_cols, concat(*blocks).alias(FEATURES_COL), *sparse_cols
        )
        return FeatureTable(encoded_df, [*numeric_cols, *self.names])

    def roll_up(
        self, df: DataFrame, key: str, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Compute the given aggregates and the mean of every indicator for each key.

        ``SHARES_COL`` holds the slots of ``names``, and ``run_columns`` holds any sparse entries.
        Input rows are never expanded to one-hot vectors. With few levels, each gets a conditional
        count in the main aggregation. With many, only observed key and level pairs are counted.
        """
        joined_df, indices = self._with_places(df)
        indexed_df = joined_df.withColumns(indices)
        if self._is_sparse:
            return roll_up(df, key, aggregates).join(
                self._sparse_shares(indexed_df, key), key
            )
        shares = feature_array(
            f"count(IF({quoted(name)} = {index}, 1, NULL)) / count(1)"
            for name, start in self._offsets.items()
            for index in range(start, start + len(self.levels[name]))
        )
        return roll_up(indexed_df, key, {**aggregates, SHARES_COL: shares})

    @property
    def run_columns(self) -> list[str]:
        """The ``roll_up`` output columns that a feature table needs besides ``SHARES_COL``."""
        return [ENTRIES_COL] if self._is_sparse else []

    def levels_seen(self, col_name: str) -> Column:
        """Count a column's distinct levels per key, from the output of ``roll_up``."""
        start = self._offsets.get(col_name, 0)
        size = len(self.levels.get(col_name, ()))
        if self._is_sparse:
            indices = col(ENTRIES_COL)[0]["place"]
            observed = F.filter(
                indices, lambda index: index.between(start, start + size - 1)
            )
        else:
            observed = array_remove(F.slice(SHARES_COL, start + 1, size), 0.0)
        return F.size(observed).cast("long")

    @property
    def _is_sparse(self) -> bool:
        return self.width > MAX_INLINE_LEVELS

    @property
    def _offsets(self) -> dict[str, int]:
        """The index of each column's first indicator."""
        return dict(
            zip(self.levels, accumulate(map(len, self.levels.values()), initial=0))
        )

    def _with_places(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return ``df`` joined to any lookup tables, and each column's indicator index or NULL."""
        indices = {}
        for i, (name, levels) in enumerate(self.levels.items()):
            if isinstance(levels, LevelTable):
                value = col(f"_value_{i}")
                code = col(f"_code_{i}")
                lookup_df = levels.codes.selectExpr(
                    f"value AS _value_{i}", f"code AS _code_{i}"
                )
                # Each side gets its own shuffle, so Spark can split skewed partitions.
                df = df.join(lookup_df, column(name) == value, "left")
            else:
                position = array_position(array_literal(levels, "string"), column(name))
                code = nullif(position, lit(0)) - 1
            indices[name] = code.cast("int") + self._offsets[name]
        return df, indices

    def _sparse_shares(self, indexed_df: DataFrame, key: str) -> DataFrame:
        # Every row also emits a sentinel index past the last indicator to count the denominator.
        indices = array(*map(column, self.levels), lit(self.width))
        exploded_df = indexed_df.select(key, explode(indices).alias("place"))
        # A key has at most one count per level, so the collected list is about the output's size.
        counts = sort_array(collect_list(struct("place", ROW_COUNT_COL)))
        share = f"hit.{ROW_COUNT_COL} / element_at(counts, -1).{ROW_COUNT_COL}"
        entry = f"named_struct('place', hit.place, 'value', {share})"
        return roll_up(
            value_counts(exploded_df, key, "place"), key, {"counts": counts}
        ).selectExpr(
            key,
            f"array(0D) AS {SHARES_COL}",
            f"array(transform(slice(counts, 1, size(counts) - 1), hit -> {entry})) AS {ENTRIES_COL}",
        )


@dataclass(frozen=True)
class OrdinalEncoder:
    """Encodes the sorted values of one column as 0, 1, 2..., treating missing values as ``nan``.

    ``levels`` holds the sorted values if few, otherwise a lookup table of ``value`` and ``code``.
    """

    name: str
    levels: Sequence[str] | DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, input_col: str, max_inline: int = MAX_INLINE_LEVELS
    ) -> OrdinalEncoder:
        """Learn the codes of ``input_col``."""
        values_df = (
            df.select(to_category_string(input_col).alias("value"))
            .distinct()
            .orderBy("value")
        )
        first_levels = [row.value for row in values_df.take(max_inline + 1)]
        return cls(
            input_col,
            (
                first_levels
                if len(first_levels) <= max_inline
                else number_rows(values_df, "code").frame
            ),
        )

    def encode(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the codes as ``output_col``, with NULL for values not seen during fitting."""
        category = to_category_string(self.name)
        if isinstance(self.levels, DataFrame):
            lookup_df = self.levels.withColumnsRenamed(
                {"value": "_text", "code": output_col}
            )
            groups = SkewAwareGroups.of(df.withColumn("_text", category), "_text")
            return groups.with_lookup(lookup_df).rows().drop("_text")
        position = array_position(array_literal(self.levels, "string"), category)
        return df.withColumn(output_col, nullif(position, lit(0)) - 1)

    def count_distinct(self, code_col: str) -> Column:
        """Return an aggregate expression that counts distinct codes.

        Up to 64 levels are counted with a single-word bitmap, which avoids the second shuffle that
        a distinct count normally requires.
        """
        if isinstance(self.levels, DataFrame) or len(self.levels) > 64:
            return F.count_distinct(column(code_col))
        return expr(
            f"bigint(bit_count(nvl(bit_or(shiftleft(1L, int({quoted(code_col)}))), 0L)))"
        )
