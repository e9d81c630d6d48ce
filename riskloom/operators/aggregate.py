"""Aggregate child rows by parent key.

Every aggregate here has fixed-size state. Each task partially aggregates its rows before the
shuffle, so even a heavily skewed key shuffles only one row per task, like any other key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from riskloom.functions.arithmetic import count_or_null, mean, ratio
from riskloom.functions.columns import column, alias_columns, quoted

ROW_COUNT_COL = "n_rows"


def roll_up(
    df: DataFrame, keys: str | Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key with the named aggregates. Rows with a NULL key are dropped."""
    keys = [keys] if isinstance(keys, str) else keys
    for key in keys:
        df = df.filter(column(key).isNotNull())
    return df.groupBy(*map(column, keys)).agg(*alias_columns(aggregates))


def value_counts(df: DataFrame, key: str, category_col: str) -> DataFrame:
    """Count the rows for each observed combination of key and non-NULL category."""
    return roll_up(df, [key, category_col], {ROW_COUNT_COL: count("*")})


def pivot_counts(
    pivot_col: str, values: Sequence[str], prefix: str
) -> dict[str, Column]:
    """Build a count aggregate for each listed value, named ``<prefix><value in lower case>``.

    A value absent from a group gives NULL, so a downstream mean covers only groups that have it.
    """
    return {
        prefix + value.lower(): count_or_null(column(pivot_col) == value)
        for value in values
    }


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate defined by one function over rows and another that merges two partial results.

    NULL is the result for empty input and the identity element when merging.
    """

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MAX = MergeableAggregate(F.max, greatest)
MIN = MergeableAggregate(F.min, least)

# Output column name -> (aggregate, input expression).
AggregateSpecs = Mapping[str, tuple[MergeableAggregate, Column]]


def build_partial_aggregates(specs: AggregateSpecs) -> dict[str, Column]:
    """Build the expressions that aggregate rows into partial results."""
    return {name: agg.aggregate(value) for name, (agg, value) in specs.items()}


def build_merge_aggregates(
    specs: AggregateSpecs, among: Column | None = None
) -> dict[str, Column]:
    """Build the expressions that merge partial results, optionally filtered by ``among``."""
    return {
        name: agg.aggregate(
            column(name) if among is None else when(among, column(name))
        )
        for name, (agg, _) in specs.items()
    }


def aggregate_with_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    specs: AggregateSpecs,
    distinct: Mapping[str, str],
) -> DataFrame:
    """Return one row per key with the aggregates and exact ``distinct`` counts of integer columns.

    With multiple distinct counts, Spark would shuffle one copy of every row per count. Encoding
    each value as one bit of a 64-bit bitmap word lets nearby values merge before the first shuffle.
    """
    words, bits, bitmaps = {}, {}, []
    for i, source_col in enumerate(map(quoted, distinct.values())):
        # NULL sets no bit, so it can share word 0.
        words[f"_word_{i}"] = expr(f"nvl(shiftright(bigint({source_col}), 6), 0)")
        bits[f"_bits_{i}"] = expr(
            f"nvl(bit_or(shiftleft(1L, int({source_col} & 63))), 0)"
        )
        bitmaps.append(f"struct({i} AS _of, _word_{i} AS _word, _bits_{i} AS _bits)")
    packed_df = roll_up(
        df.withColumns(words), [*keys, *words], build_partial_aggregates(specs) | bits
    )
    merged_df = roll_up(
        packed_df.selectExpr("*", f"inline(array({', '.join(bitmaps)}))"),
        [*keys, "_of", "_word"],
        build_merge_aggregates(specs, among=col("_of") == 0)
        | {"_bits": bit_or("_bits")},
    )
    distinct_counts = {
        name: expr(f"sum(IF(_of = {i}, bit_count(_bits), 0))")
        for i, name in enumerate(distinct)
    }
    return roll_up(merged_df, keys, build_merge_aggregates(specs) | distinct_counts)


def merge_batch_aggregates(
    stored_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    specs: AggregateSpecs,
) -> DataFrame:
    """Merge the partial aggregates of each key in ``batch_df`` with the stored ones.

    Both inputs must have one row per key. Stored keys that are not in the batch are omitted.
    """
    state_df = stored_df.select(*keys, struct(*map(column, specs)).alias("_stored"))
    merged_cols = {
        name: agg.combine(col("_stored")[name], column(name))
        for name, (agg, _) in specs.items()
    }
    return batch_df.join(state_df, list(keys), "left").select(
        *keys, *alias_columns(merged_cols)
    )


@dataclass(frozen=True)
class SummaryStats:
    """Means, maxima and minima of columns, named ``mean_<c>``, ``max_<c>`` and ``min_<c>``.

    Compute them in one pass with ``aggregates``, or incrementally with ``folds`` and ``finished``.
    """

    means: Sequence[str] = ()
    maxima: Sequence[str] = ()
    minima: Sequence[str] = ()

    def aggregates(self) -> dict[str, Column]:
        """Return the statistics as aggregate expressions over rows."""
        return {
            f"mean_{name}": mean(name) for name in self.means
        } | build_partial_aggregates(self._extremes())

    def folds(self) -> AggregateSpecs:
        """Return the specs for the mergeable intermediate state, starting with the row count."""
        specs = {ROW_COUNT_COL: (SUM, lit(1))}
        for name in self.means:
            specs[f"sum_{name}"] = (SUM, column(name).cast("double"))
            specs[f"count_{name}"] = (SUM, column(name).isNotNull().cast("int"))
        return specs | self._extremes()

    def finished(self) -> dict[str, Column]:
        """Return the final statistics as expressions over the state defined by ``folds``."""
        means = {
            f"mean_{name}": ratio(f"sum_{name}", f"count_{name}", infinite=False)
            for name in self.means
        }
        return means | {name: column(name) for name in self._extremes()}

    def _extremes(self) -> dict[str, tuple[MergeableAggregate, Column]]:
        maxima = {f"max_{name}": (MAX, column(name)) for name in self.maxima}
        return maxima | {f"min_{name}": (MIN, column(name)) for name in self.minima}
