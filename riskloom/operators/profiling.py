"""Column profiling. Each profile scans the table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    posexplode,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from riskloom.functions.columns import column, array_literal, quoted
from riskloom.operators.aggregate import ROW_COUNT_COL
from riskloom.operators.schema import replace_nan_with_null

# One task merges the sketches of all scan tasks, so a scan is limited to this many tasks.
MAX_SKETCH_TASKS = 8192

# 2^14 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 5000


def _aggregate_per_column(
    frame: DataFrame,
    columns: Sequence[str],
    metrics: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row of SQL aggregates per group and column; ``{}`` is the column placeholder."""

    def build_metrics_struct(name: str) -> str:
        fields = (
            f"{sql.format(quoted(name))} AS {metric}" for metric, sql in metrics.items()
        )
        return f"struct({', '.join(fields)})"

    metric_structs = expr(f"array({', '.join(map(build_metrics_struct, columns))})")
    aggregated_df = (
        replace_nan_with_null(frame).groupBy(*by).agg(metric_structs.alias("rows"))
    )
    column_name = array_literal(columns, "string")[col("pos")].alias("column_name")
    return aggregated_df.select(*by, posexplode_outer("rows")).select(
        *by, column_name, "col.*"
    )


def missing_profile(frame: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows``, ``n_missing`` (NULL or NaN) and the rate ``null_share`` per column.

    With ``by``, each group is profiled separately. Also supports streaming DataFrames.
    """
    metrics = {ROW_COUNT_COL: "count(1)", "n_missing": "count(1) - count({})"}
    counts_df = _aggregate_per_column(
        frame, [name for name in frame.columns if name not in by], metrics, by
    )
    return counts_df.withColumn("null_share", try_divide("n_missing", ROW_COUNT_COL))


def profile_cardinality(frame: DataFrame) -> DataFrame:
    """Return ``ordinal``, ``n_rows``, ``n_missing`` and the exact ``n_distinct`` per column.

    Cells are counted as (column, value) pairs, with one struct field per data type to avoid casts.
    A distinct count per column would instead duplicate every full row once per column.
    """
    types = list(dict.fromkeys(data_type for _, data_type in frame.dtypes))
    fields = [f"slot_{index}" for index in range(len(types))]

    def build_cell_struct(name: str, column_type: str) -> str:
        values = (
            quoted(name) if dtype == column_type else f"CAST(NULL AS {dtype})"
            for dtype in types
        )
        return f"struct({', '.join(map('{} AS {}'.format, values, fields))})"

    cells = expr(
        f"array({', '.join(build_cell_struct(*name_and_type) for name_and_type in frame.dtypes)})"
    )
    is_missing = expr(" AND ".join(f"{field} IS NULL" for field in fields))
    return (
        replace_nan_with_null(frame)
        .select(posexplode(cells).alias("ordinal", "cell"))
        .groupBy("ordinal", *(f"cell.{field}" for field in fields))
        .count()
        # Add zero counts so that every column is reported even for an empty table.
        .unionByName(_zero_counts(frame), allowMissingColumns=True)
        .groupBy("ordinal")
        .agg(
            F.sum("count").alias(ROW_COUNT_COL),
            F.sum(when(is_missing, col("count")).otherwise(0)).alias("n_missing"),
            count_if(~is_missing).alias("n_distinct"),
        )
        .select(
            array_literal(frame.columns, "string")[col("ordinal")].alias("column_name"),
            "*",
        )
    )


def _zero_counts(frame: DataFrame) -> DataFrame:
    ordinals_df = frame.sparkSession.range(len(frame.columns), numPartitions=1)
    return ordinals_df.selectExpr("int(id) AS ordinal", "0L AS count")


def cardinality_profile(frame: DataFrame) -> DataFrame:
    """Return the exact ``n_present`` and a HyperLogLog ``approx_distinct`` per column."""
    # Hashing first lets the sketch accept any data type, and the hashing runs in generated code.
    hashed_df = replace_nan_with_null(frame).selectExpr(
        *(
            f"IF({c} IS NULL, NULL, xxhash64({c})) AS {c}"
            for c in map(quoted, frame.columns)
        )
    )
    estimate_sql = f"hll_sketch_estimate(hll_sketch_agg({{}}, {_DISTINCT_SKETCH_BITS}))"
    metrics = {"n_present": "count({})", "approx_distinct": estimate_sql}
    return _aggregate_per_column(
        hashed_df.coalesce(MAX_SKETCH_TASKS), frame.columns, metrics
    )


def profile_quantiles(
    frame: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``n_values`` and an approximate ``value`` per column and ``percentile``."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    metrics = {
        "n_values": "count({})",
        "quantiles": f"percentile_approx(double({{}}), array({fractions}), {_QUANTILE_ACCURACY})",
    }
    quantiles_df = _aggregate_per_column(
        frame.coalesce(MAX_SKETCH_TASKS), columns, metrics
    )
    exploded_percentiles = posexplode(array_literal(percentiles, "int")).alias(
        "place", "percentile"
    )
    return quantiles_df.select("*", exploded_percentiles).select(
        "column_name",
        "percentile",
        "n_values",
        get("quantiles", "place").alias("value"),
    )


def find_heavy_hitters(frame: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find the keys that account for at least ``min_share`` of the rows with a non-missing key.

    Returns ``key_value``, the total keyed ``n_rows`` and the key's ``key_rows``. A frequent-items
    sketch yields at most ``2 / min_share`` candidates with no false negatives. A second scan counts
    only those, so the shuffle size does not grow with key cardinality.
    """
    keys_df = frame.select(column(key).alias("key_value")).dropna()
    sketch_df = keys_df.coalesce(MAX_SKETCH_TASKS).stat.freqItems(
        ["key_value"], min_share / 2
    )
    candidates_df = sketch_df.select(explode(sketch_df.columns[0]).alias("candidate"))
    # All other keys are grouped under a NULL candidate so that the total includes them.
    # This gives at most 2 / min_share + 1 counts, few enough to collect into one row with their sum.
    counts_df = (
        keys_df.join(
            broadcast(candidates_df), col("key_value") == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias("key_value"))
        .agg(count("*").alias("key_rows"))
    )
    return (
        counts_df.agg(
            F.sum("key_rows").alias(ROW_COUNT_COL),
            collect_list(struct("key_value", "key_rows")).alias("counted"),
        )
        .select(ROW_COUNT_COL, inline("counted"))
        .filter(
            col("key_value").isNotNull()
            & (col("key_rows") / col(ROW_COUNT_COL) >= min_share)
        )
        .select("key_value", ROW_COUNT_COL, "key_rows")
    )
