"""Univariate and pairwise feature screening, on values rounded to the export precision."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    expr,
    least,
    lit,
    log,
    nanvl,
    nullifzero,
    sqrt,
    transform,
    try_divide,
    when,
)

from riskloom.functions.formatting import round_six_decimals
from riskloom.functions.missing import null_to_zero
from riskloom.operators.aggregate import SUM
from riskloom.operators.features import FeatureTable
from riskloom.operators.ordering import with_preceding_aggregates
from riskloom.runtime import stage

BINS = 10

_CELLS_PER_BATCH = 1 << 22
_FEATURES_PER_BLOCK = 512
_MOMENTS_SCHEMA = (
    "earlier_index long, later_index long, n long, x double, y double, "
    "xx double, yy double, xy double"
)


def screen_features(
    table: FeatureTable, is_train: Column, is_default: Column
) -> DataFrame:
    """Return n_bins, information_value (train) and stability_index (test vs. train) per feature.

    Values are binned into training deciles by mid-rank, with a separate bin for NULL. Ranks are
    exact: they are cumulative value counts, computed in parallel over range partitions.
    """
    group = when(~is_train, "test").when(is_default, "bad").otherwise("good")
    groups = ("bad", "good", "test")
    counts_df = (
        table.with_frame(table.frame.withColumn("group", group))
        .cells()
        .groupBy("feature_index", round_six_decimals("value").alias("value"))
        .agg(*(count_if(col("group") == name).alias(name) for name in groups))
    )
    value = col("value")
    train_count = col("bad") + col("good")
    agg_specs = {"below": (SUM, train_count)}
    ranked_df = with_preceding_aggregates(
        counts_df, "feature_index", [value.asc_nulls_last()], agg_specs
    )
    totals_df = (
        ranked_df.filter(value.isNotNull())
        .groupBy("feature_index")
        .agg(F.sum(train_count).alias("n"))
    )
    decile = call_function(
        "div", BINS * (2 * null_to_zero("below") + train_count), 2 * nullifzero("n")
    )
    bins_df = (
        ranked_df.join(stage(totals_df), "feature_index", "left")
        .groupBy("feature_index", when(value.isNotNull(), least(decile, lit(BINS - 1))))
        .agg(*(F.sum(name).alias(name) for name in groups))
    )
    window = Window.partitionBy("feature_index")

    def smoothed_share(count: Column) -> Column:
        total = F.sum(count).over(window)
        return when(
            total > 0, (count + 0.5) / (total + 0.5 * F.count("*").over(window))
        )

    def divergence(left: Column, right: Column) -> Column:
        return (smoothed_share(left) - smoothed_share(right)) * log(
            smoothed_share(left) / smoothed_share(right)
        )

    terms = {
        "information_value": divergence(col("bad"), col("good")),
        "stability_index": divergence(col("test"), train_count),
    }
    return (
        bins_df.withColumns(terms)
        .groupBy("feature_index")
        .agg(
            F.count("*").cast("int").alias("n_bins"),
            *(F.sum(name).alias(name) for name in terms),
        )
    )


def find_correlated_pairs(table: FeatureTable, threshold: float) -> DataFrame:
    """Find feature pairs whose absolute Pearson correlation is at least ``threshold``.

    Returns earlier_index, later_index, the n_rows in which both are finite, and the correlation
    over those rows. A pair is omitted if either feature is constant over them. Tasks compute centred
    moments with matrix products, and Spark merges these without losing precision (Chan et al., 1979).
    """

    def centre_columns(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Subtract the first value so that a constant column becomes exactly zero.
        shifted = values - values[0]
        return values[0] + shifted.mean(axis=0), shifted - shifted.mean(axis=0)

    def compute_moments(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        is_finite = np.isfinite(matrix)
        indices_by_mask = {}
        # Features missing in the same rows, e.g. from one history table, share a matrix product.
        for index, mask in enumerate(np.packbits(is_finite, axis=0).T):
            indices_by_mask.setdefault(mask.tobytes(), []).append(index)
        blocks = [
            np.array(b)
            for group in indices_by_mask.values()
            for b in batched(group, _FEATURES_PER_BLOCK)
        ]
        for left, right in combinations_with_replacement(blocks, 2):
            if not len(
                valid_rows := np.flatnonzero(
                    is_finite[:, left[0]] & is_finite[:, right[0]]
                )
            ):
                continue
            indices = np.append(left, right)
            means, deviations = centre_columns(matrix[np.ix_(valid_rows, indices)])
            squares = (deviations**2).sum(axis=0)
            products = deviations[:, : len(left)].T @ deviations[:, len(left) :]
            i, j = np.nonzero((left[:, None] < right) | (left is not right))
            pair_positions = np.stack([i, j + len(left)])
            a, b = np.where(left[i] < right[j], pair_positions, pair_positions[::-1])
            columns = [
                indices[a],
                indices[b],
                np.full(len(a), len(valid_rows)),
                means[a],
                means[b],
            ]
            names = [field.split()[0] for field in _MOMENTS_SCHEMA.split(",")]
            yield pa.record_batch(
                [*columns, squares[a], squares[b], products[i, j]], names
            )

    def compute_partition_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(
                batch[0]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), -1)
            )
            if sum(matrix.size for matrix in buffer) >= _CELLS_PER_BATCH:
                yield from compute_moments(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield from compute_moments(np.concatenate(buffer))

    def merge_moments(a: str, b: str) -> Column:
        return expr(
            f"sum({a}{b} + n * {a} * {b}) - sum(n * {a}) * sum(n * {b}) / sum(n)"
        )

    pair_cols = ["earlier_index", "later_index"]
    shifted_means = {
        mean: col(mean) - F.min(mean).over(Window.partitionBy(pair_cols))
        for mean in "xy"
    }
    denominator = sqrt(merge_moments("x", "x")) * sqrt(merge_moments("y", "y"))
    correlation = try_divide(merge_moments("x", "y"), denominator)
    return (
        table.frame.select(
            transform(table.values(), lambda value: round_six_decimals(value))
        )
        .toDF("values")
        .mapInArrow(compute_partition_moments, _MOMENTS_SCHEMA)
        .withColumns(shifted_means)
        .groupBy(pair_cols)
        .agg(
            F.sum("n").alias("n_rows"),
            nanvl(correlation, lit(None)).alias("correlation"),
        )
        .filter(F.abs("correlation") >= threshold)
        .withColumns({name: col(name).cast("int") for name in pair_cols})
    )
