"""Minimum covariance determinant (MCD) estimation for any number of strata, using only Spark SQL.

Implements the regularised estimator of Boudt et al. (2020): a robust initial estimate, the
concentration steps (C-steps) of Rousseeuw and Van Driessen (1999), then reweighting. The identity
matrix is added to every covariance so that a mostly constant feature cannot make it singular.
Features must therefore be scaled so that one unit is the smallest meaningful variation.

All strata are fitted together, and their estimates stay in a DataFrame. Each step aggregates rows
by stratum and distance bin in one pass, so even the largest stratum is reduced map-side before the
shuffle. If the estimates are too large to broadcast, salting spreads its rows across tasks.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    percentile,
    rint,
)

from riskloom.llm.support.rows import with_computed_columns
from riskloom.llm.support.salting import ROWS_PER_SALT, SaltingPlan
from riskloom.runtime import stage

_BINS_PER_DOUBLING = 8
_REWEIGHTING_QUANTILE = 0.975
# A stratum has converged when a step reduces its log-determinant by less than this.
_TOLERANCE = 0.01


def fit_mcd(
    points: DataFrame,
    dimensions: int,
    support_fraction: float = 0.75,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Fit a robust ``centre`` and ``precision`` matrix per stratum of ``points`` (stratum, vector).

    ``support_fraction`` is the fraction of a stratum's rows used for the estimate; the rest may be
    arbitrary outliers. Rows in the distance bin at that boundary get equal fractional weights.
    """
    salting = SaltingPlan.fit(points, "stratum", rows_per_salt)
    estimates = stage(_compute_initial_estimate(points, dimensions))
    while not (unconverged_df := estimates.filter("moving")).isEmpty():
        support_moments = _sum_support_moments(
            salting.join(points, unconverged_df), dimensions, support_fraction
        )
        new_estimates = _estimate_from_moments(
            support_moments, dimensions, support_fraction
        )
        joined_df = new_estimates.join(
            unconverged_df.selectExpr("stratum", "log_det AS earlier"), "stratum"
        )
        updated_df = joined_df.withColumn(
            "moving", expr("earlier - log_det") > _TOLERANCE
        )
        estimates = stage(
            updated_df.drop("earlier").unionByName(estimates.filter("NOT moving"))
        )

    cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, dimensions)
    inliers = salting.join(points, estimates).filter(
        squared_distance(dimensions) <= cutoff
    )
    moments = _sum_moments(inliers, dimensions, "stratum")
    return stage(
        _estimate_from_moments(moments, dimensions, _REWEIGHTING_QUANTILE).drop(
            "log_det"
        )
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from ``centre`` under ``precision``."""
    # Unrolling this expression would make codegen emit a huge method. Compiling it takes off-heap
    # memory that small executors do not have.
    term_sql = f"cell * gaps[at DIV {dimensions}] * gaps[at % {dimensions}]"
    sum_sql = f"aggregate(transform(precision, (cell, at) -> {term_sql}), 0D, (a, b) -> a + b)"
    deviations_sql = "zip_with(vector, centre, (a, b) -> a - b)"
    return expr(f"transform(array({deviations_sql}), gaps -> {sum_sql})[0]")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 200.0 + 4 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    exponents = (dof / 2 + k for k in range(1_000))
    return sum(
        math.exp(a * math.log(value / 2) - value / 2 - math.lgamma(a + 1))
        for a in exponents
    )


def _compute_initial_estimate(points: DataFrame, dimensions: int) -> DataFrame:
    """Initialise the centre from medians and a diagonal covariance from interquartile ranges."""
    # Rounding to the nearest 0.5 keeps cardinality low, so exact quartiles need little state.
    rounded_features = (rint(col("vector")[i] * 2) / 2 for i in range(dimensions))
    quartiles = [percentile(feature, [0.25, 0.5, 0.75]) for feature in rounded_features]
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    return (
        points.groupBy("stratum")
        .agg(array(*quartiles).alias("quartiles"))
        .selectExpr(
            "stratum",
            "transform(quartiles, q -> q[1]) AS centre",
            """flatten(transform(quartiles, (q, i) -> transform(quartiles, (other, j) ->
                   if(i = j, 1 / (1 + pow((q[2] - q[0]) / 1.349D, 2)), 0D)))) AS precision""",
            "double('Infinity') AS log_det",
            "true AS moving",
        )
    )


def _build_moment_expressions(dimensions: int) -> dict[str, str]:
    """Build the per-row SQL expressions that are summed to compute the mean and covariance."""
    pairs = combinations_with_replacement(range(dimensions), 2)
    return (
        {"size": "1D"}
        | {f"sum_{i}": f"x{i}" for i in range(dimensions)}
        | {f"sum_{i}_{j}": f"x{i} * x{j}" for i, j in pairs}
    )


def _sum_moments(points: DataFrame, dimensions: int, *group_cols: str) -> DataFrame:
    # Extract each feature once as a non-nullable column to keep the generated code small.
    features = {
        f"x{i}": coalesce(get("vector", i), lit(0.0)) for i in range(dimensions)
    }
    agg_exprs = (
        expr(f"sum({term}) AS {name}")
        for name, term in _build_moment_expressions(dimensions).items()
    )
    return (
        with_computed_columns(points, **features).groupBy(*group_cols).agg(*agg_exprs)
    )


def _sum_support_moments(
    points_with_estimates: DataFrame, dimensions: int, support_fraction: float
) -> DataFrame:
    """Sum moments over the ``support_fraction`` of each stratum closest to its current estimate."""
    distance = greatest(squared_distance(dimensions), lit(2.0**-8))
    bin_index = floor(log2(distance) * _BINS_PER_DOUBLING)
    bin_moments = _sum_moments(
        points_with_estimates.withColumn("bin", bin_index), dimensions, "stratum", "bin"
    )
    window = Window.partitionBy("stratum")
    excess_rows = F.sum("size").over(window.orderBy("bin")) - support_fraction * F.sum(
        "size"
    ).over(window)
    bin_weight = least(greatest(1 - excess_rows / col("size"), lit(0.0)), lit(1.0))
    return (
        bin_moments.withColumn("taken", bin_weight)
        .groupBy("stratum")
        .agg(
            *(
                expr(f"sum(taken * {name}) AS {name}")
                for name in _build_moment_expressions(dimensions)
            )
        )
    )


def _estimate_from_moments(
    moments: DataFrame, dimensions: int, fraction: float
) -> DataFrame:
    """Compute centre, precision and log-determinant from moments of the closest ``fraction`` of rows."""
    # Correct for trimming so that the covariance estimate is consistent for normal data.
    consistency_factor = fraction / _chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )
    indices = range(dimensions)
    covariance_sql = ", ".join(
        f"{consistency_factor}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / size) / size"
        f" + {int(i == j)}"
        for i in indices
        for j in indices
    )
    # Applying the sweep operator to every pivot k yields the negated inverse of the matrix. The
    # product of the pivots is its determinant.
    row = f"at DIV {dimensions}"
    column = f"at % {dimensions}"
    pivot = f"m.cells[k * {dimensions + 1}]"
    sweep_sql = f"""
        aggregate(
            sequence(0, {dimensions - 1}),
            named_struct('cells', array({covariance_sql}), 'log_det', 0D),
            (m, k) -> named_struct(
                'cells', transform(m.cells, (cell, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / cell
                    WHEN {row} = k OR {column} = k THEN cell / {pivot}
                    ELSE cell - m.cells[at - {column} + k] * m.cells[k * {dimensions} + {column}]
                        / {pivot}
                END),
                'log_det', m.log_det + ln({pivot})))
    """
    return with_computed_columns(moments, swept=expr(sweep_sql)).selectExpr(
        "stratum",
        f"array({', '.join(f'sum_{i} / size' for i in indices)}) AS centre",
        "transform(swept.cells, cell -> -cell) AS precision",
        "swept.log_det AS log_det",
    )
