"""A small logistic regression scorecard, used as a reproducible baseline for larger models.

With so few features, Newton's method reaches the exact optimum in a few iterations. Each iteration
runs one aggregation that returns the loss, gradient and Hessian as a single row.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr, lit

from riskloom.errors import InputError
from riskloom.functions.columns import quoted
from riskloom.functions.flags import future_end_flag, open_flag
from riskloom.functions.missing import nan_to_null
from riskloom.operators.aggregate import roll_up
from riskloom.operators.combine import join_summaries
from riskloom.operators.sparse import MISSING_VALUE
from riskloom.plans.bureau_loans import END_DAY_COL
from riskloom.tables import APPLICANT_ID_COL, SPLIT_COL, TARGET_COL

log = logging.getLogger(__name__)

SCORECARD_FEATURES = (
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
    "region_rating",
    "active_share",
    "future_share",
)

# Coefficient of the squared weights added to the mean log loss. The intercept is not penalised.
L2_PENALTY = 0.0005


def build_scorecard_inputs(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Build unscaled features for the unioned applications, with -1 for missing as in the export."""
    share_aggs = {
        "active_share": avg(open_flag("credit_active")),
        "future_share": avg(future_end_flag(END_DAY_COL)),
    }
    joined_df = join_summaries(
        applications, [roll_up(loans, APPLICANT_ID_COL, share_aggs)], APPLICANT_ID_COL
    )
    filled_cols = (
        coalesce(nan_to_null(n), lit(MISSING_VALUE)).alias(n)
        for n in SCORECARD_FEATURES
    )
    return joined_df.select(SPLIT_COL, APPLICANT_ID_COL, TARGET_COL, *filled_cols)


@dataclass(frozen=True)
class Scorecard:
    """Fitted weights by feature name, with convergence diagnostics."""

    intercept: float
    weights: Mapping[str, float]
    converged: bool
    passes: int
    loss: float

    def probability(self) -> Column:
        """Return the probability of default as an expression over the feature columns."""
        log_odds = _log_odds_sql(
            list(self.weights), [self.intercept, *self.weights.values()]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def fit_scorecard(
    train_df: DataFrame,
    features: Sequence[str] = SCORECARD_FEATURES,
    penalty: float = L2_PENALTY,
    tolerance: float = 1e-10,
    max_passes: int = 200,
) -> Scorecard:
    """Minimise the penalised loss until the Newton decrement is within ``tolerance``.

    Unlike the gradient norm, the Newton decrement is invariant to feature scale. ``train_df`` is
    read once per iteration, so it should be checkpointed.
    """
    base_rate = train_df.agg(avg((col(TARGET_COL) == 1).cast("int"))).first()[0]
    if base_rate is None:
        raise InputError("There are no labelled applicants to fit a scorecard on.")
    ridge = np.diag([0.0] + [2 * penalty] * len(features))
    best_coefficients = np.zeros(len(ridge))
    best_loss = math.inf
    step = np.zeros(len(ridge))
    best_coefficients[0] = (
        math.log(base_rate / (1 - base_rate)) if 0 < base_rate < 1 else 0.0
    )
    converged, iterations = False, 0
    while not converged and iterations < max_passes:
        iterations += 1
        candidate = best_coefficients - step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            train_df, features, candidate
        )
        loss = loss + candidate @ ridge @ candidate / 2
        gradient = gradient + ridge @ candidate
        if loss > best_loss + 1e-12:
            # Backtrack, since a full Newton step can overshoot far from the optimum.
            step = step / 2
            continue
        best_coefficients, best_loss = candidate, loss
        step = _newton_step(hessian + ridge, gradient)
        converged = bool(gradient @ step <= tolerance**2)
    status = "converged" if converged else "did NOT converge"
    log.log(
        logging.INFO if converged else logging.WARNING,
        "Fit %s in %d passes.",
        status,
        iterations,
    )
    intercept, *weights = best_coefficients.tolist()
    return Scorecard(
        intercept, dict(zip(features, weights)), converged, iterations, float(best_loss)
    )


def _newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve for the Newton step, scaling the Hessian to a unit diagonal so no feature dominates."""
    scale = np.sqrt(np.maximum(np.diag(hessian), np.finfo(float).tiny))
    return (
        np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0] / scale
    )


def _log_odds_sql(features: Sequence[str], coefficients: Sequence[float]) -> str:
    inputs = ["1", *map(quoted, features)]
    return " + ".join(
        f"{float(weight)!r}D * {x}" for weight, x in zip(coefficients, inputs)
    )


def _compute_loss_and_derivatives(
    train_df: DataFrame, features: Sequence[str], coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, gradient and Hessian at ``coefficients``."""
    inputs = ["1", *map(quoted, features)]
    upper_idx = np.triu_indices(len(inputs))
    gradient_exprs = (f"sum((_p - _y) * {x})" for x in inputs)
    hessian_exprs = (
        f"sum(_p * (1 - _p) * {inputs[i]} * {inputs[j]})" for i, j in zip(*upper_idx)
    )
    n_rows, loss, gradient, upper_triangle = (
        train_df.selectExpr(
            "*",
            f"{_log_odds_sql(features, coefficients)} AS _z",
            f"int({TARGET_COL} = 1) AS _y",
        )
        .selectExpr("*", "1 / (1 + exp(-_z)) AS _p")
        .selectExpr(
            "count(1)",
            "sum(greatest(_z, 0) + log1p(exp(-abs(_z))) - _y * _z)",
            f"array({', '.join(gradient_exprs)})",
            f"array({', '.join(hessian_exprs)})",
        )
        .first()
    )
    if not np.isfinite([loss, *upper_triangle]).all():
        raise InputError("A scorecard feature is infinite, so the loss has no minimum.")
    hessian = np.zeros((len(inputs), len(inputs)))
    hessian[upper_idx] = hessian.T[upper_idx] = upper_triangle
    return loss / n_rows, np.array(gradient) / n_rows, hessian / n_rows
