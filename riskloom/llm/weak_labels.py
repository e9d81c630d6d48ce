"""Weak supervision from noisy labeler votes (Dawid and Skene, 1979; Ratner et al., 2016).

Both models are fitted on vote pattern counts. For the label model, the number of patterns does not
grow with the data. The classifier's counts are also grouped by cue, so they stay in a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, lit, sort_array, struct

from riskloom.functions.columns import array_literal
from riskloom.llm.support.rows import with_computed_columns
from riskloom.runtime import stage

# Prior labeler accuracy, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.9, 20
# Labelers are assumed better than random but imperfect. The lower bound prevents label switching.
_RELIABILITY_RANGE = (0.55, 0.995)
# Bounded so that the base rate alone can neither accept nor rule out a candidate.
_BASE_RATE_RANGE = (0.2, 0.4)
_RIDGE = 1.0
_TOLERANCE = 1e-8
# Relative changes in the total loss below this threshold are lost to floating-point rounding.
_LOSS_RESOLUTION = 1e-11
_BISECTIONS = 50


@dataclass(frozen=True)
class LabelModel:
    """The estimated accuracy of each labeler and the base rate of each candidate kind."""

    reliabilities: np.ndarray
    base_rates: np.ndarray

    def posteriors(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return each candidate's positive-class posterior, given votes of 1, -1 or 0 (abstain)."""
        return _sigmoid(
            log_odds(self.base_rates)[kinds] + votes @ log_odds(self.reliabilities)
        )


def fit_label_model(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, n_kinds: int
) -> LabelModel:
    """Estimate labeler reliabilities from their agreement using expectation-maximisation."""
    model = LabelModel(
        np.full(votes.shape[1], _PRIOR_RELIABILITY), np.full(n_kinds, 0.5)
    )
    # Single-vote patterns have no overlap, so they carry no information about reliability.
    overlap_counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    while True:
        probs = model.posteriors(kinds, votes)
        n_correct = (overlap_counts * probs) @ (votes > 0) + (
            overlap_counts * (1 - probs)
        ) @ (votes < 0)
        n_votes = overlap_counts @ (votes != 0)
        reliabilities = (n_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            n_votes + _PRIOR_VOTES
        )
        kind_counts = np.bincount(kinds, counts, n_kinds)
        rates = (np.bincount(kinds, counts * probs, n_kinds) + 1) / (kind_counts + 2)
        previous = np.append(model.reliabilities, model.base_rates)
        model = LabelModel(
            reliabilities.clip(*_RELIABILITY_RANGE), rates.clip(*_BASE_RATE_RANGE)
        )
        if (
            np.abs(np.append(model.reliabilities, model.base_rates) - previous).max()
            < _TOLERANCE
        ):
            return model


def fit_logistic(examples: DataFrame, n_labelers: int) -> tuple[np.ndarray, DataFrame]:
    """Fit a ridge logistic regression on probabilistic labels with a fixed log-odds offset.

    ``examples`` has one row per pattern: cue (nullable), votes, offset, label and count. Returns
    the vote weights and a staged DataFrame of cue and weight. Given the vote weights, each cue
    weight is solved independently, so Newton's method only collects aggregates over the cues.
    """
    example = struct("votes", "offset", "label", "count")
    cues = stage(
        examples.groupBy("cue").agg(sort_array(collect_list(example)).alias("own"))
    )

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, hessian = _compute_loss_and_derivatives(
            _with_cue_weights(cues, weights), n_labelers
        )
        gradient = gradient + _RIDGE * weights
        step = np.linalg.solve(hessian + _RIDGE * np.eye(n_labelers), gradient)
        return loss + _RIDGE / 2 * weights @ weights, gradient, step

    weights = np.zeros(n_labelers)
    loss, gradient, step = evaluate(weights)
    while gradient @ step > _LOSS_RESOLUTION * (1 + loss):
        if (trial := evaluate(weights - step))[0] < loss:
            weights = weights - step
            loss, gradient, step = trial
        else:
            step = step / 2
    weights = weights - step
    fitted_df = _with_cue_weights(cues.filter("cue IS NOT NULL"), weights)
    return weights, stage(fitted_df.select("cue", "weight"))


def _with_cue_weights(cues: DataFrame, vote_weights: np.ndarray) -> DataFrame:
    """Add each example's margin excluding the cue, then solve for each cue weight by bisection."""
    vote_sum = " + ".join(
        f"e.votes[{i}] * vote_weights[{i}]" for i in range(len(vote_weights))
    )
    margins = f"transform(own, e -> struct(e.votes, e.label, e.count, e.offset + {vote_sum} margin))"
    # Beyond this bound, the ridge gradient exceeds the combined gradient of all examples.
    bound = f"1 + array_max(transform(examples, e -> abs(e.margin))) + log1p({_weighted_sum_sql('1 / ridge')})"
    gradient = (
        _weighted_sum_sql("1 / (1 + exp(-e.margin - w)) - e.label") + " + ridge * w"
    )
    steps = f"sequence(1, {_BISECTIONS})"
    weight = (
        f"aggregate({steps}, 0D, (w, k) -> w - sign({gradient}) * bound / pow(2, k))"
    )
    input_df = cues.withColumns(
        {
            "vote_weights": array_literal(vote_weights.tolist(), "double"),
            "ridge": lit(_RIDGE),
        }
    )
    bounded_df = with_computed_columns(
        with_computed_columns(input_df, examples=expr(margins)), bound=expr(bound)
    )
    return with_computed_columns(
        bounded_df, weight=expr(f"if(cue IS NULL, 0D, {weight})")
    )


def _compute_loss_and_derivatives(
    cues: DataFrame, n_labelers: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss, gradient and Hessian for the vote weights, with cue weights profiled out."""
    margin = "(e.margin + weight)"
    probability = f"(1 / (1 + exp(-{margin})))"
    variance = f"{probability} * (1 - {probability})"
    votes = [f"e.votes[{i}]" for i in range(n_labelers)]
    log_loss = _weighted_sum_sql(
        f"greatest({margin}, 0) + log1p(exp(-abs({margin}))) - e.label * {margin}"
    )
    cross_terms = ", ".join(_weighted_sum_sql(f"{variance} * {vote}") for vote in votes)
    terms_df = with_computed_columns(
        cues,
        couplings=expr(f"array({cross_terms})"),
        give=expr(f"if(cue IS NULL, 0D, 1 / ({_weighted_sum_sql(variance)} + ridge))"),
    )
    rows, columns = np.triu_indices(n_labelers)
    terms = [
        f"{log_loss} + ridge / 2 * weight * weight",
        *(_weighted_sum_sql(f"({probability} - e.label) * {vote}") for vote in votes),
        *(
            _weighted_sum_sql(f"{variance} * {votes[row]} * {votes[column]}")
            + f" - give * couplings[{row}] * couplings[{column}]"
            for row, column in zip(rows, columns)
        ),
    ]
    loss, *sums = terms_df.selectExpr(
        *(f"coalesce(sum({term}), 0D) sum" for term in terms)
    ).first()
    hessian = np.empty((n_labelers, n_labelers))
    hessian[rows, columns] = hessian[columns, rows] = sums[n_labelers:]
    return loss, np.array(sums[:n_labelers]), hessian


def _weighted_sum_sql(term: str) -> str:
    """Build SQL for the count-weighted sum of ``term`` over each example ``e`` of a cue."""
    return f"aggregate(examples, 0D, (sofar, e) -> sofar + e.count * ({term}))"


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds."""
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
