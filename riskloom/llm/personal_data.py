"""Detect personal data (PII) with weak supervision, using only Spark SQL functions.

Broad regexes generate candidate spans. Labeling functions based on patterns, gazetteers and context
words vote on each candidate or abstain. Expectation-maximisation estimates their reliabilities and
produces probabilistic labels without any labelled data. A logistic span classifier is then trained
on those labels. Its features include the preceding word as well as the votes, so it learns
corpus-specific cues that no labeling function lists. Only vote pattern counts and a few aggregates
are collected to the driver. Cue weights stay in a DataFrame that is joined to the candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    try_element_at,
    when,
)

from riskloom.functions.columns import array_literal
from riskloom.llm.personal_kinds import (
    NEGATIVE_CUES,
    ENTITY_TYPES,
    PUBLIC_ENTITY_WORDS,
    EntityType,
)
from riskloom.llm.spans import find_matches, redact
from riskloom.llm.support.rows import row_key
from riskloom.llm.weak_labels import LabelModel, fit_label_model, fit_logistic, log_odds
from riskloom.runtime import stage

# Minimum spans with a positive vote before an (entity type, preceding word) pair gets a weight.
_MIN_CUE_COUNT = 5


def _build_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})" if words else "(?!)"


def _vote(is_positive: Column, is_negative: Column | bool = False) -> Column:
    return when(lit(is_negative), -1).when(is_positive, 1).otherwise(0)


def _shape_vote(kind: EntityType) -> Column:
    return _vote(col("value").rlike(kind.shape or "(?!)"))


def _check_vote(kind: EntityType) -> Column:
    return when(kind.check(col("value")), 1).otherwise(-1) if kind.check else lit(0)


def _head_vote(kind: EntityType) -> Column:
    return _vote(get("tokens", 0).isin(kind.heads.split()))


def _tail_vote(kind: EntityType) -> Column:
    last_token = try_element_at("tokens", lit(-1))
    next_word = lower(regexp_extract("after", r"^\x20(\p{L}+)", 1))
    is_public = last_token.isin(PUBLIC_ENTITY_WORDS.split()) | next_word.isin(
        PUBLIC_ENTITY_WORDS.split()
    )
    return _vote(last_token.isin(kind.tails.split()), is_public)


def _context_vote(kind: EntityType) -> Column:
    """Vote using positive cues in the preceding three words and negative cues in the last two."""

    def is_preceded_by(words: str, max_gap: int) -> Column:
        gap_pattern = rf"(?:\P{{L}}++\p{{L}}++){{0,{max_gap}}}\P{{L}}*+$"
        return lower("before").rlike(
            rf"(?<!\p{{L}}){_build_alternation(words)}{gap_pattern}"
        )

    return _vote(is_preceded_by(kind.cues, 2), is_preceded_by(NEGATIVE_CUES, 1))


LABELERS: dict[str, Callable[[EntityType], Column]] = {
    "shape": _shape_vote,
    "check": _check_vote,
    "head gazetteer": _head_vote,
    "tail gazetteer": _tail_vote,
    "context": _context_vote,
}


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression model with weights for entity types, votes and context cues."""

    labels: LabelModel
    kind_weights: np.ndarray
    vote_weights: np.ndarray
    cues: DataFrame

    def reliabilities(self) -> dict[str, float]:
        """Return the estimated accuracy of each labeling function's votes."""
        return dict(zip(LABELERS, self.labels.reliabilities.tolist()))

    def with_probability(self, candidates: DataFrame) -> DataFrame:
        """Add a personal data ``probability`` column to the output of ``vote_on_candidates``."""
        margin = _compute_log_odds(self.kind_weights, self.vote_weights) + coalesce(
            "weight", lit(0.0)
        )
        return candidates.join(self.cues, "cue", "left").select(
            *candidates.columns, (1 / (1 + exp(-margin))).alias("probability")
        )


def find_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find personal data spans in the full text of ``documents`` (doc_id, text), for ``with_spans``.

    A candidate of a base entity type is reported if and only if it passes validation. Any other is
    reported if the classifier, fitted on all input documents, scores it above ``threshold``. NULL or
    empty text has no spans. Base spans of different types are all retained, even if they overlap or
    coincide. Duplicate rows count once during fitting; they and rows without a doc_id still get the
    spans of their own text. Empty input returns an empty result.
    """
    candidates = stage(vote_on_candidates(documents).distinct())
    scored_df = fit_span_classifier(candidates).with_probability(candidates)
    above_threshold = col("probability") > threshold
    is_valid = col("votes")[list(LABELERS).index("check")] > 0
    spans_df = scored_df.filter(when(col("base"), is_valid).otherwise(above_threshold))
    return spans_df.select("key", "start", "rank", "end", "kind", "base")


def redact_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Redact every span detected by ``find_personal_data``, preserving all rows and columns."""
    return redact(documents, find_personal_data(documents, threshold))


def vote_on_candidates(documents: DataFrame) -> DataFrame:
    """Return one row per candidate span, with its labeling function ``votes`` and its ``cue``."""

    def by_entity_type(selector: Callable[[EntityType], Column | str | bool]) -> Column:
        branches = (
            when(col("rank") == rank, selector(kind))
            for rank, kind in enumerate(ENTITY_TYPES)
        )
        return coalesce(*branches)

    matches = array(
        *(find_matches(col("text"), kind.pattern, kind.needs) for kind in ENTITY_TYPES)
    )
    type_name = by_entity_type(lambda kind: kind.name)
    previous_word = regexp_extract(lower("before"), r"(?<!\p{L})(\p{L}++)[\x20:]++$", 1)
    return (
        documents.select(row_key("text").alias("key"), "text")
        .select("key", posexplode(matches).alias("rank", "found"))
        .select("key", "rank", inline("found"))
        .withColumn(
            "tokens", regexp_extract_all(lower("value"), lit(r"[\p{L}0-9]+"), 0)
        )
        .select(
            "key",
            "start",
            "rank",
            "end",
            type_name.alias("kind"),
            by_entity_type(lambda kind: kind.base).alias("base"),
            array(*map(by_entity_type, LABELERS.values())).alias("votes"),
            concat(type_name, lit(" "), nullif(previous_word, lit(""))).alias("cue"),
        )
    )


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit the label model and then the classifier on the vote pattern counts of all candidates."""
    pattern_counts = stage(candidates.groupBy("rank", "base", "cue", "votes").count())
    totals = pattern_counts.groupBy("rank", "votes").sum("count").collect()
    rows = sorted([rank, count, *votes] for rank, votes, count in totals)
    matrix = np.array(rows, np.int64).reshape(-1, 2 + len(LABELERS))
    label_model = fit_label_model(
        matrix[:, 0], matrix[:, 2:], matrix[:, 1], len(ENTITY_TYPES)
    )

    # Initialise the classifier from the label model. Entity type weights stay fixed so that no
    # candidate is accepted without a vote or a cue.
    kind_weights = log_odds(label_model.base_rates)
    vote_weights = log_odds(label_model.reliabilities)
    margin = _compute_log_odds(kind_weights, vote_weights)
    positive_count = expr("if(NOT base AND array_max(votes) > 0, count, 0)")
    cue_count = F.sum(positive_count).over(Window.partitionBy("cue"))
    abstain_votes = array_literal([0] * len(LABELERS), "int")
    training_df = (
        # Drop candidates on which every labeling function abstained; they have no training label.
        pattern_counts.filter(col("votes") != abstain_votes)
        .withColumn("cue", when(cue_count >= _MIN_CUE_COUNT, col("cue")))
        .groupBy("rank", "cue", "votes")
        .agg(F.sum("count").alias("count"))
        .withColumn("label", 1 / (1 + exp(-margin)))
        # Add a copy of each pattern with its votes masked, forcing the cue to predict the label.
        .withColumn("votes", explode(array("votes", abstain_votes)))
        .withColumn("offset", margin)
    )
    weight_deltas, cue_weights = fit_logistic(training_df, len(LABELERS))
    return SpanClassifier(
        label_model, kind_weights, vote_weights + weight_deltas, cue_weights
    )


def _compute_log_odds(kind_weights: np.ndarray, vote_weights: np.ndarray) -> Column:
    """Compute a candidate's log-odds from its entity type and votes."""
    vote_score = sum(
        col("votes")[i] * weight for i, weight in enumerate(vote_weights.tolist())
    )
    return array_literal(kind_weights.tolist(), "double")[col("rank")] + vote_score
