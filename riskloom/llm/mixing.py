"""Sample a corpus to meet token targets by source, language and topic simultaneously.

Documents are aggregated into token counts per (source, language, topic) cell. Iterative
proportional fitting then finds a factor for each source, language and topic. A document's sampling
probability is the product of its three factors, capped at 1 because sampling is without
replacement. Source can have very high cardinality (e.g. web domains), so source factors are fitted
on the executors. Only one value per (language, topic) pair is collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from riskloom.errors import InputError
from riskloom.functions.columns import column, array_literal
from riskloom.llm.support.batches import limit_arrow_batch_size, text_slices
from riskloom.llm.support.rows import (
    content_hash,
    unique_column_name,
    deterministic_uniform,
)
from riskloom.llm.support.words import hash_strings, split_words
from riskloom.runtime import (
    BROADCAST_ROWS,
    broadcast_if_small,
    create_small_dataframe,
    stage,
)

DIMENSIONS = ("source", "lang", "topic")

# Shorter words mostly indicate the language rather than the topic.
_CONTENT_WORD_BYTES = 6
_ANDERSON_HISTORY_SIZE = 6

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """The target distribution of sampled tokens over the values of one dimension.

    ``weights`` gives relative shares; omitted values get zero. By default, a value's weight is its
    token count raised to ``exponent``, which upweights rare values. A value with too few tokens is
    sampled in full, and the shortfall is redistributed to the others.
    """

    weights: Mapping[str, float] | None = None
    exponent: float = 0.7

    def weight(self, value: Column, available_tokens: Column) -> Column:
        """Return the target weight of ``value`` given its available token count."""
        if self.weights is None:
            return F.pow(available_tokens, self.exponent)
        weight_map = map_from_arrays(
            array_literal(self.weights, "string"),
            array_literal(self.weights.values(), "double"),
        )
        return coalesce(weight_map[value], lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """Target distributions for a sample containing ``token_share`` of the corpus's tokens.

    ``token_column`` and ``topic_column`` name optional input columns. By default, tokens are words
    and a text's topic is its most frequent of ``topics`` word hash buckets. Fitting converges when
    at most ``tolerance`` of the sample is misallocated in each dimension.
    """

    source: Target = Target()
    lang: Target = Target()
    topic: Target = Target()
    token_share: float = 0.5
    token_column: str | None = None
    topic_column: str | None = None
    topics: int = 8
    tolerance: float = 1e-4
    seed: int = 0


def mix_documents(documents: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the rows sampled by ``mixing_decisions``, with all input columns."""
    name = unique_column_name(documents, "mixing")
    return (
        _with_sampling_decision(documents, mixture, name)
        .filter(col(name)["sampled"])
        .drop(name)
    )


def mixing_decisions(documents: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Compute a sampling decision for each row of ``documents`` (doc_id, text, source, lang).

    Returns doc_id, source, lang, topic, n_tokens, probability and sampled. No text is shuffled.

    NULL is treated as a distinct source, language or topic. Rows with no tokens (e.g. NULL or
    empty text) have probability 0. Sampling hashes the seed, doc_id and full text, so it is
    deterministic; duplicate rows are all counted and get the same decision. Ties between topic
    buckets resolve to the first. Empty input returns an empty result. If the targets conflict,
    source targets are met, the others are approximated and a warning is logged.
    """
    name = unique_column_name(documents, "mixing")
    return _with_sampling_decision(documents, mixture, name).select(
        "doc_id", f"{name}.*"
    )


def rake_probabilities(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Fit a sampling ``probability`` for each non-empty cell (source, lang, topic, tokens)."""
    cells = stage(cells.filter("tokens > 0"))
    pairs = cells.select("lang", "topic").distinct().take(BROADCAST_ROWS + 1)
    if len(pairs) > BROADCAST_ROWS:
        raise InputError(
            "lang and topic have too many values; pass the finer one as the source."
        )
    if not pairs:
        return cells.withColumn("probability", lit(0.0))
    quotas = _compute_quotas(cells, mixture)
    source_quotas = quotas.filter("dimension = 'source'").select("value", "quota")
    cells = stage(cells.join(source_quotas, expr("source <=> value")).drop("value"))
    marginals = [
        _Marginal.of(name, [pair[name] for pair in pairs], quotas)
        for name in DIMENSIONS[1:]
    ]

    has_quota = np.all(
        [marginal.quotas[marginal.values] > 0 for marginal in marginals], axis=0
    )
    log_factors = [np.zeros(len(pairs))]
    steps = []
    errors = []
    fits = []
    while True:
        fits.append(_fit_sources(cells, pairs, has_quota * np.exp(log_factors[-1])))
        expected_tokens = F.sum(col("tokens") * col("probability"))
        totals = dict(fits[-1].groupBy("pair").agg(expected_tokens).collect())
        tokens = np.array([totals[pair] for pair in range(len(pairs))])
        errors.append(max(marginal.misplaced(tokens) for marginal in marginals))
        if errors[-1] <= mixture.tolerance:
            break
        if min(errors) > 0.9 * min(errors[:-_ANDERSON_HISTORY_SIZE], default=np.inf):
            _log.warning(
                "The targets conflict; %.2f%% of the tokens miss them.",
                100 * min(errors),
            )
            break
        scale = np.ones(len(pairs))
        for marginal in marginals:
            scale *= marginal.correction(tokens * scale)
        steps.append(np.log(scale))
        log_factors.append(
            _anderson_extrapolate(
                log_factors[-_ANDERSON_HISTORY_SIZE:], steps[-_ANDERSON_HISTORY_SIZE:]
            )
        )
    return fits[np.argmin(errors)].select(*DIMENSIONS, "tokens", "probability")


def _anderson_extrapolate(
    iterates: list[np.ndarray], steps: list[np.ndarray]
) -> np.ndarray:
    """Compute the next iterate by Anderson acceleration (Anderson, 1965), capping the step size.

    Each iteration is a Spark job, and plain iteration converges slowly when many cells saturate.
    """
    step_diffs = np.diff(steps, axis=0).T
    iterate_diffs = np.diff(iterates, axis=0).T
    damping = 1e-6 * (steps[-1] @ steps[-1]) * np.eye(len(steps) - 1)
    coefficients = np.linalg.lstsq(
        step_diffs.T @ step_diffs + damping, step_diffs.T @ steps[-1]
    )[0]
    update = steps[-1] - (iterate_diffs + step_diffs) @ coefficients
    return iterates[-1] + update / max(
        1, np.abs(update).max() / max(1, np.abs(steps[-1]).max())
    )


@dataclass(frozen=True)
class _Marginal:
    """Token quotas by language or by topic, with the quota index of each (lang, topic) pair."""

    values: np.ndarray
    quotas: np.ndarray

    @classmethod
    def of(
        cls, dimension: str, values: list[str | None], quotas: DataFrame
    ) -> _Marginal:
        quota_map = dict(
            quotas.filter(col("dimension") == dimension)
            .select("value", "quota")
            .collect()
        )
        indices = {value: index for index, value in enumerate(quota_map)}
        return cls(
            np.array([indices[value] for value in values]),
            np.array(list(quota_map.values())),
        )

    def misplaced(self, tokens: np.ndarray) -> float:
        abs_errors = np.abs(np.bincount(self.values, tokens) - self.quotas)
        return abs_errors.sum() / 2 / max(self.quotas.sum(), 1)

    def correction(self, tokens: np.ndarray) -> np.ndarray:
        totals = np.bincount(self.values, tokens)
        ratios = np.divide(
            self.quotas, totals, out=np.ones(len(totals)), where=totals > 0
        )
        return ratios[self.values]


def _compute_quotas(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute token quotas by water-filling: weight times level, capped at the available tokens."""
    dimension = col("dimension")
    supply = col("supply")

    def select_by_dimension(choices: Mapping[str, Column | float]) -> Column:
        return coalesce(
            *(when(dimension == name, choices[name]) for name in DIMENSIONS)
        )

    weights = {
        name: getattr(mixture, name).weight(col("value"), supply) for name in DIMENSIONS
    }
    value_totals = stage(
        cells.unpivot("tokens", list(DIMENSIONS), "dimension", "value")
        .groupBy("dimension", "value")
        .agg(F.sum("tokens").alias("supply"))
        .withColumn("weight", select_by_dimension(weights))
    )
    levels = dict.fromkeys(DIMENSIONS, 0.0)
    while True:
        demand = select_by_dimension(levels) * col("weight")
        dimension_totals = value_totals.groupBy("dimension").agg(
            F.sum(supply).alias("total"),
            F.sum(when(col("weight") > 0, supply).otherwise(0)).alias("wanted"),
            F.sum(when(demand >= supply, supply).otherwise(0)).alias("exhausted"),
            F.sum(when(demand < supply, col("weight"))).alias("open_weight"),
        )
        rows = dimension_totals.collect()
        budget = min(min(mixture.token_share * row.total, row.wanted) for row in rows)
        new_levels = {
            row.dimension: (budget - row.exhausted) / row.open_weight
            for row in rows
            if row.open_weight
        }
        if all(
            level <= levels[name] * (1 + 1e-9) for name, level in new_levels.items()
        ):
            return value_totals.select(
                "dimension", "value", least(demand, supply).alias("quota")
            )
        levels |= new_levels


def _fit_sources(
    cells: DataFrame, pairs: list[tuple], factors: np.ndarray
) -> DataFrame:
    """Compute probabilities that meet every source's quota, given the (lang, topic) factors.

    Cells saturate at probability 1 in order of their factors. Each cutoff in that order implies a
    candidate source factor, and the solution is the largest candidate.
    """
    rows = [(index, *pair, float(factors[index])) for index, pair in enumerate(pairs)]
    schema = "pair int, pair_lang string, pair_topic string, factor double"
    pair_factors = broadcast(create_small_dataframe(cells.sparkSession, rows, schema))
    by_source = Window.partitionBy("source")
    running_window = by_source.orderBy("factor", "pair").rowsBetween(
        Window.unboundedPreceding, 0
    )
    saturated_tokens = F.sum("tokens").over(by_source) - F.sum("tokens").over(
        running_window
    )
    weighted_tokens = F.sum(col("tokens") * col("factor")).over(running_window)
    raw_probability = coalesce(F.max("level").over(by_source), lit(0.0)) * col("factor")
    return (
        cells.join(pair_factors, expr("lang <=> pair_lang AND topic <=> pair_topic"))
        .withColumn(
            "level", try_divide(col("quota") - saturated_tokens, weighted_tokens)
        )
        .withColumn("probability", least(raw_probability, lit(1.0)))
    )


def _with_sampling_decision(
    documents: DataFrame, mixture: Mixture, name: str
) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    profile = _text_profile(mixture.topics)
    tokens = column(mixture.token_column or profile["n_tokens"])
    profiled = documents.withColumn(
        name,
        struct(
            col("source").cast("string").alias("source"),
            col("lang").cast("string").alias("lang"),
            column(mixture.topic_column or profile["topic"])
            .cast("string")
            .alias("topic"),
            greatest(tokens.cast("long"), lit(0)).alias("n_tokens"),
        ),
    )
    by_cell = profiled.select(f"{name}.*").groupBy(*DIMENSIONS)
    cells = rake_probabilities(by_cell.agg(F.sum("n_tokens").alias("tokens")), mixture)
    key_col = unique_column_name(profiled, "cell")
    prob_col = unique_column_name(profiled, "chance")
    probabilities = cells.select(content_hash(*DIMENSIONS), "probability").toDF(
        key_col, prob_col
    )

    metadata = col(name)
    join_key = content_hash(*(metadata[dimension] for dimension in DIMENSIONS))
    probability = when(metadata["n_tokens"] > 0, col(prob_col)).otherwise(0.0)
    sampled = deterministic_uniform(lit(mixture.seed), "doc_id", "text") < probability
    return (
        profiled.join(
            broadcast_if_small(stage(probabilities)), join_key == col(key_col), "left"
        )
        .withColumn(
            name,
            metadata.withField("probability", probability).withField(
                "sampled", sampled
            ),
        )
        .drop(key_col, prob_col)
    )


def _text_profile(num_topics: int) -> Column:
    """Return a struct of the word count and topic (most frequent word hash bucket) of ``text``."""

    def profile_slice(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        buckets = (hash_strings(words.distinct) % num_topics).astype(np.int64)
        is_content_word = (
            pc.binary_length(words.distinct).to_numpy() >= _CONTENT_WORD_BYTES
        )
        bins = (words.owners() * num_topics + buckets[words.codes])[
            is_content_word[words.codes]
        ]
        counts = np.bincount(bins, minlength=len(texts) * num_topics).reshape(
            -1, num_topics
        )
        topic = pa.array(counts.argmax(axis=1), mask=~counts.any(axis=1))
        return pa.StructArray.from_arrays([words.counts, topic], ["n_tokens", "topic"])

    def profile(texts: pa.Array) -> pa.Array:
        slices = text_slices([pa.record_batch({"text": texts})])
        return pa.concat_arrays([profile_slice(batch["text"]) for batch in slices])

    return arrow_udf(profile, "n_tokens long, topic long")("text")
