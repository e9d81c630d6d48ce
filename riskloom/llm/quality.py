"""Filter low-quality documents by per-stratum outlier detection, using only Spark SQL.

Two base rules are applied first, and each remaining document becomes a feature vector of
transformed text statistics. A minimum covariance determinant (MCD) estimate, which is robust to
outliers, is fitted for each language and source. A document is rejected when its Mahalanobis
distance exceeds a chi-square cutoff, so no threshold needs tuning per language or source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    sqrt,
    when,
)

from riskloom.llm.robust import chi_square_quantile, fit_mcd, squared_distance
from riskloom.llm.support.rows import content_hash, row_key, exclude_keys
from riskloom.llm.text_counts import compute_text_counts
from riskloom.runtime import stage

# Maps each feature expression (sqrt- or log-transformed to be approximately normal) to its minimum
# scale, which is roughly its variation within ordinary prose.
STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_digits_and_marks / word_chars)": 0.08,
    "sqrt(n_short_words / n_words)": 0.08,
    "sqrt(n_repeat_words / n_words)": 0.2,
    "sqrt(n_dup_lines / n_lines)": 0.3,
    "log1p(n_distinct_words) / log1p(n_words)": 0.03,
}

_CONTENT_COLUMNS = ("text", "lang", "source")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the outlier test.

    ``tail_probability`` is the false positive rate for normally distributed vectors, and
    ``support`` is the fraction of a stratum assumed to be inliers. A (language, source) stratum with
    fewer than ``least_stratum`` distinct texts falls back to its language or, if that is also too
    small, to the whole corpus.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    tail_probability: float = 1e-6
    support: float = 0.6
    least_stratum: int = 100


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the full text of each row in ``documents`` (doc_id, text, lang, source).

    Returns doc_id, the counts from ``compute_text_counts``, base_failed, distance (NULL if
    base_failed) and kept. NULL or empty text has no words and fails the base rules. A NULL language
    or source forms its own group. Values exactly at a threshold pass. Texts are deduplicated before
    fitting so that duplicates cannot dominate the estimates; duplicate rows and rows without a
    doc_id are still evaluated normally. Empty input returns an empty result.
    """
    return _apply_quality_rules(documents, rules).drop("key")


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    rejected_keys = (
        _apply_quality_rules(documents, rules).filter("NOT kept").select("key")
    )
    return exclude_keys(documents, row_key(*_CONTENT_COLUMNS), rejected_keys)


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    # Each document's stratum keys, ordered from finest to coarsest.
    strata = array(content_hash("lang", "source"), content_hash("lang"), lit(0))
    passthrough_cols = (
        "doc_id",
        row_key(*_CONTENT_COLUMNS).alias("key"),
        strata.alias("strata"),
    )
    counts_df = stage(compute_text_counts(documents, *passthrough_cols))
    word_count = col("n_words")
    base_failed = (word_count < rules.least_words) | (
        100 * col("n_repeat_words") > rules.most_repeat_percent * word_count
    )
    vector = array(
        *(expr(statistic) / scale for statistic, scale in STATISTICS.items())
    )
    is_scorable = ~base_failed & (word_count > 0)
    features_df = counts_df.withColumns(
        {"base_failed": base_failed, "vector": when(is_scorable, vector)}
    )

    deduped_df = (
        features_df.filter("vector IS NOT NULL")
        .select("key.content", "strata", "vector")
        .distinct()
    )
    vectors_df = stage(deduped_df.drop("content"))
    peer_strata = _resolve_peer_strata(vectors_df, rules.least_stratum)
    points = vectors_df.select(explode("strata").alias("stratum"), "vector")
    points = stage(points.join(peer_strata, "stratum", "semi"))
    estimates = fit_mcd(points, len(STATISTICS), rules.support)
    distance = sqrt(squared_distance(len(STATISTICS)))

    cutoff = chi_square_quantile(1 - rules.tail_probability, len(STATISTICS)) ** 0.5
    return (
        features_df.join(
            stage(peer_strata.join(estimates, "stratum")),
            expr("strata[0] = finest"),
            "left",
        )
        .select(*counts_df.columns, "base_failed", distance.alias("distance"))
        .withColumn("kept", coalesce(col("distance") <= cutoff, lit(False)))
        .drop("strata")
    )


def _resolve_peer_strata(vectors_df: DataFrame, min_stratum_size: int) -> DataFrame:
    """Map each ``finest`` stratum to the most specific enclosing ``stratum`` with enough texts."""
    hierarchy_df = stage(vectors_df.groupBy("strata").count()).select(
        col("strata")[0].alias("finest"),
        "count",
        posexplode("strata").alias("level", "stratum"),
    )
    eligible_strata = (
        hierarchy_df.groupBy("level", "stratum")
        .agg(F.sum("count").alias("texts"))
        .filter((col("texts") >= min_stratum_size) | (col("level") == 2))
    )
    candidates = hierarchy_df.join(eligible_strata, ["level", "stratum"], "semi")
    return stage(
        candidates.groupBy("finest").agg(min_by("stratum", "level").alias("stratum"))
    )
