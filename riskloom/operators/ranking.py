"""Ranking metrics for binary classification scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from riskloom.functions.missing import nan_to_null, null_to_zero
from riskloom.operators.aggregate import SUM
from riskloom.operators.ordering import with_preceding_aggregates


def area_under_roc(
    df: DataFrame, key: str, score_col: str, is_positive: Column
) -> DataFrame:
    """Return ``n_positive``, ``n_negative`` and the exact ``auc`` per key, ignoring unscored rows.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting half, or NULL if there are no pairs. Pairs are never materialized: rows are counted per
    distinct score, and each score's positives are weighted by the cumulative negatives below it.
    """
    has_score = col("_score").isNotNull()
    score_counts_df = (
        df.withColumn("_score", nan_to_null(score_col))
        .groupBy(key, "_score")
        .agg(
            count_if(has_score & is_positive).alias("n_positive"),
            count_if(has_score & ~is_positive).alias("n_negative"),
        )
    )
    ranked_df = with_preceding_aggregates(
        score_counts_df, key, ["_score"], {"_below": (SUM, col("n_negative"))}
    )
    u_statistic = F.sum(
        col("n_positive") * (null_to_zero("_below") + col("n_negative") / 2)
    )
    n_positive = F.sum("n_positive")
    n_negative = F.sum("n_negative")
    return ranked_df.groupBy(key).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        try_divide(u_statistic, n_positive.cast("double") * n_negative).alias("auc"),
    )
