"""Model evaluation on held-out applicants."""

from __future__ import annotations

from collections import Counter

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    concat,
    desc,
    exp,
    greatest,
    lit,
    log1p,
    pmod,
    posexplode_outer,
    row_number,
    try_divide,
    when,
    zip_with,
)

from riskloom.functions.columns import array_literal
from riskloom.models.ensemble import FOLD, NUM_FOLDS, Ensemble, score_column
from riskloom.models.risk import LINEAR, EnsembleSpec, TrainingResult
from riskloom.operators.features import FEATURES_COL, collect_feature_names
from riskloom.operators.ranking import area_under_roc
from riskloom.tables import APPLICANT_ID_COL, TARGET_COL


def compute_out_of_fold_aucs(training: TrainingResult) -> dict[str, float | None]:
    """Compute each first-layer learner's exact out-of-fold ROC AUC on the full training set."""
    train_df = training.scores.filter(col(FOLD).isNotNull())
    return _compute_aucs(train_df, list(training.model.ensemble.layers[0]))


def compute_holdout_scores(training: TrainingResult, spec: EnsembleSpec) -> DataFrame:
    """Refit the ensemble with fold 0 held out from every layer, and return that fold's scores."""
    inner_fold = when(col(FOLD) > 0, pmod(F.hash(APPLICANT_ID_COL), lit(NUM_FOLDS)))
    df = training.inputs.filter(col(FOLD).isNotNull()).withColumn(FOLD, inner_fold)
    _, scored_df = Ensemble.fit(df, spec(df.filter(col(FOLD).isNotNull()).count()))
    return scored_df.filter(col(FOLD).isNull())


def compute_holdout_aucs(
    training: TrainingResult, spec: EnsembleSpec
) -> dict[str, float | None]:
    """Compute each learner's ROC AUC on the output of ``compute_holdout_scores``."""
    return _compute_aucs(
        compute_holdout_scores(training, spec), training.model.ensemble.learners
    )


def _compute_aucs(scored_df: DataFrame, learners: list[str]) -> dict[str, float | None]:
    score_cols = [col(score_column(name)).alias(name) for name in learners]
    long_df = scored_df.unpivot(TARGET_COL, score_cols, "learner", "score")
    auc_df = area_under_roc(long_df, "learner", "score", col(TARGET_COL) == 1)
    auc_by_learner = dict(auc_df.select("learner", "auc").collect())
    return {name: auc_by_learner.get(name) for name in learners}


def compute_feature_importance(training: TrainingResult) -> DataFrame:
    """Compute the linear model's ablation importance for each feature and each history source.

    Each training applicant is rescored out-of-fold with the feature, or the whole history, treated
    as missing. ``importance`` is the mean absolute change in log-odds; ``share`` and ``rank`` are
    computed within each ``level``. ``loss_increase`` is the increase in held-out log loss, where a
    value of 0 or less means the model is fitting noise.

    Ablating a feature in a linear model just subtracts its term, so one pass covers all features.
    """
    names = collect_feature_names(training.model.layout.names)
    # The three payment blocks count as a single history source.
    sources = [block.partition("_")[0] for block in training.model.layout.kept_blocks]
    source_sizes = Counter(sources)
    fold_models = training.model.ensemble.layers[0][LINEAR]
    fold = col(FOLD)
    weights = array_literal(
        [model.coefficients.toArray().tolist() for model in fold_models],
        "array<double>",
    )
    intercepts = array_literal([model.intercept for model in fold_models], "double")
    history_terms = (
        _array_sum(F.slice("terms", sources.index(s) + 1, n))
        for s, n in source_sizes.items()
    )
    effects_df = (
        training.inputs.filter(fold.isNotNull())
        .withColumn(FEATURES_COL, vector_to_array(col(FEATURES_COL)))
        .withColumn(
            "terms", zip_with(FEATURES_COL, weights[fold], lambda x, weight: x * weight)
        )
        .select(
            TARGET_COL,
            (intercepts[fold] + _array_sum(col("terms"))).alias("log_odds"),
            concat("terms", array(*history_terms)).alias("effects"),
        )
        .select(
            TARGET_COL, "log_odds", posexplode_outer("effects").alias("place", "effect")
        )
    )
    log_odds = col("log_odds")
    effect = col("effect")
    index = col("place")
    importance_df = effects_df.groupBy("place").agg(
        avg(F.abs(effect)).alias("importance"),
        avg(_log_loss(log_odds - effect) - _log_loss(log_odds)).alias("loss_increase"),
    )
    is_feature = index < len(names)
    level_window = Window.partitionBy("level")
    return importance_df.withColumn(
        "level", when(is_feature, "feature").otherwise("history")
    ).select(
        "level",
        row_number()
        .over(level_window.orderBy(desc("importance"), index))
        .alias("rank"),
        array_literal([*names, *source_sizes], "string")[index].alias("name"),
        array_literal([*sources, *source_sizes], "string")[index].alias("history"),
        when(is_feature, index).alias("feature_index"),
        "importance",
        try_divide("importance", F.sum("importance").over(level_window)).alias("share"),
        "loss_increase",
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _log_loss(log_odds: Column) -> Column:
    negative_margin = when(col(TARGET_COL) == 1, -log_odds).otherwise(log_odds)
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))
