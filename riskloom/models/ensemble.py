"""Stacked MLlib models, with each layer trained on the previous layer's out-of-fold scores.

Each learner is fitted once per fold, on the remaining folds. Labelled applicants are scored by the
model that held out their fold; all others get the mean of the fold models. A single learner in a
single layer is plain cross-validation. Later layers train on scores from models that saw their
held-out fold, so ``evaluation.compute_holdout_aucs`` refits to evaluate them without leakage.

A learner is a probabilistic classifier, or a regressor whose predictions are between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Transformer, classification, regression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, log, pmod, when

from riskloom.operators.features import FEATURES_COL
from riskloom.runtime import (
    MemoryBudget,
    cache_memory,
    checkpoint,
    run_concurrently,
    scratch_folder,
)
from riskloom.sources.files import Folder
from riskloom.sources.predictions import P_DEFAULT_COL
from riskloom.tables import APPLICANT_ID_COL, TARGET_COL

FOLD = "fold"
NUM_FOLDS = 5

Learners = Mapping[str, Estimator]
FittedLayer = Mapping[str, Sequence[Transformer]]

# Declaring two classes saves MLlib a label scan and handles folds where one class is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_MIN_PROBABILITY = 1e-3
_METADATA_FILE = "layers.json"

# Leave headroom for broadcasts, shuffles and unevenly distributed partitions.
_CACHE_FRACTION = 0.8


def assign_applicant_fold() -> Column:
    """Assign folds by applicant ID so that runs are comparable; NULL for unlabelled applicants."""
    return when(
        col(TARGET_COL).isNotNull(), pmod(APPLICANT_ID_COL, lit(NUM_FOLDS)).cast("int")
    )


def score_column(learner: str) -> str:
    """Return the name of the column holding a learner's predicted probability of default."""
    return f"p_{learner}"


@dataclass(frozen=True)
class Ensemble:
    """Fitted models for each layer and learner, ordered by held-out fold.

    ``passes`` holds the iteration count of each logistic regression model. It is not saved.
    """

    layers: Sequence[FittedLayer]
    passes: Mapping[str, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, df: DataFrame, layers: Sequence[Learners]
    ) -> tuple[Ensemble, DataFrame]:
        """Fit on rows with a non-null ``fold``; return the ensemble and scores for all rows.

        ``df`` must have finite ``features`` as an MLlib vector. Every fit reads it, so it should be
        checkpointed. Learner names must be unique.
        """
        fitted_layers, iterations = [], {}
        for learners in layers:
            layer = _fit_layer(df, learners)
            iterations |= _get_logistic_iterations(layer)
            fitted_layers.append(_strip_training_summaries(df.sparkSession, layer))
            df = checkpoint(_transform_layer(df, fitted_layers[-1]))
        ensemble = cls(fitted_layers, iterations)
        return ensemble, ensemble._with_final_score(df)

    @property
    def learners(self) -> list[str]:
        """The names of all learners, in layer order."""
        return [name for layer in self.layers for name in layer]

    def convergence(self) -> dict[str, list[dict]]:
        """Return per-fold iteration counts and convergence for newly fitted logistic learners."""

        def get_status(
            model: classification.LogisticRegressionModel, iterations: int
        ) -> dict:
            return {
                "iterations": iterations,
                "converged": iterations < model.getMaxIter(),
            }

        return {
            name: list(map(get_status, fold_models, self.passes[name]))
            for layer in self.layers
            for name, fold_models in layer.items()
            if name in self.passes
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with per-learner scores and ``p_default``, the last layer's mean."""
        for layer in self.layers:
            df = _transform_layer(df, layer)
        return self._with_final_score(df)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save every fold model in MLlib's native format."""
        models = {
            name: fold_models
            for layer in self.layers
            for name, fold_models in layer.items()
        }
        _run_per_fold(
            spark,
            models,
            lambda name, fold: models[name][fold].save(f"{path}/{name}/{fold}"),
        )
        class_names = [
            {name: type(models[name][0]).__name__ for name in layer}
            for layer in self.layers
        ]
        Folder(spark, path).write_json(_METADATA_FILE, class_names)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        """Load an ensemble written by ``save``."""

        def load_model(
            class_names: Mapping[str, str], name: str, fold: int
        ) -> Transformer:
            module = (
                classification
                if hasattr(classification, class_names[name])
                else regression
            )
            return getattr(module, class_names[name]).load(f"{path}/{name}/{fold}")

        layers = Folder(spark, path).read_json(_METADATA_FILE)
        return cls(
            [
                _run_per_fold(spark, class_names, partial(load_model, class_names))
                for class_names in layers
            ]
        )

    def _with_final_score(self, df: DataFrame) -> DataFrame:
        scores = [col(score_column(name)) for name in self.layers[-1]]
        return df.drop(FEATURES_COL).withColumn(
            P_DEFAULT_COL, sum(scores[1:], scores[0]) / len(scores)
        )


def _run_per_fold(
    spark: SparkSession, learners: Iterable[str], action: Callable[[str, int], Any]
) -> dict[str, list]:
    """Run ``action`` concurrently per learner and fold; return results by learner in fold order."""
    jobs = [(name, fold) for name in learners for fold in range(NUM_FOLDS)]
    results = dict(
        zip(jobs, run_concurrently(spark, (partial(action, *job) for job in jobs)))
    )
    return {
        name: [results[name, fold] for fold in range(NUM_FOLDS)] for name, _ in jobs
    }


def _fit_layer(df: DataFrame, learners: Learners) -> FittedLayer:
    """Fit all fold models in a layer, with concurrency limited by executor memory.

    Each fit caches its own representation of the training data and iterates over it many times.
    Fits that evict each other's cached data have to read from disk on every iteration.
    """
    label = (
        (col(TARGET_COL) == 1)
        .cast("double")
        .alias("_label", metadata=_BINARY_LABEL_METADATA)
    )
    train_df = df.select(FOLD, label, FEATURES_COL).filter(col(FOLD).isNotNull())
    n_values = F.sum(F.size(vector_to_array(col(FEATURES_COL))))
    fold_sizes = train_df.groupBy(FOLD).agg(count("*"), n_values).collect()
    memory_budget = MemoryBudget(int(_CACHE_FRACTION * cache_memory(df.sparkSession)))

    def fit_fold(name: str, fold: int) -> Transformer:
        learner = (
            learners[name].copy().setParams(featuresCol=FEATURES_COL, labelCol="_label")
        )
        if learner.hasParam("probabilityCol"):
            learner.setProbabilityCol("_chance").setRawPredictionCol(
                ""
            ).setPredictionCol("")
        else:
            learner.setParams(predictionCol="_chance")
        cache_bytes = sum(
            _estimate_cache_bytes(learner, *size)
            for fold_id, *size in fold_sizes
            if fold_id != fold
        )
        with memory_budget.reserve(cache_bytes):
            return learner.fit(train_df.filter(col(FOLD) != fold))

    return _run_per_fold(df.sparkSession, learners, fit_fold)


def _estimate_cache_bytes(learner: Estimator, n_rows: int, n_values: int) -> int:
    """Estimate a fit's cache size: a bin index (trees) or double per value, plus row overhead."""
    if learner.hasParam("maxBins"):
        return 4 * n_values + 250 * n_rows
    return 8 * n_values + 16 * n_rows


def _get_logistic_iterations(layer: FittedLayer) -> dict[str, list[int]]:
    return {
        name: [model.summary.totalIterations for model in fold_models]
        for name, fold_models in layer.items()
        if isinstance(fold_models[0], classification.LogisticRegressionModel)
    }


def _strip_training_summaries(spark: SparkSession, layer: FittedLayer) -> FittedLayer:
    """Remove training summaries by saving and reloading the models.

    A summary references the SparkSession and would be serialised with its model into every scoring
    task. A session is no longer serialisable once it has used an ``Observation``.
    """

    def strip_summary(name: str, fold: int) -> Transformer:
        model = layer[name][fold]
        if not getattr(model, "hasSummary", False):
            return model
        path = scratch_folder(spark, "model")
        model.save(path)
        return type(model).load(path)

    return _run_per_fold(spark, layer, strip_summary)


def _transform_layer(df: DataFrame, layer: FittedLayer) -> DataFrame:
    """Add the layer's score columns and use their log-odds as the next layer's features."""
    for name, fold_models in layer.items():
        score_col = score_column(name)
        probability = col("_chance")
        if fold_models[0].hasParam("probabilityCol"):
            probability = vector_to_array(probability)[1]
        weighted_score = probability / when(col(FOLD).isNull(), NUM_FOLDS).otherwise(1)
        df = df.withColumn(score_col, lit(0.0))
        for holdout_fold, model in enumerate(fold_models):
            # The model is evaluated inside the conditional, so it only runs on the rows it scores.
            contribution = when(
                expr(f"nvl({FOLD} = {holdout_fold}, true)"), weighted_score
            ).otherwise(0.0)
            df = (
                model.transform(df)
                .withColumn(score_col, contribution + col(score_col))
                .drop("_chance")
            )
    log_odds = (_log_odds(col(score_column(name))) for name in layer)
    return df.withColumn(FEATURES_COL, array_to_vector(array(*log_odds)))


def _log_odds(probability: Column) -> Column:
    return log((probability + _MIN_PROBABILITY) / (1 - probability + _MIN_PROBABILITY))
