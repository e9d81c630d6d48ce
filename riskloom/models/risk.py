"""Train default risk models on the feature matrix."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskloom.errors import InputError
from riskloom.models.ensemble import FOLD, Ensemble, Learners, assign_applicant_fold
from riskloom.models.scaling import Scaler
from riskloom.plans.applications import split_features
from riskloom.plans.matrix import MatrixLayout, FeatureMatrix
from riskloom.runtime import checkpoint
from riskloom.tables import Tables

LINEAR = "linear"

# Logistic regression stops when the loss converges. The iteration limit only guards against
# non-convergence, which ``Ensemble.convergence`` reports.
_CONVERGENCE_PARAMS = {"tol": 1e-6, "maxIter": 1_000}

# Builds the layers of learners for a given number of labelled applicants.
EnsembleSpec = Callable[[int], Sequence[Learners]]


def linear_design(n_labelled: int) -> list[Learners]:
    """Build a single layer containing one elastic-net logistic regression.

    Most features are noise, and spurious correlations shrink with the square root of the row count.
    The penalty scales the same way, so it suits anywhere from a thousand to a billion applicants.
    """
    penalty = 1.4 / math.sqrt(n_labelled)
    return [
        {
            LINEAR: LogisticRegression(
                regParam=penalty, elasticNetParam=0.3, **_CONVERGENCE_PARAMS
            )
        }
    ]


@dataclass(frozen=True)
class TreeParams:
    """Tree counts and depths for the tree learners. Larger values help with more training data."""

    forest_trees: int = 24
    forest_depth: int = 5
    boosted_trees: int = 12
    boosted_depth: int = 2


def stacked_design(n_labelled: int, sizes: TreeParams = TreeParams()) -> list[Learners]:
    """Stack linear, random forest and GBT models with a logistic regression meta-learner."""
    shared_params = {"maxBins": 16, "minInstancesPerNode": 20, "seed": 1}
    # A random forest classifier merges leaves that predict the same class. Defaults are so rare
    # that nearly all leaves would be merged, so use a regressor on the 0/1 label instead.
    forest = RandomForestRegressor(
        numTrees=sizes.forest_trees,
        maxDepth=sizes.forest_depth,
        subsamplingRate=0.5,
        featureSubsetStrategy="0.15",
        **shared_params,
    )
    gbt = GBTClassifier(
        maxIter=sizes.boosted_trees,
        maxDepth=sizes.boosted_depth,
        stepSize=0.3,
        **shared_params,
    )
    base_learners = {**linear_design(n_labelled)[0], "forest": forest, "boosted": gbt}
    return [
        base_learners,
        {"blend": LogisticRegression(regParam=10 / n_labelled, **_CONVERGENCE_PARAMS)},
    ]


@dataclass(frozen=True)
class RiskModel:
    """A fitted pipeline that predicts the probability of default from the input tables."""

    layout: MatrixLayout
    scaler: Scaler
    ensemble: Ensemble

    def score(self, applications: DataFrame, histories: Tables) -> DataFrame:
        """Predict ``p_default`` for applications that were not used in training."""
        scaled_df = self.scaler.scale(
            self.layout.apply(applications, histories).dense()
        )
        return self.ensemble.score(
            scaled_df.withColumn(FOLD, lit(None).cast("int"))
        ).drop(FOLD)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its scaled ``inputs``, and its ``scores`` (out-of-fold for training rows)."""

    model: RiskModel
    inputs: DataFrame
    scores: DataFrame


def train_model(
    matrix: FeatureMatrix, spec: EnsembleSpec = linear_design
) -> TrainingResult:
    """Fit an ensemble on the train split, then score both the train and test splits."""
    table = matrix.table.dense()
    table_with_folds = table.with_frame(
        table.frame.withColumn(FOLD, assign_applicant_fold())
    )
    train = split_features(table_with_folds)["train"]
    fold_sizes = dict(train.frame.groupBy(FOLD).count().collect())
    if len(fold_sizes) < 2:
        raise InputError(
            "Cross-validation needs labelled applicants in at least two folds."
        )
    scaler = Scaler.fit(train)
    scaled_df = checkpoint(scaler.scale(table_with_folds))
    ensemble, scored_df = Ensemble.fit(scaled_df, spec(sum(fold_sizes.values())))
    return TrainingResult(
        RiskModel(matrix.layout, scaler, ensemble), scaled_df, scored_df
    )
