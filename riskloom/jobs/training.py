"""Jobs that train and publish default-risk models and use them to score new applications."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.jobs.export import build_matrix_from_folder
from riskloom.jobs.layouts import read_layout, write_layout
from riskloom.models.ensemble import Ensemble
from riskloom.models.evaluation import compute_holdout_aucs, compute_out_of_fold_aucs
from riskloom.models.risk import (
    EnsembleSpec,
    RiskModel,
    TrainingResult,
    linear_design,
    train_model,
)
from riskloom.models.scaling import Scaler
from riskloom.models.scorecard import fit_scorecard, build_scorecard_inputs
from riskloom.models.stored import StoredModel
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.sources.dataset import load_tables, read_table
from riskloom.sources.files import Folder
from riskloom.sources.predictions import P_DEFAULT_COL, write_predictions
from riskloom.sources.versions import VersionedFolder
from riskloom.tables import APPLICANT_ID_COL, INPUT_TABLES, SPLIT_COL, TEST, TRAIN

log = logging.getLogger(__name__)

PREDICTIONS = "predictions"


def publish_scorecard(
    spark: SparkSession, applications: DataFrame, loans: DataFrame, output_folder: str
) -> DataFrame:
    """Fit and publish the scorecard using the train split, then score all applications.

    ``scorecard.json`` holds the intercept, the weights by name, and whether the fit converged.
    """
    inputs_df = checkpoint(build_scorecard_inputs(applications, loans))
    scorecard = fit_scorecard(inputs_df.filter(col(SPLIT_COL) == "train"))
    with VersionedFolder(spark, output_folder).publish() as folder:
        Folder(spark, folder).write_json("scorecard.json", asdict(scorecard))
    return inputs_df.select(
        SPLIT_COL, APPLICANT_ID_COL, scorecard.probability().alias(P_DEFAULT_COL)
    )


def publish_model(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    spec: EnsembleSpec = linear_design,
) -> TrainingResult:
    """Train a model on the feature matrix built from the input tables and publish it.

    The output contains the model, its feature layout, the test ``predictions`` in the submission
    job's input format, and ``metrics.json``. The metrics cover the convergence of each logistic
    fit and the out-of-fold ROC AUC of the first layer. Stacked ensembles also report each
    learner's AUC on a holdout set that no layer was trained on.
    """
    result = train_model(build_matrix_from_folder(spark, input_folder), spec)
    model = result.model
    test_scores_df = result.scores.filter(col(SPLIT_COL) == "test")
    with VersionedFolder(spark, output_folder).publish() as path:
        folder = Folder(spark, path)
        metrics, *_ = run_concurrently(
            spark,
            [
                lambda: _build_metrics(result, spec),
                lambda: model.ensemble.save(spark, folder.child("ensemble")),
                lambda: write_predictions(test_scores_df, folder.child(PREDICTIONS)),
            ],
        )
        write_layout(spark, model.layout, path)
        folder.write_json("scaler.json", asdict(model.scaler))
        folder.write_json("metrics.json", metrics)
    log.info("Out-of-fold area under the ROC curve: %s", metrics["out_of_fold_auc"])
    return result


def _build_metrics(result: TrainingResult, spec: EnsembleSpec) -> dict:
    ensemble = result.model.ensemble
    metrics = {
        "out_of_fold_auc": compute_out_of_fold_aucs(result),
        "convergence": ensemble.convergence(),
    }
    for name, fits in metrics["convergence"].items():
        if not all(fit["converged"] for fit in fits):
            log.warning("The %s learner did NOT converge: %s", name, fits)
    if len(ensemble.layers) > 1:
        metrics["held_out_auc"] = compute_holdout_aucs(result, spec)
    return metrics


def load_model(spark: SparkSession, model_folder: str) -> RiskModel:
    """Load the model saved by ``publish_model``."""
    folder = Folder(spark, VersionedFolder(spark, model_folder).current())
    return RiskModel(
        read_layout(spark, folder.path),
        Scaler(**folder.read_json("scaler.json")),
        Ensemble.load(spark, folder.child("ensemble")),
    )


def score_applications(
    spark: SparkSession, model_folder: str, input_folder: str, output_folder: str
) -> DataFrame:
    """Score the test applications with a saved model and publish the ``predictions``.

    The input folder does not need to contain a train table.
    """
    return _publish_scores(
        spark, load_model(spark, model_folder), input_folder, output_folder
    )


def score_with_terms(
    spark: SparkSession, terms_path: str, input_folder: str, output_folder: str
) -> DataFrame:
    """Score like ``score_applications``, using the latest model in a model terms table."""
    model = StoredModel.newest(read_table(spark, terms_path))
    return _publish_scores(spark, model, input_folder, output_folder)


def _publish_scores(
    spark: SparkSession,
    model: RiskModel | StoredModel,
    input_folder: str,
    output_folder: str,
) -> DataFrame:
    tables = load_tables(
        spark, input_folder, [name for name in INPUT_TABLES if name != TRAIN]
    )
    scores_df = checkpoint(model.score(tables[TEST], tables))
    with VersionedFolder(spark, output_folder).publish() as folder:
        write_predictions(scores_df, f"{folder}/{PREDICTIONS}")
    return scores_df
