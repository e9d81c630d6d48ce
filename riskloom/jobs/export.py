"""Main export job: build model training files from the eight input tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.layouts import write_layout
from riskloom.operators.combine import union_with_tag
from riskloom.operators.features import FeatureTable
from riskloom.operators.pruning import MISSING_THRESHOLD
from riskloom.operators.screening import find_correlated_pairs
from riskloom.operators.sparse import SparseFormat
from riskloom.plans.applications import split_features
from riskloom.plans.matrix import FeatureMatrix, build_matrix
from riskloom.runtime import run_concurrently
from riskloom.sources.dataset import load_tables
from riskloom.sources.feature_files import read_features, write_features
from riskloom.sources.sparse_text import (
    write_feature_names,
    write_lines,
    write_ordered_lines,
)
from riskloom.sources.versions import VersionedFolder
from riskloom.tables import (
    APPLICANT_ID_COL,
    FILE_POSITION_COL,
    SPLIT_COL,
    SPLITS,
    TARGET_COL,
)

log = logging.getLogger(__name__)

# A feature is redundant when its correlation with an earlier feature reaches this threshold.
REDUNDANCY_THRESHOLD = 0.95


def build_matrix_from_folder(
    spark: SparkSession, input_folder: str, missing_threshold: float = MISSING_THRESHOLD
) -> FeatureMatrix:
    """Load and validate the input tables, then build the feature matrix.

    Fails fast with ``InputError`` if a table or required column is missing, or if an application
    or external loan lacks a unique id.
    """
    matrix = build_matrix(load_tables(spark, input_folder), missing_threshold)
    log.info(
        "Kept %d of %d features.",
        len(matrix.table.names),
        len(matrix.layout.pruner.names),
    )
    return matrix


def export_features(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    missing_threshold: float = MISSING_THRESHOLD,
    sparse_format: SparseFormat = SparseFormat(),
) -> DataFrame:
    """Publish the matrix as labelled train and unlabelled test lines, with its mappings and layout.

    The previous output is replaced atomically. Returns one row per written line, with its counts
    of total, missing and infinite entries.
    """
    matrix = build_matrix_from_folder(spark, input_folder, missing_threshold)
    with VersionedFolder(spark, output_folder).publish() as folder:
        write_layout(spark, matrix.layout, folder)
        return _write_splits(spark, matrix.table, folder, sparse_format)


def export_applications(
    spark: SparkSession,
    table: FeatureTable,
    output_folder: str,
    sparse_format: SparseFormat = SparseFormat(),
) -> DataFrame:
    """Publish any combined train/test application features in the ``export_features`` format."""
    with VersionedFolder(spark, output_folder).publish() as folder:
        return _write_splits(spark, table, folder, sparse_format)


def _write_splits(
    spark: SparkSession, table: FeatureTable, folder: str, sparse_format: SparseFormat
) -> DataFrame:
    def write_split(split: str, split_table: FeatureTable) -> DataFrame:
        label_col = TARGET_COL if split == "train" else None
        return write_ordered_lines(
            split_table,
            f"{folder}/{split}",
            APPLICANT_ID_COL,
            FILE_POSITION_COL,
            label_col,
            sparse_format,
        )

    split_tables = split_features(table)
    write_names = partial(write_feature_names, spark, table.names, folder)
    _, *line_stats = run_concurrently(
        spark,
        [write_names, *(partial(write_split, *item) for item in split_tables.items())],
    )
    return union_with_tag(dict(zip(split_tables, line_stats)), SPLIT_COL)


def export_table(
    spark: SparkSession,
    table: FeatureTable,
    output_folder: str,
    label_col: str | None = None,
    sparse_format: SparseFormat = SparseFormat(),
) -> DataFrame:
    """Publish any feature table as sparse text, with no guaranteed row order."""
    with VersionedFolder(spark, output_folder).publish() as folder:
        write_feature_names(spark, table.names, folder)
        return write_lines(table, f"{folder}/lines", label_col, sparse_format)


def publish_matrix(
    spark: SparkSession, matrix: FeatureMatrix, output_folder: str
) -> None:
    """Publish the matrix as train and test Parquet tables with one column per feature."""
    with VersionedFolder(spark, output_folder).publish() as folder:
        write_layout(spark, matrix.layout, folder)
        _write_tables(spark, matrix.table, folder)


def publish_without_redundancy(
    spark: SparkSession,
    table: FeatureTable,
    output_folder: str,
    threshold: float = REDUNDANCY_THRESHOLD,
) -> DataFrame:
    """Publish both splits, dropping features highly correlated with an earlier one in train.

    Returns the feature pairs whose correlation reaches ``threshold`` and writes them to ``pairs``.
    """
    pairs = find_correlated_pairs(split_features(table)["train"], threshold)
    for side in ("earlier", "later"):
        pairs = table.with_names(pairs, f"{side}_index", f"{side}_feature")
    columns = ("earlier_index", "later_index", "earlier_feature", "later_feature")
    pairs = pairs.selectExpr(*columns, "n_rows AS n_applicants", "correlation")
    with VersionedFolder(spark, output_folder).publish() as folder:
        pairs.write.parquet(f"{folder}/pairs")
        pairs = spark.read.schema(pairs.schema).parquet(f"{folder}/pairs")
        redundant_indices = {
            index for (index,) in pairs.select("later_index").distinct().collect()
        }
        selected_indices = [
            index for index in range(table.width) if index not in redundant_indices
        ]
        _write_tables(spark, table.dense().keep(selected_indices), folder)
    return pairs


def _write_tables(spark: SparkSession, table: FeatureTable, folder: str) -> None:
    split_tables = split_features(table).items()
    run_concurrently(
        spark,
        (
            partial(write_features, split_table, f"{folder}/{split}")
            for split, split_table in split_tables
        ),
    )


def read_matrix(spark: SparkSession, matrix_folder: str) -> FeatureTable:
    """Read and union the train and test tables written by ``publish_matrix``."""
    folder = VersionedFolder(spark, matrix_folder).current()
    split_tables = {
        split: read_features(spark, f"{folder}/{split}") for split in SPLITS
    }
    return split_tables["train"].with_frame(
        union_with_tag(
            {split: table.frame for split, table in split_tables.items()}, SPLIT_COL
        )
    )
