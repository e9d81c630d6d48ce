"""Feature tables as Parquet with one column per feature, for notebooks, SQL and downstream jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import array

from riskloom.functions.columns import column, quoted
from riskloom.operators.features import (
    ENTRIES_COL,
    FEATURES_COL,
    FeatureTable,
    SparseFeatureGroup,
    feature_array,
)
from riskloom.sources.fitted import read_fitted_state, write_fitted_state

# Column names are case-insensitive, so the exact feature names are stored in this file.
_METADATA_FILE = "_features.json"


def write_features(table: FeatureTable, path: str) -> None:
    """Write a new table: passthrough columns first, then the features in index order."""
    wide_df = table.wide()
    wide_df.write.parquet(path)
    metadata = {"names": table.names, "schema": wide_df.schema.toDDL()}
    write_fitted_state(wide_df.sparkSession, path, _METADATA_FILE, metadata)


def read_features(spark: SparkSession, path: str) -> FeatureTable:
    """Read a feature table written by ``write_features``."""
    metadata = read_fitted_state(spark, path, _METADATA_FILE)
    wide_df = spark.read.schema(metadata["schema"]).parquet(path)
    names = metadata["names"]
    passthrough_cols = wide_df.columns[: len(wide_df.columns) - len(names)]
    feature_cols = wide_df.columns[len(passthrough_cols) :]
    sparse_cols = [
        name
        for name, slot in zip(feature_cols, names)
        if isinstance(slot, SparseFeatureGroup)
    ]
    feature_exprs = (
        f"nvl2({quoted(name)}, 0, NULL)" if name in sparse_cols else quoted(name)
        for name in feature_cols
    )
    sparse_entries = (
        [array(*map(column, sparse_cols)).alias(ENTRIES_COL)] if sparse_cols else []
    )
    features = feature_array(feature_exprs).alias(FEATURES_COL)
    return FeatureTable(
        wide_df.select(*passthrough_cols, features, *sparse_entries), names
    )
