"""Sparse ``index:value`` text output for a model that runs outside Spark.

The lines contain neither IDs nor feature names, so two mapping tables are written alongside them::

    <folder>/<part>/            text lines; sorting the part files by name gives the row order
    <folder>/<part>_rows/       Parquet: row_pos to ID
    <folder>/features/          Parquet: feature_index to feature name
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import alias_columns
from riskloom.operators.features import FeatureTable, Slots, build_feature_name_table
from riskloom.operators.ordering import ROW_POSITION_COL, sort_and_number_rows
from riskloom.operators.sparse import SparseFormat, entry_counts
from riskloom.runtime import run_concurrently


def write_lines(
    table: FeatureTable,
    path: str,
    label: str | None = None,
    sparse_format: SparseFormat = SparseFormat(),
) -> DataFrame:
    """Write one line per row without a shuffle. Row order is not guaranteed.

    Returns the passthrough columns and each row's ``line``.
    """
    lines_df = table.frame.select(
        *table.carried, sparse_format.line(table, label).alias("line")
    )
    lines_df.select("line").write.text(path)
    return lines_df


def write_ordered_lines(
    table: FeatureTable,
    path: str,
    key: str,
    order: str,
    label: str | None = None,
    sparse_format: SparseFormat = SparseFormat(),
) -> DataFrame:
    """Write one line per row sorted by ``order``, plus a mapping from line number to ``key``.

    Returns the passthrough columns and each row's ``line``, ``entry_counts`` and ``row_pos``.
    """
    output_cols = alias_columns(
        {"line": sparse_format.line(table, label), **entry_counts(table)}
    )
    numbered_df = sort_and_number_rows(table.frame, list(dict.fromkeys([order, key])))
    lines_df = numbered_df.select(*table.carried, *output_cols, ROW_POSITION_COL)
    # Lines are formatted as they are written, and the row mapping reads no feature columns.
    run_concurrently(
        lines_df.sparkSession,
        [
            lambda: lines_df.select("line").write.text(path),
            lambda: lines_df.select(ROW_POSITION_COL, key).write.parquet(
                f"{path}_rows"
            ),
        ],
    )
    return lines_df


def write_feature_names(spark: SparkSession, names: Slots, folder: str) -> None:
    """Write the mapping from feature index to feature name."""
    build_feature_name_table(spark, names).select(
        "feature_index", "feature"
    ).write.parquet(f"{folder}/features")
