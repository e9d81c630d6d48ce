"""Queries for raw text file ingestion, schema inference and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer

from riskloom.jobs.deliveries import ingest_delivery
from riskloom.jobs.handover import import_sparse_text
from riskloom.operators.combine import union_with_tag
from riskloom.operators.ordering import ROW_POSITION_COL
from riskloom.operators.profiling import profile_cardinality
from riskloom.runtime import scratch_folder, create_small_dataframe
from riskloom.sources.dataset import (
    load_table,
    load_tables,
    resolve_table_paths,
    write_csv_tables,
)
from riskloom.sources.predictions import (
    P_DEFAULT_COL,
    P_REPAY_COL,
    is_probability_pair,
    parse_predictions,
)
from riskloom.sources.records import REJECT_REASON_COL, infer_table
from riskloom.tables import (
    BUREAU_CSV,
    FILE_POSITION_COL,
    PREDICTION_LINES,
    LIBSVM_TABLES,
    SPLIT_COL,
)


def dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight tables as CSV, reload them by name and profile each column's counts."""
    csv_dir = scratch_folder(spark, "csv-tables")
    write_csv_tables(spark, load_tables(spark, data_dir), csv_dir)
    profiles = {
        name: profile_cardinality(df)
        for name, df in load_tables(spark, csv_dir).items()
    }
    return union_with_tag(profiles, "table_name")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the bureau CSV from all of its records."""
    inferred = infer_table(load_table(spark, data_dir, BUREAU_CSV))
    schema = "ordinal int, column_name string, n_present long, n_missing long, inferred_type string"
    return create_small_dataframe(spark, inferred.columns, schema)


def csv_validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bureau CSV and return each line's typed values or reject reason."""
    lines = load_table(spark, data_dir, BUREAU_CSV)
    delivery = ingest_delivery(spark, lines, scratch_folder(spark, "delivery"))
    return delivery.records.drop("line", "outcome")


def prediction_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the external model's predictions and flag lines that are valid probability pairs."""
    scores = parse_predictions(load_table(spark, data_dir, PREDICTION_LINES)).frame
    is_valid = is_probability_pair().alias("is_valid")
    return scores.select(
        ROW_POSITION_COL, FILE_POSITION_COL, P_REPAY_COL, P_DEFAULT_COL, is_valid
    )


def sparse_text_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import LIBSVM text as one row per entry; a rejected or empty line yields one row, entry 0."""
    paths = resolve_table_paths(spark, data_dir, LIBSVM_TABLES).values()
    lines = import_sparse_text(spark, *paths, scratch_folder(spark, "imported")).lines
    entry_no = coalesce(col("pos") + 1, lit(0)).alias("entry_no")
    entries = lines.select("*", posexplode_outer("entries"))
    return entries.select(
        SPLIT_COL, ROW_POSITION_COL, entry_no, "label", "col.*", REJECT_REASON_COL
    )
