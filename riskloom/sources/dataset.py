"""Read and write the lender's dataset: a folder of named tables in Parquet or CSV with headers.

File and column names are case-insensitive. Column names are lower-cased on read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import InputError
from riskloom.operators.schema import require_columns
from riskloom.runtime import run_concurrently
from riskloom.sources.csv_files import (
    read_csv,
    read_csv_with_schema,
    write_described_csv,
)
from riskloom.sources.files import Folder, is_parquet
from riskloom.sources.lines import with_file_position
from riskloom.tables import (
    FILE_POSITION_COL,
    FIXED_TYPES,
    INPUT_TABLES,
    REQUIRED_COLUMNS,
    TEST,
    TRAIN,
    Tables,
)

_EXTENSIONS = (".parquet", ".csv", ".csv.gz", ".csv.bz2", "")

# Sidecar file written with exported CSV tables so that readers can skip schema inference.
CSV_METADATA_FILE = "_tables.json"


def resolve_table_paths(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, str]:
    """Return the path of each named table in a folder. Raises ``InputError`` if any is missing."""
    source = Folder(spark, folder)
    entries = {entry.lower(): source.child(entry) for entry in source.names()}
    paths = {
        name: next(
            (entries[name + ext] for ext in _EXTENSIONS if name + ext in entries), ""
        )
        for name in names
    }
    if missing_tables := [name for name, path in paths.items() if not path]:
        raise InputError(
            f"{folder} has no Parquet or CSV table named: {', '.join(missing_tables)}."
        )
    return paths


def load_tables(
    spark: SparkSession, folder: str, names: Sequence[str] = INPUT_TABLES
) -> dict[str, DataFrame]:
    """Load the named tables. Raises ``InputError`` if a table or required column is missing."""
    source = Folder(spark, folder)
    csv_metadata = (
        source.read_json(CSV_METADATA_FILE) if source.has(CSV_METADATA_FILE) else {}
    )

    def read(name: str, path: str) -> DataFrame:
        if name in csv_metadata:
            return read_csv_with_schema(spark, path, **csv_metadata[name])
        return read_table(spark, path, ordered=name in (TRAIN, TEST))

    readers = [
        partial(read, *entry)
        for entry in resolve_table_paths(spark, folder, names).items()
    ]
    tables = dict(zip(names, run_concurrently(spark, readers)))
    for name, df in tables.items():
        require_columns(df, REQUIRED_COLUMNS.get(name, ()), name)
    return tables


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a single table from a folder."""
    return load_tables(spark, folder, [name])[name]


def read_table(
    spark: SparkSession,
    path: str,
    *,
    ordered: bool = False,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet or CSV table. If ``ordered``, add ``file_pos`` from file order when absent."""
    if is_parquet(spark, path):
        df = spark.read.parquet(path)
        if ordered and FILE_POSITION_COL not in map(str.lower, df.columns):
            df = with_file_position(df)
    else:
        types = {**FIXED_TYPES, **(types or {})}
        df = read_csv(spark, path, types, positions=ordered)
    lowercase_cols = [name.lower() for name in df.columns]
    return df if lowercase_cols == df.columns else df.toDF(*lowercase_cols)


def write_csv_tables(spark: SparkSession, tables: Tables, folder: str) -> None:
    """Export tables as CSV, with metadata that lets ``load_tables`` restore their types."""
    target = Folder(spark, folder)
    writers = (
        partial(write_described_csv, df, target.child(f"{name}.csv"))
        for name, df in tables.items()
    )
    target.write_json(
        CSV_METADATA_FILE, dict(zip(tables, run_concurrently(spark, writers)))
    )
