"""Persist fitted state as JSON, with any DataFrames stored alongside it as Parquet."""

from __future__ import annotations

import itertools
import json
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.encoding import LevelTable
from riskloom.operators.features import SparseFeatureGroup
from riskloom.sources.files import Folder

_TYPES_BY_TAG = {"$run": SparseFeatureGroup, "$levels": LevelTable}


def write_fitted_state(spark: SparkSession, path: str, name: str, content: Any) -> None:
    """Serialise plain values, sparse feature groups, level tables and DataFrames.

    Other dataclasses are written as plain mappings.
    """
    folder = Folder(spark, path)
    table_ids = itertools.count()

    def encode(value: Any) -> dict:
        if isinstance(value, DataFrame):
            table_path = f"_tables/{next(table_ids)}"
            value.write.parquet(folder.child(table_path))
            return {"$table": table_path}
        state = {field.name: getattr(value, field.name) for field in fields(value)}
        return {
            tag: state for tag, cls in _TYPES_BY_TAG.items() if isinstance(value, cls)
        } or state

    folder.write_json(name, json.loads(json.dumps(content, default=encode)))


def read_fitted_state(spark: SparkSession, path: str, name: str) -> Any:
    """Read fitted state written by ``write_fitted_state``."""
    folder = Folder(spark, path)

    def decode(entry: dict) -> Any:
        if "$table" in entry:
            return spark.read.parquet(folder.child(entry["$table"]))
        return next(
            (cls(**entry[tag]) for tag, cls in _TYPES_BY_TAG.items() if tag in entry),
            entry,
        )

    return json.loads(json.dumps(folder.read_json(name)), object_hook=decode)
