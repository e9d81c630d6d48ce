"""Table loading helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.applications import union_applications
from riskloom.sources.dataset import load_tables
from riskloom.tables import TEST, TRAIN


def load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named tables and return them in the given order."""
    return list(load_tables(spark, data_dir, names).values())


def load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union the train and test applications."""
    return union_applications(*load(spark, data_dir, TRAIN, TEST))
