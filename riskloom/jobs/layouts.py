"""Persist fitted encoders and feature layouts so later runs build identical features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from riskloom.functions.columns import array_literal
from riskloom.functions.missing import null_to_zero
from riskloom.operators.aggregate import ROW_COUNT_COL, SUM
from riskloom.operators.combine import union_with_tag
from riskloom.operators.encoding import OneHotEncoder, OrdinalEncoder, count_categories
from riskloom.operators.ordering import with_preceding_aggregates
from riskloom.operators.pruning import MissingRatePruner
from riskloom.operators.schema import category_columns
from riskloom.plans.applications import ApplicationLayout
from riskloom.plans.matrix import Encoders, MatrixLayout
from riskloom.sources.fitted import read_fitted_state, write_fitted_state
from riskloom.sources.versions import VersionedFolder
from riskloom.tables import Tables

_LAYOUT_FILE = "layout.json"


def publish_vocabularies(
    spark: SparkSession, sources: Tables, output_folder: str
) -> DataFrame:
    """Publish the category counts of each source, with ordinals in one-hot column order."""

    def count_source_categories(df: DataFrame) -> DataFrame:
        columns = category_columns(df)
        column_position = array_position(
            array_literal(columns, "string"), col("column_name")
        )
        return count_categories(df, columns).withColumn("place", column_position)

    counts_df = union_with_tag(
        {name: count_source_categories(df) for name, df in sources.items()}, "source"
    )
    numbered_df = with_preceding_aggregates(
        counts_df, "source", ["place", "value"], {"before": (SUM, lit(1))}
    )
    ordinal = null_to_zero("before").cast("int").alias("ordinal")
    vocabularies_df = numbered_df.select(
        "source", "column_name", "value", ordinal, ROW_COUNT_COL
    )
    with VersionedFolder(spark, output_folder).publish() as folder:
        vocabularies_df.write.parquet(folder)
    return spark.read.schema(vocabularies_df.schema).parquet(folder)


def load_encoder(
    spark: SparkSession, vocabulary_folder: str, source: str
) -> OneHotEncoder:
    """Load the one-hot encoder for ``source`` from the output of ``publish_vocabularies``."""
    vocabularies_df = spark.read.parquet(
        VersionedFolder(spark, vocabulary_folder).current()
    )
    source_df = vocabularies_df.filter(col("source") == source)
    min_ordinals = dict(
        source_df.groupBy("column_name").agg(F.min("ordinal")).collect()
    )
    return OneHotEncoder.from_vocabulary(
        source_df, sorted(min_ordinals, key=min_ordinals.get)
    )


def publish_application_layout(
    spark: SparkSession, layout: ApplicationLayout, output_folder: str
) -> None:
    """Publish an application feature layout, replacing any previous version."""
    with VersionedFolder(spark, output_folder).publish() as folder:
        write_fitted_state(spark, folder, _LAYOUT_FILE, layout)


def load_application_layout(
    spark: SparkSession, layout_folder: str
) -> ApplicationLayout:
    """Load the layout saved by ``publish_application_layout``."""
    state = read_fitted_state(
        spark, VersionedFolder(spark, layout_folder).current(), _LAYOUT_FILE
    )
    encoder = OneHotEncoder(**state["encoder"])
    return ApplicationLayout(
        state["types"], encoder, MissingRatePruner(**state["pruner"])
    )


def write_layout(spark: SparkSession, layout: MatrixLayout, path: str) -> None:
    """Write a feature matrix layout alongside the output that was built with it."""
    write_fitted_state(spark, path, _LAYOUT_FILE, layout)


def read_layout(spark: SparkSession, path: str) -> MatrixLayout:
    """Read the feature matrix layout saved by ``write_layout``."""
    state = read_fitted_state(spark, path, _LAYOUT_FILE)
    encoder_states = state["encoders"]
    encoders = Encoders(
        application=OneHotEncoder(**encoder_states["application"]),
        previous=OneHotEncoder(**encoder_states["previous"]),
        bureau=OneHotEncoder(**encoder_states["bureau"]),
        pos=OrdinalEncoder(**encoder_states["pos"]),
        card=OrdinalEncoder(**encoder_states["card"]),
    )
    return MatrixLayout(
        state["application_types"],
        encoders,
        state["blocks"],
        MissingRatePruner(**state["pruner"]),
    )
