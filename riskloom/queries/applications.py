"""Queries that union, encode and prune the application tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.layouts import (
    load_application_layout,
    publish_application_layout,
    publish_vocabularies,
)
from riskloom.operators.combine import union_with_tag
from riskloom.operators.sparse import explode_nonzero_entries
from riskloom.plans.applications import (
    ApplicationLayout,
    encode_applications,
    prune_applications,
    split_features,
    union_applications,
    union_in_file_order,
)
from riskloom.queries.inputs import load, load_applications
from riskloom.runtime import scratch_folder
from riskloom.tables import (
    APPLICANT_ID_COL,
    BUREAU,
    PREVIOUS,
    SPLIT_COL,
    TARGET_COL,
    TEST,
    TRAIN,
)


def train_test_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's row position in its source file and in the train/test union."""
    output_cols = ("name_income_type", "amt_income_total", "web_score", "branch_score")
    applications = union_in_file_order(*load(spark, data_dir, TRAIN, TEST))
    return applications.select(
        "stack_pos", SPLIT_COL, "row_pos", APPLICANT_ID_COL, TARGET_COL, *output_cols
    )


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric, ratio and jointly encoded categorical application features in long format."""
    splits = split_features(encode_applications(load_applications(spark, data_dir)))
    long_df = union_with_tag(
        {split: table.long("ordinal") for split, table in splits.items()}, SPLIT_COL
    )
    return long_df.select(SPLIT_COL, APPLICANT_ID_COL, "ordinal", "feature", "value")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one-hot vocabularies for applications, previous applications and bureau loans."""
    train, test, previous, loans = load(spark, data_dir, TRAIN, TEST, PREVIOUS, BUREAU)
    applications = union_applications(train, test).drop(SPLIT_COL)
    sources = {"application": applications, PREVIOUS: previous, BUREAU: loans}
    return publish_vocabularies(spark, sources, scratch_folder(spark, "vocabularies"))


def prune_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each application column's missing rate in train and test, and whether it is kept."""
    return prune_applications(*load(spark, data_dir, TRAIN, TEST)).report


def saved_layout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-zero test features using a layout fitted on train, saved and reloaded."""
    train, test = load(spark, data_dir, TRAIN, TEST)
    layout_dir = scratch_folder(spark, "application-layout")
    publish_application_layout(spark, ApplicationLayout.fit(train), layout_dir)
    table = load_application_layout(spark, layout_dir).apply(test)
    entries = table.with_names(explode_nonzero_entries(table), "feature_index")
    return entries.select(APPLICANT_ID_COL, "feature_index", "feature", "value")
