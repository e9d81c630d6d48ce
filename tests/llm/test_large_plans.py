"""Tests for shuffle size and skew handling when broadcast joins are disabled."""

from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.llm.credentials import BASE_KINDS, find_secrets
from riskloom.llm.minhash import MinHashScheme
from riskloom.llm.near_copies import find_near_copies
from riskloom.llm.spans import build_span_report
from riskloom.llm.support.rows import row_key, exclude_keys
from riskloom.llm.support.salting import SaltingPlan
from riskloom.runtime import stage
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import get_physical_plan, rows, measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def test_span_report_does_not_shuffle_text(spark):
    # The tokens are fake test credentials.
    input_rows = [(n, f"{generate_text(n, 5000)} token=made-up-{n}") for n in range(40)]
    df = stage(create_documents_df(spark, input_rows))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows(build_span_report(df, find_secrets(df), BASE_KINDS))
    )
    assert 0 < shuffle_bytes < sum(len(text) for _, text in input_rows) / 20


def test_exclude_keys_hashes_join_key_once(spark):
    df = stage(create_documents_df(spark, [(1, "one"), (1, "two"), (None, None)]))
    excluded_keys_df = df.where("NOT text <=> 'one'").select(row_key("text"))
    filtered_df = exclude_keys(df, row_key("text"), excluded_keys_df)
    sort_nodes = [
        line for line in get_physical_plan(filtered_df).splitlines() if "Sort" in line
    ]
    assert sort_nodes and not any("xxhash64" in line for line in sort_nodes)
    assert rows(filtered_df) == rows(df.where("text = 'one'"))


def test_signature_is_shuffled_once_not_per_band(spark):
    input_rows = [
        *((n, generate_text(n, 30)) for n in range(500)),
        (500, f"{generate_text(0, 30)} more"),
    ]
    # Each scheme uses a single hash batch, so the signatures differ only in length.
    short_shuffle_bytes, long_shuffle_bytes = (
        measure_shuffle_bytes(
            spark,
            partial(find_near_copies, create_documents_df(spark, input_rows), scheme),
        )
        for scheme in (
            MinHashScheme(batch_hashes=256),
            MinHashScheme(batch_hashes=1256),
        )
    )
    assert (long_shuffle_bytes - short_shuffle_bytes) / len(
        input_rows
    ) == pytest.approx(1000, rel=0.2)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id % 500) AS key")
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    joined_df = SaltingPlan.fit(skewed_df, "key", rows_per_salt=50).join(
        skewed_df, lookup_df
    )
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key"))
    partitions_pdf = joined_df.select(
        "key", spark_partition_id().alias("task")
    ).toPandas()
    assert (
        partitions_pdf.task[partitions_pdf.key == 0].value_counts(normalize=True).max()
        < 0.3
    )
