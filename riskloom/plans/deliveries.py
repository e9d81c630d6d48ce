"""Incremental CSV deliveries from the credit bureau, which insert new loans and update existing ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from riskloom.functions.columns import column
from riskloom.operators.aggregate import roll_up
from riskloom.operators.combine import prefilter_by_keys
from riskloom.operators.schema import replace_nan_with_null
from riskloom.sources.records import validate_records
from riskloom.tables import (
    APPLICANT_ID_COL,
    BUREAU_CSV,
    RAW_FILE_SCHEMAS,
    FILE_POSITION_COL,
    LOAN_ID_COL,
)

MERGE_ACTION_COL = "merge_action"


def validate_delivery(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed record or a rejection reason, skipping empty lines and headers."""
    line = col("line")
    records = lines.filter((line != "") & ~line.startswith(LOAN_ID_COL.upper()))
    return validate_records(
        records, RAW_FILE_SCHEMAS[BUREAU_CSV], [LOAN_ID_COL, APPLICANT_ID_COL]
    )


def deduplicate_loans(valid_records: DataFrame) -> DataFrame:
    """Deduplicate a delivery by loan id, keeping the last record in file order."""
    fields = [
        name
        for name in valid_records.columns
        if name not in (LOAN_ID_COL, FILE_POSITION_COL)
    ]
    last_record = max_by(struct(*fields), FILE_POSITION_COL)
    return roll_up(valid_records, LOAN_ID_COL, {"record": last_record}).select(
        LOAN_ID_COL, "record.*"
    )


def upsert_loans(loans: DataFrame, valid_records: DataFrame) -> DataFrame:
    """Upsert a delivery into the loans, marking each row ``inserted``, ``updated`` or ``kept``.

    An incoming record overwrites every column common to both tables, even with NULL. Other columns
    keep their values, and loans are never deleted.
    """
    update_cols = [
        name
        for name in loans.columns
        if name in valid_records.columns and name != LOAN_ID_COL
    ]
    updates = deduplicate_loans(
        valid_records.select(FILE_POSITION_COL, LOAN_ID_COL, *update_cols)
    )
    incoming = col("_record")

    def merge_column(name: str) -> Column:
        if name not in update_cols:
            return column(name)
        return (
            when(incoming.isNull(), column(name)).otherwise(incoming[name]).alias(name)
        )

    action = (
        when(incoming.isNull(), "kept")
        .when(col("_known"), "updated")
        .otherwise("inserted")
    )
    return (
        replace_nan_with_null(loans)
        .withColumn("_known", lit(True))
        .join(
            updates.select(LOAN_ID_COL, struct(*update_cols).alias("_record")),
            LOAN_ID_COL,
            "full",
        )
        .select(
            *map(merge_column, loans.drop(MERGE_ACTION_COL).columns),
            action.alias(MERGE_ACTION_COL),
        )
    )


def find_affected_applicants(loans: DataFrame, valid_records: DataFrame) -> DataFrame:
    """Return the ids of applicants who own a delivered loan either before or after the upsert."""
    new_owners = deduplicate_loans(
        valid_records.select(FILE_POSITION_COL, LOAN_ID_COL, APPLICANT_ID_COL)
    )
    (candidates,) = prefilter_by_keys([loans], valid_records.select(LOAN_ID_COL))
    previous_owners = candidates.join(new_owners, LOAN_ID_COL, "left_semi")
    return (
        new_owners.select(APPLICANT_ID_COL)
        .union(previous_owners.select(APPLICANT_ID_COL))
        .distinct()
    )
