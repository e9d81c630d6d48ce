"""Sparse feature representations that omit zeros but keep missing values."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    isnan,
    least,
    lit,
    posexplode,
    raise_error,
    sequence,
    struct,
    transform,
    when,
)

from riskloom.functions.columns import column, array_literal
from riskloom.functions.formatting import format_six_decimals
from riskloom.functions.missing import null_to_zero
from riskloom.operators.aggregate import SUM
from riskloom.operators.features import FEATURES_COL, FeatureTable
from riskloom.operators.ordering import ROW_POSITION_COL, with_preceding_aggregates

# Sentinel written in place of missing values, for models that do not support them.
MISSING_VALUE = -1.0


def explode_nonzero_entries(table: FeatureTable) -> DataFrame:
    """Return one row per feature value that is not exactly zero.

    Each has the passthrough columns, its ``entry`` number within the source row, its
    ``feature_index`` and its ``value``.
    """

    def build_entry(index: Column, value: Column) -> Column:
        return struct(index.alias("feature_index"), value.cast("double").alias("value"))

    def from_dense(values: Column, indices: range) -> Column:
        def build_nonzero_entry(value: Column, offset: Column) -> Column:
            return when(
                ~value.eqNullSafe(0.0), build_entry(offset + indices.start, value)
            )

        return array_compact(transform(values, build_nonzero_entry))

    def from_sparse(is_missing: Column, entries: Column, indices: range) -> Column:
        null_entries = transform(
            _build_index_array(indices), lambda index: build_entry(index, lit(None))
        )
        stored_entries = transform(
            entries, lambda e: build_entry(e["place"] + indices.start, e["value"])
        )
        return when(is_missing, null_entries).otherwise(stored_entries)

    exploded = posexplode(concat(*table.piecewise(from_dense, from_sparse))).alias(
        "entry", "_entry"
    )
    return table.frame.select(*table.carried, exploded).select(
        *table.carried, "entry", "_entry.*"
    )


def entry_counts(table: FeatureTable) -> dict[str, Column]:
    """Build expressions that count each row's total, missing and infinite entries."""
    features = col(FEATURES_COL)
    size = F.size(features)
    finite = array_remove(array_remove(features, math.inf), -math.inf)
    n_entries = F.size(array_remove(features, 0.0))
    n_missing = size - F.size(array_compact(features))
    for slot, entries in table.runs.items():
        # A missing sparse run has already been counted once, for its slot.
        extra_missing = when(features[slot].isNull(), table.names[slot].size - 1)
        n_entries += extra_missing.otherwise(F.size(entries))
        n_missing += extra_missing.otherwise(0)
    return {
        "n_entries": n_entries,
        "n_missing": n_missing,
        "n_infinite": size - F.size(finite),
    }


def to_row_major_entries(table: FeatureTable, order_col: str) -> DataFrame:
    """Return the sparse matrix entries, with rows ordered by the unique column ``order_col``.

    ``row_pos`` numbers the rows, including those without entries. ``entry_pos`` numbers the entries
    across all rows: it is their index in the value array of a compressed sparse row (CSR) matrix.
    """
    n_entries = entry_counts(table)["n_entries"]
    offsets_df = with_preceding_aggregates(
        table.frame.withColumn("_matrix", lit(0)),
        "_matrix",
        [order_col],
        {"_rows_before": (SUM, lit(1)), "_entries_before": (SUM, n_entries)},
    )
    return explode_nonzero_entries(table.with_frame(offsets_df)).select(
        (null_to_zero("_entries_before") + col("entry")).alias("entry_pos"),
        null_to_zero("_rows_before").alias(ROW_POSITION_COL),
        *table.carried,
        "feature_index",
        "value",
    )


@dataclass(frozen=True)
class SparseFormat:
    """LIBSVM-style text format, ``<label> <index>:<value> <index>:<value>``, indexed from 0."""

    entry_delimiter: str = " "
    value_delimiter: str = ":"

    def line(self, table: FeatureTable, label_col: str | None = None) -> Column:
        """Format each row as a line. The delimiter follows a label even if there are no entries."""
        segments = table.piecewise(self._listed_entries, self._run_entries)
        entries = array_join(reduce(concat, segments), self.entry_delimiter)
        if label_col is None:
            return entries
        missing_label_error = raise_error(
            lit(f"A row has no value in the label column {label_col}.")
        )
        label_text = coalesce(column(label_col).cast("string"), missing_label_error)
        return concat(label_text, lit(self.entry_delimiter), entries)

    def _listed_entries(self, values: Column, indices: range) -> Column:
        def build_lookup(text: str) -> Column:
            return array_literal(
                (f"{i}{self.value_delimiter}{text}" for i in indices), "string"
            )

        # Most entries are missing values or indicators equal to 1, so preformat those strings.
        missing_entries, one_entries, prefixes = map(
            build_lookup, (f"{MISSING_VALUE:f}", f"{1:f}", "")
        )

        def format_entry(value: Column, offset: Column) -> Column:
            return (
                when(value == 0.0, None)
                .when(value.isNull() | isnan(value), missing_entries[offset])
                .when(value == 1.0, one_entries[offset])
                .otherwise(concat(prefixes[offset], format_six_decimals(value)))
            )

        return transform(values, format_entry)

    def _run_entries(
        self, is_missing: Column, entries: Column, indices: range
    ) -> Column:
        def format_entry(index: Column, text: Column) -> Column:
            return concat(index.cast("string"), lit(self.value_delimiter), text)

        def format_stored_entry(entry: Column) -> Column:
            return format_entry(
                entry["place"] + indices.start, format_six_decimals(entry["value"])
            )

        missing_entries = transform(
            _build_index_array(indices),
            lambda index: format_entry(index, lit(f"{MISSING_VALUE:f}")),
        )
        return when(is_missing, missing_entries).otherwise(
            transform(entries, format_stored_entry)
        )


def _build_index_array(indices: range) -> Column:
    """Build the index array at run time, so Catalyst does not constant-fold it into the plan."""
    return sequence(
        least(F.size(FEATURES_COL), lit(0)) + indices.start, lit(indices[-1])
    )
