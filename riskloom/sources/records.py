"""Parse text fields into typed records, with schema inference or schema validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode_outer,
    size,
    split,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from riskloom.errors import InputError
from riskloom.functions.columns import column, alias_columns
from riskloom.functions.missing import token_to_null
from riskloom.functions.parsing import parse_csv_fields, parse_double, parse_long
from riskloom.operators.features import deduplicate_column_names
from riskloom.tables import FILE_POSITION_COL

FIELDS_COL = "fields"
REJECT_REASON_COL = "reject_reason"

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
_PARSERS = {"long": parse_long, "double": parse_double, "string": column}


class InferredColumn(NamedTuple):
    """The inferred type and the present and missing value counts of one column."""

    ordinal: int
    column_name: str
    n_present: int
    n_missing: int
    inferred_type: str


def infer_columns(records: DataFrame, names: Sequence[str]) -> list[InferredColumn]:
    """Infer the narrowest type for each position in the ``fields`` array, using all records.

    An all-NULL field defaults to ``double`` so that it is not treated as categorical.
    """
    text = col("text")
    is_double = parse_double(text).isNotNull()
    type_rank = (
        when(parse_long(text).isNotNull(), 0)
        .when(is_double, 1)
        .when(text.isNotNull(), 2)
    )
    stats_df = (
        records.select(posexplode_outer(FIELDS_COL).alias("ordinal", "text"))
        .groupBy("ordinal")
        .agg(count(text), count_if(text.isNull()), coalesce(F.max(type_rank), lit(1)))
    )
    stats_by_ordinal = {
        ordinal: (n_present, n_missing, list(_PARSERS)[max_rank])
        for ordinal, n_present, n_missing, max_rank in stats_df.collect()
    }
    return [
        InferredColumn(ordinal, name, *stats_by_ordinal.get(ordinal, (0, 0, "double")))
        for ordinal, name in enumerate(names)
    ]


@dataclass(frozen=True)
class InferredTable:
    """The typed records of a CSV file and the schema inference results for its columns."""

    columns: Sequence[InferredColumn]
    records: DataFrame


def infer_table(lines: DataFrame, *, header: bool = True) -> InferredTable:
    """Parse the non-empty lines of a CSV file with an inferred schema, preserving ``file_pos``.

    With a ``header``, the first line names the columns. Repeated headers and lines with malformed
    quoting or extra fields are skipped. Without one, rows are identified only by position, so all
    lines are kept: the longest determines the columns ``_c0``, ``_c1`` and so on, and malformed
    quotes are treated as literal characters. Lines with too few fields are padded with NULLs.
    """
    non_empty_df, fields = lines.filter(col("line") != ""), parse_csv_fields("line")
    if header:
        header_row = (
            non_empty_df.orderBy(FILE_POSITION_COL)
            .limit(1)
            .select("line", fields)
            .first()
        )
        header_line, names = header_row or ("", [])
        if names is None:
            raise InputError("The first line has broken quoting.")
        non_empty_df = non_empty_df.filter(col("line") != header_line)
    else:
        fields = coalesce(fields, split("line", ","))
        names = [
            f"_c{i}"
            for i in range(non_empty_df.agg(F.max(size(fields))).first()[0] or 0)
        ]
    # Use a generator instead of a filter: Catalyst would duplicate the parsing in the predicate.
    valid_fields = F.filter(array(fields), lambda f: array_size(f) <= len(names))
    padded_fields = zip_with(
        FIELDS_COL, array_repeat(lit(0), len(names)), lambda f, _: token_to_null(f)
    )
    records = non_empty_df.withColumn(FIELDS_COL, explode(valid_fields)).withColumn(
        FIELDS_COL, padded_fields
    )
    columns = infer_columns(records, names)
    unique_names = deduplicate_column_names(
        (name or "_unnamed" for name in names), taken=[FILE_POSITION_COL]
    )
    typed_cols = (
        _parse_field(c.ordinal, c.inferred_type).alias(name)
        for c, name in zip(columns, unique_names)
    )
    return InferredTable(columns, records.select(FILE_POSITION_COL, *typed_cols))


def validate_records(
    lines: DataFrame, schema: str, id_cols: Sequence[str]
) -> DataFrame:
    """Return each line with its typed fields and a ``reject_reason`` (NULL for valid records).

    The first matching reason is reported: ``malformed`` for invalid quoting or a wrong field count,
    ``bad_number`` for a numeric field that cannot be parsed, ``missing_id`` if any of ``id_cols``
    is missing. All fields of a rejected line are NULL.
    """
    dtypes = {
        field.name: field.dataType.typeName() for field in StructType.fromDDL(schema)
    }
    parsed_cols = {
        name: _parse_field(i, dtype) for i, (name, dtype) in enumerate(dtypes.items())
    }
    parse_failures = (
        get(FIELDS_COL, i).isNotNull() & column(name).isNull()
        for i, name in enumerate(dtypes)
    )
    reject_reason = (
        when(~array_size(FIELDS_COL).eqNullSafe(len(dtypes)), "malformed")
        .when(reduce(or_, parse_failures), "bad_number")
        .when(
            reduce(or_, (column(name).isNull() for name in id_cols), lit(False)),
            "missing_id",
        )
    )
    validated_cols = {
        name: when(col(REJECT_REASON_COL).isNull(), column(name)) for name in dtypes
    }
    return (
        lines.withColumn(
            FIELDS_COL, transform(parse_csv_fields("line"), lambda f: token_to_null(f))
        )
        .withColumns(parsed_cols)
        .withColumn(REJECT_REASON_COL, reject_reason)
        .select(*lines.columns, *alias_columns(validated_cols), REJECT_REASON_COL)
    )


def _parse_field(ordinal: int, dtype: str) -> Column:
    return _PARSERS[dtype](get(FIELDS_COL, ordinal))
