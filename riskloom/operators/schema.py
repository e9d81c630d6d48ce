"""Select columns by type, so that new source columns become features without a code change."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from riskloom.errors import InputError
from riskloom.functions.columns import quoted, sql_text


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return _get_columns_of_type(df, NumericType, exclude)


def category_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string column names in schema order. All are treated as categorical."""
    return _get_columns_of_type(df, StringType, exclude)


def _get_columns_of_type(
    df: DataFrame, data_type: type, exclude: Collection[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in every floating-point column."""

    def build_column_expr(field: StructField) -> str:
        name = quoted(field.name)
        is_float = isinstance(field.dataType, DoubleType | FloatType)
        return f"nanvl({name}, NULL) AS {name}" if is_float else name

    return df.selectExpr(*map(build_column_expr, df.schema))


def conform_to_schema(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in ``target_types``, in order, filling missing ones with NULL.

    A column is cast only if exactly one of its source and target types is string, as happens when
    the schema is inferred from an empty column. Numeric columns keep their type to avoid truncation.
    """
    source_types = dict(df.dtypes)

    def build_column_expr(name: str, dtype: str) -> str:
        quoted_name = quoted(name)
        if name not in source_types:
            return f"CAST(NULL AS {dtype}) AS {quoted_name}"
        if (source_types[name] == "string") == (dtype == "string"):
            return quoted_name
        return f"TRY_CAST({quoted_name} AS {'double' if dtype.endswith('int') else dtype}) AS {quoted_name}"

    return df.selectExpr(
        *(build_column_expr(name, dtype) for name, dtype in target_types.items())
    )


def unpivot_typed_values(df: DataFrame, key: str) -> DataFrame:
    """Unpivot the non-key columns to show how each field of a file was parsed.

    Returns ``key``, column_name, is_numeric, and the value as either number_value or text_value.
    """
    numeric_cols = numeric_columns(df)

    def build_cell_struct(name: str) -> str:
        number_sql, text_sql = (
            (quoted(name), "NULL") if name in numeric_cols else ("NULL", quoted(name))
        )
        return (
            f"struct({sql_text(name)} AS column_name, {name in numeric_cols} AS is_numeric, "
            f"double({number_sql}) AS number_value, string({text_sql}) AS text_value)"
        )

    cells = ", ".join(build_cell_struct(name) for name in df.columns if name != key)
    return df.selectExpr(quoted(key), f"inline(array({cells}))")


def require_columns(
    df: DataFrame, required_cols: Collection[str], table_name: str
) -> None:
    """Raise ``InputError`` listing any required columns that are missing from ``df``."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise InputError(
            f"Table {table_name} lacks required columns: {', '.join(missing_cols)}."
        )
