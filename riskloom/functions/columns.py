"""Helpers for referencing and aliasing columns and embedding fitted values as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

_SQL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, allowing for dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Escape ``value`` as a SQL string literal, also preventing Spark's ``${...}`` substitution."""
    return "'" + value.translate(_SQL_ESCAPES) + "'"


def column(name: Column | str) -> Column:
    """Reference a column by its exact name, or return a Column expression unchanged."""
    return col(quoted(name)) if isinstance(name, str) else name


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, passing all values at once to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
