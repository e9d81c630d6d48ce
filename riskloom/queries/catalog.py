"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.queries import (
    applications,
    audits,
    bureau,
    files,
    histories,
    matrix,
    models,
    steps,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    matrix,
    applications,
    bureau,
    histories,
    files,
    upkeep,
    streams,
    audits,
    models,
    steps,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
