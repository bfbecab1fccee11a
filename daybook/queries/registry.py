"""Registry for looking up queries by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import audits, landed, orders, reports, runs, sales, warehouse
from daybook.sources.tables import Folder

Query = Callable[[SparkSession, Folder], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (warehouse, orders, landed, reports, audits, sales, runs)
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
