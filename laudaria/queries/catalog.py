"""Registry of queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from laudaria.queries import (
    documents,
    extraction,
    inputs,
    jobs,
    learning,
    statistics,
    streams,
    worklists,
)

_QUERY_MODULES = (
    jobs,
    inputs,
    extraction,
    documents,
    statistics,
    worklists,
    streams,
    learning,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
