"""Query lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadbay.queries import (
    analytics,
    drills,
    history,
    ingestion,
    landing,
    learning,
    quality,
    streams,
    tables,
)

QUERY_MODULES = (
    landing,
    ingestion,
    drills,
    quality,
    tables,
    history,
    analytics,
    learning,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
