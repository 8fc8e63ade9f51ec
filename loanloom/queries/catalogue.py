"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanloom.queries import (
    dashboard,
    ingest,
    models,
    reports,
    servicing,
    streams,
    underwriting,
    warehouse,
)

QUERY_MODULES = (
    ingest,
    warehouse,
    reports,
    dashboard,
    underwriting,
    servicing,
    streams,
    models,
)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
