"""Registry of predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentlens.queries import (
    calendars,
    curation,
    downloads,
    features,
    jobs,
    listings,
    markets,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            downloads,
            curation,
            calendars,
            listings,
            markets,
            features,
            models,
            jobs,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
