"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendscape.queries import (
    evaluation,
    features,
    fitting,
    ledger,
    monthly,
    quality,
    scoring,
    segments,
    streams,
)

_MODULES = (
    quality,
    features,
    fitting,
    scoring,
    evaluation,
    segments,
    monthly,
    ledger,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
