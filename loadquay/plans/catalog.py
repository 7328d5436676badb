"""Plan lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadquay.plans import continuous, joining, landing, learned, text, upkeep, values


def get_all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: function
        for module in (continuous, joining, landing, learned, text, upkeep, values)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
