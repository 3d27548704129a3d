"""Registry of the queries that run on a folder of tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.attendance import queries as attendance
from rollbook.plans.audits import queries as audits
from rollbook.plans.matching import queries as matching
from rollbook.plans.merges import queries as merges
from rollbook.plans.users import queries as users


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(attendance, users, merges, audits, matching)
