"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gatebook.queries import (
    cleaning,
    dashboards,
    fans,
    findings,
    jobs,
    marketing,
    models,
    reports,
    ticketing,
)

_QUERY_MODULES = (
    cleaning,
    fans,
    reports,
    findings,
    dashboards,
    marketing,
    ticketing,
    models,
    jobs,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
