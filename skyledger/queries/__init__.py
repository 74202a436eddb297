"""Predefined queries. Each takes a session and a folder of input tables and returns a DataFrame.

Each ``_SQL`` constant is a DuckDB reference implementation of the adjacent query over the same
tables. It is written for clarity, not speed, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every query function in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "folder"] and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))
