"""Predefined queries over a recorded dataset. Each is a function of ``(spark, data_dir)``.

Queries that write tables use a new temporary directory and never modify the dataset. Where the result can be
expressed in SQL, the DuckDB reference statement ``<QUERY>_SQL`` follows the query, and the tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        import_module(module.name)
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
