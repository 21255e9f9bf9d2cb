"""Built-in queries over a directory of exported tables.

A query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. A constant named
after a query, such as ``CANDLE_GAPS_SQL``, holds the equivalent DuckDB SQL; the tests compare
the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def available() -> dict[str, Query]:
    """Discover all built-in queries and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and "data_dir" in inspect.signature(function).parameters
            ):
                queries[name] = function
    return queries
