"""Job entry points, each a function of ``(spark, data_dir)`` over a directory of Parquet input tables.

Jobs that write tables, reports or models save them to the store at ``output``, which defaults to a new
scratch directory. Each ``*_sql`` module holds DuckDB reference queries for the corresponding module, and the
tests compare their results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = "cleaning staging warehouse exports audits reports matching estimates streams steps".split()


def get_queries() -> dict[str, Query]:
    """Return all public query functions in this package, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in _MODULES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and name[0] != "_"
        and function.__annotations__["return"] is DataFrame
    }
