"""Named queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries run the operators and jobs on the tables with default settings. Any output is written to a new
directory under ``spark.checkpoint.dir``; the input tables are never modified. Each module has a companion
``*_sql`` module with equivalent DuckDB queries where SQL can express them, and the tests compare the results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "ingest",
    "features",
    "training",
    "models",
    "serving",
    "evaluation",
    "analytics",
)


def catalog() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in _MODULES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
