"""Predefined queries over a dataset folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables or files use a new folder under `spark.checkpoint.dir` and return the data read
back from it. Queries that can be expressed in SQL have an equivalent DuckDB statement of the same name
alongside them; see `jobtide.plans.statements`.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover all public query functions and return them keyed by name."""
    subpackages = [
        entry.name for entry in pkgutil.iter_modules(__path__) if entry.ispkg
    ]
    modules = [
        import_module(f"{__name__}.{subpackage}.queries") for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
