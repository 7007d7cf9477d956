"""Catalog of built-in queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardhouse import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all public functions defined in the subpackages of `wardhouse.queries`."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.ispkg:
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            for name, function in functions:
                if function.__module__ == module_info.name and not name.startswith("_"):
                    queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))
