"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from civic_metrics import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover the public functions of every `queries` module. Each takes a session and a directory of raw tables."""
    plan_packages = [
        info.name for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    module_names = [
        f"{package}.queries" for package in (*plan_packages, streaming.__name__)
    ]
    modules = [import_module(name) for name in module_names if find_spec(name)]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
