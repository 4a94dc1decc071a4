"""Discover the `(spark, source_dir)` query functions exposed by each domain package."""

import pkgutil
from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from cupel import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of every `queries` module, keyed by name."""
    submodules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [*(info.name for info in submodules if info.ispkg), "cupel.streaming"]
    modules = [import_module(f"{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
