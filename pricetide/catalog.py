"""Catalog of the named queries in all packages and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "operators", "quality", "analytics", "models", "streaming")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all `queries` modules. Each takes a session and a folder."""
    modules = [import_module(f"pricetide.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Map query names to equivalent DuckDB SQL over the data folder's tables.

    The SQL is written independently of the Spark code, as a specification and a cross-check.
    """
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in PACKAGES
        for file in (resources.files(f"pricetide.{package}") / "sql").iterdir()
    }
