"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# The packages that have a ``queries`` module.
PACKAGES = (
    "sources",
    "warehouse",
    "events",
    "quality",
    "analytics",
    "learning",
    "streaming",
    "plans",
)


def discover_queries() -> dict[str, Query]:
    """Return the ``queries`` modules' public functions by name. Each takes a SparkSession and the raw data directory."""
    modules = [import_module(f"shoptally.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
