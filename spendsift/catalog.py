"""Registry of built-in queries."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "reports",
    "quality",
    "tuning",
    "insights",
    "merchants",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"spendsift.{name}.queries") for name in QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
