"""Discovery of predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "plans",
    "rules",
    "warehouse",
    "audits",
    "insights",
    "streaming",
    "networks",
    "estimates",
    "learning",
    "steps",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*areas: str) -> dict[str, Query]:
    """Return the public functions of each area's ``queries`` module by name. Defaults to all areas."""
    modules = [import_module(f"tillwatch.{area}.queries") for area in areas or AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
