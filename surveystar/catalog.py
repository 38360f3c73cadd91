"""Registry of named queries: functions that take a SparkSession and an input directory and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "operators",
    "plans",
    "quality",
    "dashboards",
    "analysis",
    "revisions",
    "streaming",
    "models",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = importlib.import_module(f"{__package__}.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
