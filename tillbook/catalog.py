"""Catalog of built-in queries: the public ``(spark, data_dir)`` functions in each package's ``queries`` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("ingest", "history", "mart", "quality", "reports", "learning", "streaming")


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in pipeline order."""
    modules = (
        importlib.import_module(f"tillbook.{package}.queries") for package in PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
