"""Registry of single-call football queries by name, built from each package's `queries` module."""

import inspect
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "analytics",
    "discussions",
    "leagues",
    "linking",
    "matches",
    "models",
    "plans",
    "quality",
    "raw",
    "serving",
    "standings",
    "streaming",
    "summaries",
    "weather",
)


def _discover_queries() -> Iterator[tuple[str, Query]]:
    for package in _PACKAGES:
        module = import_module(f"touchline.{package}.queries")
        for name, member in inspect.getmembers(module, inspect.isfunction):
            if member.__module__ == module.__name__ and not name.startswith("_"):
                yield name, member


QUERIES: dict[str, Query] = dict(_discover_queries())
