"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from firmlake.queries import (
    history,
    ingest,
    layers,
    learning,
    network,
    publishing,
    quality,
    reports,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    layers,
    steps,
    publishing,
    quality,
    history,
    reports,
    network,
    learning,
    streams,
)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public ``(spark, data_dir, ...)`` functions defined in ``modules`` (default: all), keyed by name."""
    return {
        name: function
        for module in modules or MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
