"""Lookup of built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from signalcast.queries import (
    evaluation,
    features,
    interest,
    loading,
    models,
    news,
    orders,
    prices,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    prices,
    orders,
    interest,
    news,
    features,
    evaluation,
    loading,
    updates,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
