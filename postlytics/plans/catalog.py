"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postlytics.plans import (
    alerts,
    audits,
    authors,
    core,
    estimates,
    hashtags,
    messages,
    models,
    panels,
    reports,
    sentiment,
    trends,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    core,
    reports,
    panels,
    messages,
    audits,
    upkeep,
    trends,
    sentiment,
    alerts,
    hashtags,
    authors,
    estimates,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of the query ``name``, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
