"""Discovery of built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weirgate.queries import (
    changelog,
    envelopes,
    people,
    records,
    rules,
    sensors,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions in the query modules that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (rules, records, changelog, envelopes, people, sensors, words)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
