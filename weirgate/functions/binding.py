"""Helpers to evaluate an expensive expression once and reuse the result."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, explode


def once(expr: Column) -> Column:
    """Wrap an expression for ``withColumn`` so downstream filters and join keys do not recompute it.

    Predicate pushdown through a projection inlines the projected expression into the filter. A
    generator acts as a barrier: Spark does not push a filter below a generator whose output it references.
    """
    return explode(array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)`` as a single expression that evaluates ``expr`` only once."""
    return aggregate(array(), expr, lambda acc, _: acc, body)
