"""Combiners that reduce each key to one row and give the same result when applied incrementally."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct

Combiner = Callable[[DataFrame], DataFrame]


def aggregate_by_key(keys: Sequence[str], **columns: str) -> Combiner:
    """Return a combiner that groups by ``keys`` and applies the SQL aggregate given for each of ``columns``."""
    return lambda df: df.groupBy(*keys).agg(
        *[expr(sql).alias(name) for name, sql in columns.items()]
    )


def latest_by_key(
    keys: Sequence[str], order: Sequence[str], **columns: str
) -> Combiner:
    """Return a combiner that keeps the latest row per key by ``order``, but computes ``columns`` as SQL aggregates."""

    def combine(df: DataFrame) -> DataFrame:
        payload_columns = [
            name for name in df.columns if name not in keys and name not in columns
        ]
        latest = max_by(struct(*payload_columns), struct(*order)).alias("_last")
        aggregates = [expr(sql).alias(name) for name, sql in columns.items()]
        return (
            df.groupBy(*keys)
            .agg(latest, *aggregates)
            .select(*keys, "_last.*", *columns)
            .select(*df.columns)
        )

    return combine
