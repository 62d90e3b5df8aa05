"""Skew-resistant many-to-one joins between fact and dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, expr, pmod, xxhash64

from weirgate.functions.numbers import deterministic_uniform
from weirgate.plans.sizing import (
    fits_broadcast,
    input_bytes,
    is_small,
    shuffle_partitions,
    compute_sum,
)
from weirgate.plans.workspace import materialize, stored

_SAMPLE_BYTES_PER_SHARE = 100_000
_MIN_SAMPLE_RATE = 1e-4


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Run a left, inner or semi join, broadcasting the dimension if its measured size allows and shuffling otherwise.

    If a join key can be hot, ``spread_by`` must name fact columns that vary within that key; they are
    used to salt the shuffle. The dimension is computed only once.
    """
    if is_small(facts):
        return facts.join(dimension, list(on), how)
    return lookup_join_stored(facts, stored(dimension), on, spread_by, how)


def lookup_join_stored(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Like :func:`lookup_join`, for a dimension that is read directly from storage and so is cheap to measure."""
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(on), how)
    if spread_by:
        return salted_join(facts, dimension, on, spread_by, how)
    return facts.join(dimension, list(on), how)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its share of the fact rows.

    Only the dimension rows of hot keys are replicated. Salts are hashes rather than random numbers, so
    a retried task sends each row to the same partition. Join key types must match on both sides.
    """
    hot_keys = broadcast(_find_hot_keys(facts, on, spread_by))

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.withColumn("_key", xxhash64(*on)).join(hot_keys, "_key", "left")
        return joined.withColumn("_salts", expr("coalesce(_salts, 1)")).drop("_key")

    salted_facts = with_salt_count(facts).withColumn(
        "_salt", pmod(xxhash64(*spread_by), col("_salts"))
    )
    replicated_dimension = with_salt_count(dimension).withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    return (
        salted_facts.drop("_salts")
        .join(replicated_dimension.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(
    facts: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Return the hash and salt count of each key estimated from a sample to fill over half a partition.

    There are at most two such keys per partition, so the result is safe to broadcast.
    """
    num_buckets = 2 * shuffle_partitions(facts.sparkSession)
    sample_rate = max(
        num_buckets * _SAMPLE_BYTES_PER_SHARE / max(input_bytes(facts), 1),
        _MIN_SAMPLE_RATE,
    )
    key_counts = materialize(
        facts.filter(deterministic_uniform(*spread_by) <= sample_rate)
        .groupBy(xxhash64(*on).alias("_key"))
        .count()
    )
    salt_count = ceil(
        col("count") * num_buckets / max(compute_sum(key_counts, "count"), 1)
    )
    return key_counts.select("_key", salt_count.alias("_salts")).filter("_salts > 1")
