"""Mixing sources to target weights by Poisson replication, in built-in functions only."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    lit,
    map_from_arrays,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from weirgate.functions.numbers import deterministic_uniform
from weirgate.llm.arrays import indices
from weirgate.llm.corpus import document_key, pack_columns, unpack_columns
from weirgate.plans.joins import lookup_join_stored
from weirgate.plans.sizing import shuffle_partitions
from weirgate.plans.workspace import materialize

WeightFunction = Callable[[Column, Column], Column]
"""A source's weight from its name and its size. Weights need not add up to one."""

# A larger mean is split evenly over several draws, whose counts add up to a Poisson count again.
_MAX_POISSON_MEAN = 256
_COPIES_PER_DRAW = 512


def explicit_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """Weights by name. The key ``None`` stands for documents without a source."""
    if not all(0 <= weight < float("inf") for weight in [*weights.values(), others]):
        raise ValueError("weights must be finite and not negative")
    names = [name for name in weights if name is not None]

    def weigh(source: Column, _: Column) -> Column:
        values = lit([float(weights[name]) for name in names]).cast("array<double>")
        named = try_element_at(
            map_from_arrays(lit(names).cast("array<string>"), values), source
        )
        return coalesce(
            when(source.isNull(), lit(weights.get(None))).otherwise(named), lit(others)
        )

    return weigh


def temperature_weights(exponent: float) -> WeightFunction:
    """Weights that are a power of the size: 1 keeps the natural mix and 0 makes all sources equal."""
    return lambda _, size: F.pow(size, exponent)


def compute_sampling_rates(
    docs: DataFrame,
    weights: WeightFunction,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Each ``source`` with its ``size``, its ``target_share`` of the mix and the ``rate`` that gets it there.

    ``size`` measures a document, in tokens say; by default each counts as one, and a null as none.
    The mix is ``epochs`` times the size of the corpus. Sources without size or weight are left out,
    and the weights of the others are scaled to add up to one.
    """
    if not 0 <= epochs < float("inf"):
        raise ValueError("epochs must be finite and not negative")
    sizes = (
        docs.groupBy("source")
        .agg(F.sum(lit(1) if size is None else size).alias("size"))
        .filter("size > 0")
    )
    weighed = materialize(
        sizes.withColumn("weight", weights(col("source"), col("size")).cast("double"))
    )
    total_size, total_weight = weighed.select(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return weighed.filter("weight > 0").select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def poisson_quantile(level: Column, mean: Column) -> Column:
    """The least count whose Poisson distribution function reaches ``level``, for a mean of up to 256.

    The search ends 10 standard deviations and 12 above the mean, where the rest of the distribution
    is too small for a double to tell from none.
    """

    def state(count: Column, mass: Column, reached: Column) -> Column:
        return struct(
            count.alias("count"), mass.alias("mass"), reached.alias("reached")
        )

    def step(last: Column, count: Column) -> Column:
        mass = last["mass"] * mean / count
        return when(last["reached"] >= level, last).otherwise(
            state(count, mass, last["reached"] + mass)
        )

    counts = sequence(lit(1), (mean + 10 * sqrt(mean) + 12).cast("int"))
    return aggregate(counts, state(lit(0), exp(-mean), exp(-mean)), step)["count"]


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat or leave out documents so that each source's expected share is its weight, in shuffled order.

    A document appears a Poisson number of times, with its source's :func:`repetition_rates` as the
    mean. Each copy gets ``copy_no``, which tells a document's copies apart, ``shuffle_key``,
    ``target_share`` and ``rate``. Copies are dealt to partitions by that key and sorted by it there,
    so reading the partitions in turn is a random permutation of the whole mix.

    Draws hash the seed, id and text, so retries and reruns agree however the input is split. A null
    source is a source like any other, and null ids and texts pass through. Repeated rows each count,
    and draw the same number.
    """
    rates = compute_sampling_rates(docs, weights, epochs, size)
    by_source = rates.select(struct("source").alias("origin"), "target_share", "rate")
    rows = pack_columns(docs, origin=struct("source"), doc=document_key())
    rated = lookup_join_stored(
        rows, by_source, ["origin"], spread_by=["doc"], how="inner"
    )

    n_draws = ceil(col("rate") / _MAX_POISSON_MEAN).cast("int")
    draws = rated.withColumn("draw", explode(indices(n_draws)))
    if not rates.filter(col("rate") > _MAX_POISSON_MEAN).isEmpty():
        # The copies of a tiny source with a large weight must not all be made by the task that read it.
        draws = draws.repartition(shuffle_partitions(docs.sparkSession), "doc", "draw")

    count = poisson_quantile(
        deterministic_uniform(lit(seed), "doc", "draw"), col("rate") / n_draws
    )
    copies = (
        draws.withColumn("copy_no", explode(indices(count)))
        .withColumn(
            "copy_no", col("draw").cast("bigint") * _COPIES_PER_DRAW + col("copy_no")
        )
        .withColumn("shuffle_key", xxhash64(lit("order"), lit(seed), "doc", "copy_no"))
    )
    mixed = unpack_columns(
        copies,
        **{
            name: col(name)
            for name in ("copy_no", "shuffle_key", "target_share", "rate")
        }
    )
    return mixed.repartition("shuffle_key").sortWithinPartitions("shuffle_key")
