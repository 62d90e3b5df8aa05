"""Array expressions that run in near-linear time in the array length, so they scale to very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    lit,
    reverse,
    sequence,
    size,
    transform,
    when,
)


def indices(length: Column) -> Column:
    """Return 0 to ``length - 1``, or an empty array if ``length`` is below 1, where ``sequence`` would count down."""
    return when(length > 0, sequence(lit(0), length - 1)).otherwise(
        array().cast("array<int>")
    )


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Compute an inclusive Hillis-Steele prefix scan of integers with an associative ``combine``.

    ``values`` is evaluated twice, so it should be a column or a bound variable.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    n_steps = F.length(F.bin(size(values)))
    return aggregate(indices(n_steps), values.cast("array<int>"), scan_step)


def count_below(sorted_values: Column, limit: Column) -> Column:
    """Count the values below ``limit`` in an ascending array by binary search. Both arguments should be cheap to evaluate."""

    def search_step(count: Column, step: Column) -> Column:
        candidate = count + F.pow(lit(2), step).cast("int")
        return when(get(sorted_values, candidate - 1) < limit, candidate).otherwise(
            count
        )

    n_steps = F.length(F.bin(size(sorted_values)))
    return aggregate(reverse(indices(n_steps)), lit(0), search_step)
