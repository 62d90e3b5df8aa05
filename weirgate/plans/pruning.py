"""Pushdown filters that let a Parquet scan skip files, row groups and pages containing none of the given keys."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    isnull,
    left,
    lit,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

MAX_RANGES = 512


def build_range_filter(keys_df: DataFrame) -> Column:
    """Build a filter of at most ``MAX_RANGES`` ranges that matches every row with one of the given keys.

    A small key set gets one range per key. In larger sets, adjacent keys are bucketed in column order,
    at the finest granularity that fits. Only integer and string columns are used.
    """
    fields = [
        field
        for field in keys_df.schema
        if isinstance(field.dataType, (IntegralType, StringType))
    ]
    key_columns, groupings = [field.name for field in fields], []
    for index, field in reversed(list(enumerate(fields))):
        if isinstance(field.dataType, StringType):
            prefixes = [left(field.name, lit(length)) for length in (8, 4, 2)]
        else:
            prefixes = [
                shiftright(col(field.name).cast("bigint"), bits) for bits in (8, 16, 24)
            ]
        groupings += [
            xxhash64(*key_columns[:index], bucket) for bucket in (field.name, *prefixes)
        ]
    if not groupings:
        return lit(True)
    cardinalities = keys_df.select(
        *[approx_count_distinct(grouping, 0.1) for grouping in groupings]
    ).first()
    finest_grouping = next(
        (
            grouping
            for grouping, count in zip(groupings, cardinalities)
            if count <= 0.75 * MAX_RANGES
        ),
        lit(True),
    )
    bounds_exprs = [
        struct(F.min(name), F.max(name), bool_or(isnull(name))).alias(name)
        for name in key_columns
    ]
    ranges = (
        keys_df.groupBy(finest_grouping)
        .agg(*bounds_exprs)
        .select(*key_columns)
        .take(MAX_RANGES + 1)
    )
    return (
        any_of([_within_bounds(bounds) for bounds in ranges])
        if len(ranges) <= MAX_RANGES
        else lit(True)
    )


def _within_bounds(column_bounds: Row) -> Column:
    def in_range(column: Column, low: object, high: object, has_null: bool) -> Column:
        between = column.between(lit(low), lit(high))
        return between | column.isNull() if has_null else between

    return reduce(
        and_,
        [
            in_range(col(name), *bounds)
            for name, bounds in column_bounds.asDict().items()
        ],
    )


def any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, which avoids deep recursion in Spark and Parquet."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])
