"""Running totals, lag/lead and row numbering within groups of any size.

A plain window sends each group to one task. :func:`with_window_measures` instead samples boundaries
that split the rows, sorted by group and order, into evenly sized slices. A group with no boundary is
windowed as a whole. Any other group is windowed slice by slice, and a second window over one summary
row per slice supplies the contribution of earlier or later slices. The rows are shuffled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    hll_union,
    hll_union_agg,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from weirgate.functions.binding import once
from weirgate.functions.numbers import deterministic_uniform
from weirgate.plans.sizing import is_small, shuffle_partitions
from weirgate.plans.workspace import materialize, stored

_SLICES_PER_PARTITION = 4
_MOST_SLICES = 16_384
_SHORTEST_SLICE = 64
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class WindowMeasure:
    """A window function in a form that can be evaluated slice by slice."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the window function over the rows of one slice."""
    summary: Callable[[Column], Column]
    """Aggregates one slice, given each row's sort key."""
    carried: Callable[[Column, WindowSpec], Column]
    """Computes the contribution of the other slices from the group's ordered summaries."""
    combined: Callable[[Column, Column], Column] = coalesce
    """Merges ``within`` and ``carried`` into the result. ``carried`` is null for an unsplit group."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(amount: Column) -> WindowMeasure:
    """Sum of a non-null amount up to and including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(amount).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(amount),
        carried=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        combined=lambda within, carried: within + zeroifnull(carried),
    )


def row_number() -> WindowMeasure:
    """The 1-based row number, as a 64-bit integer."""
    return running_sum(lit(1))


def group_sum(amount: Column) -> WindowMeasure:
    """Sum of a non-null amount over the whole group."""
    return WindowMeasure(
        within=lambda window: F.sum(amount).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(amount),
        carried=lambda sums, window: F.sum(sums).over(_unbounded_frame(window)),
        combined=lambda within, carried: coalesce(carried, within),
    )


def running_union(sketch: Column) -> WindowMeasure:
    """Union of the HyperLogLog sketches up to and including the current row."""
    return WindowMeasure(
        within=lambda window: hll_union_agg(sketch).over(_cumulative_frame(window)),
        summary=lambda _: hll_union_agg(sketch),
        carried=lambda unions, window: when(
            lag(unions).over(window).isNotNull(),
            hll_union_agg(unions).over(_preceding_frame(window)),
        ),
        combined=lambda within, carried: coalesce(hll_union(within, carried), within),
    )


def max_before(value: Column) -> WindowMeasure:
    """Maximum value over the preceding rows, or null for the first row."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda _: F.max(value),
        carried=lambda maxima, window: F.max(maxima).over(_preceding_frame(window)),
        combined=greatest,
    )


def last_non_null(value: Column) -> WindowMeasure:
    """Last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carried=lambda last_values, window: last(last_values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """A struct of the given columns from the previous row, or null for the first row."""
    return WindowMeasure(
        within=lambda window: lag(struct(*columns)).over(window),
        summary=lambda sort_key: max_by(struct(*columns), sort_key),
        carried=lambda last_rows, window: lag(last_rows).over(window),
    )


def next_row(*columns: str) -> WindowMeasure:
    """A struct of the given columns from the next row, or null for the last row."""
    return WindowMeasure(
        within=lambda window: lead(struct(*columns)).over(window),
        summary=lambda sort_key: min_by(struct(*columns), sort_key),
        carried=lambda first_rows, window: lead(first_rows).over(window),
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    basis: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each measure, partitioned by ``keys`` and sorted by ``order`` ascending, nulls first.

    Without keys the whole table is one group. Null is treated like any other key. ``order`` should be
    unique within a group, because ties cannot be split across slices. Boundaries and summaries need
    separate passes, so ``rows`` is materialized first. To avoid that, pass a materialized ``basis``:
    the same rows with only the columns that the keys, order and measures need.
    """
    if keys and is_small(rows):
        return _apply_window(rows, keys, order, measures)
    if basis is None:
        rows = basis = stored(rows)
    if keys:
        return _apply_sliced_window(rows, basis, keys, order, measures)
    single_group_dfs = [df.withColumn("_table", once(lit(0))) for df in (rows, basis)]
    return _apply_sliced_window(*single_group_dfs, ["_table"], order, measures).drop(
        "_table"
    )


def _apply_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _apply_sliced_window(
    rows: DataFrame,
    basis: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    with_slice_id = _build_slicer(basis, keys, order)
    sort_key = struct(*order)

    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    carried_columns = [
        measure.carried(col(name), summary_window).alias(name)
        for name, measure in measures.items()
    ]
    carried_by_slice = (
        with_slice_id(basis)
        .filter("_slice >= 0")
        .groupBy("_slice", *keys)
        .agg(
            *[
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            ]
        )
        .select("_slice", struct(*carried_columns).alias("_carried"))
    )
    result_columns = {
        name: measure.combined(col(name), col("_carried")[name])
        for name, measure in measures.items()
    }
    windowed = _apply_window(
        with_slice_id(rows).repartition("_slice"), ["_slice", *keys], order, measures
    )
    return (
        windowed.join(carried_by_slice, "_slice", "left")
        .withColumns(result_columns)
        .drop("_slice", "_carried")
    )


def _build_slicer(
    basis: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds a ``_slice`` ID to each row.

    A split group's IDs are unique to it and increase in sort order. An unsplit group gets a negative hash of its key.
    """
    row_count = basis.count()
    num_partitions = shuffle_partitions(basis.sparkSession)
    num_slices = min(
        _SLICES_PER_PARTITION * num_partitions,
        _MOST_SLICES,
        row_count // _SHORTEST_SLICE,
    )
    sort_columns = {"_group": struct(*keys), "_place": struct(*order)}
    boundaries = _compute_slice_boundaries(
        basis.withColumns(sort_columns).filter(
            deterministic_uniform("_group", "_place") * row_count
            <= num_slices * _SAMPLES_PER_SLICE
        )
    )

    def with_slice_id(rows: DataFrame) -> DataFrame:
        joined = rows.withColumns(sort_columns).join(
            broadcast(boundaries), "_group", "left"
        )
        # A binary search with one projection per step stays in whole-stage codegen. Written as a
        # higher-order function it would be interpreted, and take longer than the shuffle and sort.
        joined = joined.withColumn("_passed", lit(0))
        for step in (1 << bit for bit in reversed(range(num_slices.bit_length()))):
            offset_sql = (
                f"_passed + if(get(_cuts, _passed + {step - 1}) <= _place, {step}, 0)"
            )
            joined = joined.withColumn("_passed", expr(offset_sql))
        slice_id = expr(
            "coalesce(_first_slice + _passed, ~shiftrightunsigned(xxhash64(_group), 1))"
        )
        return joined.select(*rows.columns, once(slice_id).alias("_slice"))

    return with_slice_id


def _compute_slice_boundaries(sample: DataFrame) -> DataFrame:
    """Select evenly spaced boundaries from a bounded-size sample and collect them per group.

    There is about one boundary per slice, so the result is small enough to broadcast.
    """
    return materialize(
        sample.selectExpr("sort_array(collect_set(struct(_group, _place))) AS sample")
        .selectExpr(
            f"posexplode(filter(sample, (_, i) -> (i + 1) % {_SAMPLES_PER_SLICE} = 0)) AS (number, cut)"
        )
        .groupBy("cut._group")
        .agg(
            expr("2 * min(number) AS _first_slice"),
            expr("sort_array(collect_list(cut._place)) AS _cuts"),
        )
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in ``place``.

    For limits up to 1000 Spark applies the limit on the map side, so hot groups are not shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(col("place") <= limit)
