"""Logical plan inspection to determine how new input rows affect a query's result.

The query is planned against a placeholder input and is never executed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, inline, lit

_PLACEHOLDER_ROW_COUNT = (1 << 40) + 1
_ROW_WISE_NODES = ("Project", "Filter", "Generate")


def make_batch_placeholder(stream_df: DataFrame) -> DataFrame:
    """Create a large placeholder batch DataFrame with the columns of a stream."""
    range_df = stream_df.sparkSession.range(0, _PLACEHOLDER_ROW_COUNT, numPartitions=2)
    return range_df.select(inline(array(from_json(lit("{}"), stream_df.schema))))


def is_row_wise(df: DataFrame) -> bool:
    """Return whether a query only projects, filters and explodes the placeholder, with no subqueries."""
    return _is_row_wise_plan(_optimized_plan(df))


def get_group_key_indices(df: DataFrame) -> list[int] | None:
    """Return the output indices of the grouping keys for a single aggregation over a row-wise query.

    The list is empty if there is no GROUP BY. Returns None for any other query, and for one that omits
    a grouping key from its output or uses a DISTINCT aggregate.
    """
    plan = _optimized_plan(df)
    if (
        plan.nodeName() != "Aggregate"
        or plan.subqueries().nonEmpty()
        or not _is_row_wise_plan(plan.child())
    ):
        return None
    output_exprs = [
        expr.child() if expr.nodeName() == "Alias" else expr
        for expr in _seq_to_list(plan.aggregateExpressions())
    ]
    if any(map(_has_distinct_aggregate, output_exprs)):
        return None
    key_indices = [
        next(
            (
                index
                for index, expr in enumerate(output_exprs)
                if expr.semanticEquals(key)
            ),
            None,
        )
        for key in _seq_to_list(plan.groupingExpressions())
    ]
    return None if None in key_indices else sorted(key_indices)


def get_final_filter_condition(df: DataFrame) -> str | None:
    """If a query ends in a filter, such as HAVING, return its condition as SQL over the output columns."""
    plan = _optimized_plan(df)
    return plan.condition().sql() if plan.nodeName() == "Filter" else None


def same_plan(left: DataFrame, right: DataFrame) -> bool:
    return _optimized_plan(left).sameResult(_optimized_plan(right))


def _optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def _is_row_wise_plan(plan) -> bool:
    while plan.nodeName() in _ROW_WISE_NODES and plan.subqueries().isEmpty():
        plan = plan.child()
    return plan.nodeName() == "Range" and plan.end() == _PLACEHOLDER_ROW_COUNT


def _has_distinct_aggregate(value) -> bool:
    if value.nodeName() == "AggregateExpression":
        return value.isDistinct()
    return any(map(_has_distinct_aggregate, _seq_to_list(value.children())))
