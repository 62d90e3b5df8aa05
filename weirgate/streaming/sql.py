"""SQL over the person stream.

Statements query a ``people`` table with the ``name``, ``alias`` and ``id`` of each valid message, plus
its ``topic``, ``partition_no``, ``msg_offset`` and ``sent_at``.
"""

import re
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from weirgate.functions.text import to_json_line
from weirgate.operators.errors import filter_valid, filter_rejected
from weirgate.operators.people import MESSAGE_ID, MESSAGE_ORDER, parse_people
from weirgate.plans import shapes
from weirgate.plans.combining import latest_by_key
from weirgate.sinks.batch_log import append_to_logs
from weirgate.streaming.messages import get_topic_deduplicator
from weirgate.streaming.runs import StreamRun

PERSON_COLUMNS = ["name", "alias", "id", *MESSAGE_ORDER]
SELECT_PEOPLE = "SELECT name, alias, id, partition_no, msg_offset FROM people"


def select(people_df: DataFrame, statement: str) -> DataFrame:
    """Run a query over a batch or streaming DataFrame of parsed people, without leaving a temp view behind."""
    query = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    query_with_cte = (
        f"WITH people AS (SELECT * FROM {{rows}}) SELECT * FROM (\n{query}\n)"
    )
    return people_df.sparkSession.sql(
        query_with_cte, rows=people_df.select(*PERSON_COLUMNS)
    )


def to_changelog(df: DataFrame, is_add: bool = True) -> DataFrame:
    """Prepend an ``is_add`` column that marks rows as additions or retractions."""
    return df.select(lit(is_add).alias("is_add"), "*")


def to_append_output(df: DataFrame) -> DataFrame:
    """Widen an int ``id`` column to bigint to match the append output schema."""
    return (
        df.withColumn("id", col("id").cast("bigint"))
        if ("id", "int") in df.dtypes
        else df
    )


def start_people_sql(
    messages: DataFrame,
    run: StreamRun,
    topic: str,
    statement: str = SELECT_PEOPLE,
    strict: bool = False,
) -> StreamingQuery:
    """Write ``raw``, ``retract``, ``append`` and ``quarantine`` from a single read of a topic.

    ``raw`` receives the parsed people; ``retract`` and ``append`` receive the statement's result. The
    result is append-only, so the statement must be row-wise. Use :func:`start_adhoc_sql` otherwise.
    """
    if not shapes.is_row_wise(
        select(shapes.make_batch_placeholder(parse_people(messages)), statement)
    ):
        raise ValueError(
            f"the result of this statement can change, so it cannot be appended: {statement}"
        )
    deduplicator = get_topic_deduplicator(run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_people(deduplicator.unseen(batch_df, batch_id), strict)
        result_df = select(filter_valid(parsed_df), statement)
        outputs = {
            "quarantine": filter_rejected(parsed_df).select(
                *MESSAGE_ID, "value", "error"
            ),
            "raw": filter_valid(parsed_df).select(*PERSON_COLUMNS),
            "retract": to_changelog(result_df),
            "append": to_append_output(result_df),
        }
        append_to_logs(
            parsed_df,
            batch_id,
            {run.log(name): output_df for name, output_df in outputs.items()},
        )

    return run.start(messages.filter(col("topic") == topic), process_batch)


def _split_having(people_df: DataFrame, statement: str) -> tuple[str, str]:
    """Split off the last HAVING clause as a filter on the result, if the query plan stays the same."""
    result_df = select(people_df, statement)
    condition = shapes.get_final_filter_condition(result_df)
    having_match = re.match(r"(?is)(.*)\bHAVING\b", statement)
    with suppress(AnalysisException):
        if (
            condition
            and having_match
            and shapes.same_plan(
                select(people_df, having_match[1]).filter(condition), result_df
            )
        ):
            return having_match[1], condition
    return statement, "true"


def start_adhoc_sql(
    messages: DataFrame, run: StreamRun, statement: str, recompute: bool = False
) -> StreamingQuery:
    """Maintain a statement's result as a changelog of additions and retractions in ``changes``.

    Each batch appends its new records to ``people`` and is then processed incrementally:

    - Results of a row-wise statement are appended.
    - Aggregations are kept in Spark's state store, and only updated groups are compared. The statement
      must select its grouping columns, and may have a HAVING clause over the selected columns.

    Anything else, such as window functions, self-joins or distinct counts, needs a full recompute in
    every batch and is rejected unless ``recompute`` is set.
    """
    people_df = filter_valid(parse_people(messages)).select(*PERSON_COLUMNS)
    placeholder_df = shapes.make_batch_placeholder(people_df)
    agg_statement, having = _split_having(placeholder_df, statement)
    is_append_only = shapes.is_row_wise(select(placeholder_df, statement))
    key_indices = shapes.get_group_key_indices(select(placeholder_df, agg_statement))
    if not is_append_only and key_indices is None and not recompute:
        raise ValueError(
            f"every batch would run this statement on all people; allow that with recompute: {statement}"
        )
    deduplicator = get_topic_deduplicator(run)
    people_log = run.log("people")
    changelog = _ChangelogBuilder(run, key_indices, having)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_people_df = people_log.append(
            deduplicator.unseen(batch_df, batch_id), batch_id
        )
        if is_append_only:
            changelog.from_new_rows(select(new_people_df, statement), batch_id)
        elif key_indices is not None:
            aggregates_df = select(people_log.stream(people_df.schema), agg_statement)
            run.side_run("statement").start(
                aggregates_df, changelog.from_touched_groups, "update"
            ).awaitTermination()
        else:
            changelog.from_result(
                select(people_log.read(people_df.schema), statement), batch_id
            )

    return run.start(people_df, process_batch, reused=True)


class _ChangelogBuilder:
    """Converts a statement's per-batch output into additions and retractions."""

    def __init__(self, run: StreamRun, key_indices: Sequence[int] | None, having: str):
        self._run = run
        self._keys = key_indices
        self._having = having
        self._changes = run.log("changes")

    def from_new_rows(self, df: DataFrame, batch_id: int) -> None:
        self._changes.append(to_changelog(df), batch_id)

    def from_touched_groups(self, df: DataFrame, batch_id: int) -> None:
        aliased_df = df.select(
            struct("*").alias("row"),
            *[df[index].alias(f"key_{index}") for index in self._keys],
        )
        group_key = to_json_line(*aliased_df.columns[1:]) if self._keys else lit("")
        keyed_df = aliased_df.select(
            group_key.alias("key"), "row", lit(batch_id).alias("version")
        )
        groups_table = self._run.table(
            "groups",
            keyed_df.schema.toNullable().toDDL(),
            latest_by_key(["key"], ["version"]),
            ["key"],
        )
        new_df = groups_table.merge(keyed_df, batch_id, combined=True)
        old_df = groups_table.rows_for(new_df.select("key"), before=batch_id)
        self._replace(
            *[
                groups_df.select("row.*").filter(self._having)
                for groups_df in (old_df, new_df)
            ],
            batch_id,
        )

    def from_result(self, df: DataFrame, batch_id: int) -> None:
        results_log = self._run.log("results")
        new_df = results_log.append(df, batch_id)
        self._replace(
            results_log.read_batch(batch_id - 1, new_df.schema), new_df, batch_id
        )

    def _replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        retractions_df = to_changelog(old_df.exceptAll(new_df), is_add=False)
        additions_df = to_changelog(new_df.exceptAll(old_df))
        self._changes.append(retractions_df.union(additions_df), batch_id)
