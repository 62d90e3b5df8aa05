"""Streaming jobs that maintain tables and change feeds from person messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from weirgate.operators.errors import filter_valid, filter_rejected
from weirgate.operators.people import MESSAGE_ID, MESSAGE_ORDER, parse_people
from weirgate.plans.combining import latest_by_key
from weirgate.sinks.merge_table import MergeTable
from weirgate.streaming.counters import RunningCounts
from weirgate.streaming.messages import get_topic_deduplicator
from weirgate.streaming.runs import StreamRun


def get_latest_people_table(run: StreamRun) -> MergeTable:
    """Return the table of each ID's latest message and first send time, unaffected by duplicates or arrival order."""
    schema = """id int, name string, alias string, sent_at timestamp_ntz, topic string, partition_no int,
        msg_offset bigint, first_sent_at timestamp_ntz"""
    return run.table(
        "people",
        schema,
        latest_by_key(["id"], MESSAGE_ORDER, first_sent_at="min(first_sent_at)"),
    )


def get_quarantine_table(run: StreamRun) -> MergeTable:
    schema = "topic string, partition_no int, msg_offset bigint, value binary, sent_at timestamp_ntz, error string"
    return run.table("quarantine", schema, lambda df: df.distinct())


def start_upserts(
    messages: DataFrame, run: StreamRun, strict: bool = False
) -> StreamingQuery:
    """Upsert valid rows into :func:`get_latest_people_table` and rejected rows into :func:`get_quarantine_table`."""
    people_table = get_latest_people_table(run)
    quarantine_table = get_quarantine_table(run)

    def upsert_batch(parsed_df: DataFrame, batch_id: int) -> None:
        quarantine_table.merge(filter_rejected(parsed_df), batch_id)
        people_table.merge(
            filter_valid(parsed_df).withColumn("first_sent_at", col("sent_at")),
            batch_id,
        )

    return run.start(parse_people(messages, strict), upsert_batch, reused=True)


def start_retract_counts(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Count messages by name, appending each new count and a retraction of the previous one to ``changes``."""
    deduplicator = get_topic_deduplicator(run)
    running_counts = RunningCounts(run, "name", "string")
    change_log = run.log("changes")

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = running_counts.count_up(
            deduplicator.unseen(batch_df, batch_id), batch_id
        )
        changes_df = counts_df.selectExpr(
            "stack(2, false, name, cnt - 1, true, name, cnt) AS (is_add, name, cnt)"
        )
        change_log.append(changes_df.filter("cnt > 0"), batch_id)

    return run.start(
        filter_valid(parse_people(messages)).select(*MESSAGE_ID, "name"),
        update_counts,
        reused=True,
    )


def read_count_changes(run: StreamRun) -> DataFrame:
    return run.log("changes").read("is_add boolean, name string, cnt bigint")
