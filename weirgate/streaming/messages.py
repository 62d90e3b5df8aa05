"""Exactly-once topic ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from weirgate.operators.offsets import (
    PARTITION_KEY,
    to_starting_offsets,
    committed_offsets,
    filter_from_offsets,
    decode_as_text,
)
from weirgate.plans.combining import aggregate_by_key
from weirgate.sinks.merge_table import MergeTable
from weirgate.sources.tables import SCHEMAS
from weirgate.streaming.deduplication import MessageDeduplicator
from weirgate.streaming.runs import StreamRun


def get_topic_deduplicator(run: StreamRun) -> MessageDeduplicator:
    return MessageDeduplicator(run, "topic string, partition_no int", "msg_offset")


def get_offsets_table(run: StreamRun) -> MergeTable:
    """Return the table of the next offset to read per partition. Version 0 holds the starting offsets."""
    schema = "topic string, partition_no int, next_offset bigint"
    return run.table(
        "offsets",
        schema,
        aggregate_by_key(PARTITION_KEY, next_offset="max(next_offset)"),
    )


def get_or_init_start_offsets(
    run: StreamRun, commits: DataFrame, topic: str, group: str
) -> dict[int, int]:
    """Return the starting offset per partition, initialized from the group's latest commits on first start."""
    offsets_table = get_offsets_table(run)
    run.claim()
    if not offsets_table.log.has(0):
        group_commits_df = commits.filter(
            (col("group_id") == group) & (col("topic") == topic)
        )
        offsets_table.merge(committed_offsets(group_commits_df), 0, combined=True)
    return to_starting_offsets(offsets_table.log.read_batch(0, offsets_table.schema))


def start_topic_reader(
    messages: DataFrame, run: StreamRun, commits: DataFrame, topic: str, group: str
) -> StreamingQuery:
    """Append a topic's messages as text to the ``messages`` log, from the consumer group's committed offsets.

    ``commits`` is read only on first start. Partitions with no committed offset are read from the beginning.
    """
    offsets_table = get_offsets_table(run)
    deduplicator = get_topic_deduplicator(run)
    message_log = run.log("messages")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = message_log.append(
            decode_as_text(deduplicator.unseen(batch_df, batch_id)), batch_id
        )
        offsets_table.merge(
            stored_df.withColumns(
                {"topic": lit(topic), "next_offset": col("msg_offset") + 1}
            ),
            batch_id + 1,
        )

    return run.start(
        filter_from_offsets(
            messages, topic, get_or_init_start_offsets(run, commits, topic, group)
        ),
        process_batch,
    )


def read_text_messages(run: StreamRun) -> DataFrame:
    schema = "partition_no int, msg_offset bigint, key_text string, value_text string, sent_at timestamp_ntz"
    return run.log("messages").read(schema)


def start_record_landing(deliveries: DataFrame, run: StreamRun) -> StreamingQuery:
    """Deduplicate the record topic, appending the first delivery of each message to ``records``."""
    deduplicator = MessageDeduplicator(run, "partition_no int", "msg_offset")
    record_log = run.log("records")
    return run.start(
        deliveries,
        lambda batch_df, batch_id: record_log.append(
            deduplicator.unseen(batch_df, batch_id, first_by="seq"), batch_id
        ),
    )


def read_landed_records(run: StreamRun) -> DataFrame:
    return run.log("records").read(SCHEMAS["record_messages"])
