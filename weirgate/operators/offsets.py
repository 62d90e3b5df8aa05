"""Topic offset operators: committed offsets, consumer lag, and audits for missing or redelivered messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, expr, max_by, size

from weirgate.functions.bitsets import bit_mask, block_index
from weirgate.functions.text import decode_utf8
from weirgate.plans.joins import lookup_join
from weirgate.plans.ordered import max_before, with_window_measures
from weirgate.plans.pruning import any_of
from weirgate.plans.workspace import materialize_if_needed

PARTITION_KEY = ["topic", "partition_no"]


def decode_as_text(messages: DataFrame) -> DataFrame:
    """Decode message keys and values as UTF-8. Supports batch and streaming input."""
    return messages.select(
        "partition_no",
        "msg_offset",
        decode_utf8(col("msg_key")).alias("key_text"),
        decode_utf8(col("value")).alias("value_text"),
        "sent_at",
    )


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest ``next_offset`` per consumer group and partition, even if it rewinds or has expired."""
    return commits.groupBy("group_id", *PARTITION_KEY).agg(
        max_by("next_offset", "commit_no").alias("next_offset")
    )


def to_starting_offsets(positions: DataFrame) -> dict[int, int]:
    """Collect one topic's non-null ``next_offset`` values into a dict keyed by partition."""
    return dict(
        positions.filter("next_offset IS NOT NULL")
        .select("partition_no", "next_offset")
        .collect()
    )


def filter_from_offsets(
    messages: DataFrame, topic: str, starting_offsets: Mapping[int, int]
) -> DataFrame:
    """Return a topic's messages from each partition's starting offset, with predicate pushdown in batch or streaming."""
    partition = col("partition_no")
    offset = col("msg_offset")
    predicates = [
        (partition == partition_no) & (offset >= start)
        for partition_no, start in starting_offsets.items()
    ]
    return messages.filter(col("topic") == topic).filter(
        any_of([~partition.isin(list(starting_offsets)), *predicates])
    )


def _filter_unread(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return messages at or after their partition's ``next_offset``, or the whole partition if it is null."""
    joined = lookup_join(
        messages, positions, PARTITION_KEY, spread_by=["msg_offset"], how="inner"
    )
    return joined.filter("next_offset IS NULL OR msg_offset >= next_offset")


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the unread messages for each consumer group on each partition of its topics."""
    messages = messages.select(*PARTITION_KEY, "msg_offset", "sent_at")
    last_offsets = messages.groupBy(*PARTITION_KEY).agg(
        F.max("msg_offset").alias("last_offset")
    )
    committed = materialize_if_needed(committed_offsets(commits))
    subscriptions = (
        committed.select("group_id", "topic").distinct().join(last_offsets, "topic")
    )
    consumer_key = ["group_id", *PARTITION_KEY]
    positions = materialize_if_needed(
        subscriptions.join(committed, consumer_key, "left")
    )

    # Aggregating offsets into bitmasks deduplicates them and shrinks the shuffle by up to 64x.
    backlog = (
        _filter_unread(messages, positions)
        .groupBy(*consumer_key, block_index("msg_offset"))
        .agg(
            bit_or(bit_mask("msg_offset")).alias("offsets"),
            F.min("sent_at").alias("sent_at"),
        )
        .groupBy(*consumer_key)
        .agg(
            F.sum(bit_count("offsets")).alias("pending"),
            F.min("sent_at").alias("oldest_pending"),
        )
    )
    return positions.join(backlog, consumer_key, "left").selectExpr(
        *consumer_key,
        "next_offset",
        "last_offset",
        "coalesce(pending, 0) AS pending",
        "oldest_pending"
    )


def audit_offsets(deliveries: DataFrame) -> DataFrame:
    """Report redeliveries, offset gaps and out-of-order deliveries for each partition."""
    deliveries = deliveries.select("partition_no", "seq", "msg_offset")
    delivery_stats = (
        with_window_measures(
            deliveries, ["partition_no"], ["seq"], reached=max_before(col("msg_offset"))
        )
        .groupBy("partition_no")
        .agg(
            count("*").alias("deliveries"),
            expr("count_if(msg_offset <= reached) AS rewinds"),
        )
    )
    return delivery_stats.join(
        _find_offset_gaps(deliveries), "partition_no"
    ).selectExpr(
        "partition_no",
        "deliveries",
        "messages",
        "deliveries - messages AS redeliveries",
        "first_offset",
        "last_offset",
        "gaps",
        "last_offset - first_offset - (messages - 1) AS missing",
        "longest_gap",
        "rewinds",
    )


def _find_offset_gaps(deliveries: DataFrame) -> DataFrame:
    """Summarize offset gaps per partition: runs of zeros in a block's bitmask, or missing offsets between blocks."""
    blocks = deliveries.groupBy(
        "partition_no", block_index("msg_offset").alias("block")
    ).agg(
        bit_or(bit_mask("msg_offset")).alias("offsets"),
        F.min("msg_offset").alias("low"),
        F.max("msg_offset").alias("high"),
    )
    block_gaps = with_window_measures(
        blocks, ["partition_no"], ["block"], reached=max_before(col("high"))
    ).withColumn(
        "holes",
        expr("""array_remove(array_append(
                   transform(split(rtrim('0', bin(offsets)), '1+'), zeros -> bigint(length(zeros))),
                   coalesce(low - reached - 1, 0)), 0)"""),
    )
    return block_gaps.groupBy("partition_no").agg(
        F.sum(bit_count("offsets")).alias("messages"),
        F.min("low").alias("first_offset"),
        F.max("high").alias("last_offset"),
        F.sum(size("holes")).alias("gaps"),
        expr("coalesce(max(array_max(holes)), 0) AS longest_gap"),
    )
