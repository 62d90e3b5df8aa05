"""Kafka readers that map topics to the raw table schemas. Requires Spark's Kafka connector."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    map_contains_key,
    unix_micros,
    when,
)

from weirgate.functions.clock import from_epoch_micros
from weirgate.functions.text import decode_utf8
from weirgate.operators import envelopes
from weirgate.sources.tables import RULE_IMAGE_SCHEMA

MESSAGES_PER_BATCH = 1_000_000

# Source table, binlog position and timestamp in the JSON envelopes of Debezium's MySQL connector.
_SOURCE_METADATA_SCHEMA = (
    "struct<db:string, `table`:string, file:string, pos:bigint, row:int, ts_ms:bigint>"
)
_EARLIEST_OFFSET = -2
_MAX_PARTITIONS = 1 << 16


def build_topic_options(
    servers: str,
    topic: str,
    group_prefix: str,
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> dict[str, str]:
    """Build options to read a topic in bounded batches, from the earliest offset or the job's checkpoint."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "groupIdPrefix": group_prefix,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(messages_per_batch),
    }


def build_starting_offsets(
    topic: str, start_offsets: Mapping[int, int], num_partitions: int
) -> dict[str, str]:
    """Build the ``startingOffsets`` option. Spark requires every partition, so missing ones default to earliest."""
    offsets = {
        str(partition): start_offsets.get(partition, _EARLIEST_OFFSET)
        for partition in range(num_partitions)
    }
    return {"startingOffsets": json.dumps({topic: offsets})}


def stream_topic(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    return spark.readStream.format("kafka").options(**options).load()


def _get_message_timestamp() -> Column:
    return from_epoch_micros(unix_micros("timestamp"))


def as_person_messages(topic: DataFrame) -> DataFrame:
    """Map Kafka records to the ``person_messages`` schema."""
    return topic.select(
        col("offset").alias("msg_offset"),
        "topic",
        col("partition").alias("partition_no"),
        col("key").alias("msg_key"),
        "value",
        _get_message_timestamp().alias("sent_at"),
    )


def as_record_messages(topic: DataFrame) -> DataFrame:
    """Map Kafka records to the ``record_messages`` schema. ``seq`` is unique and increases within a partition."""
    return topic.select(
        (col("offset") * _MAX_PARTITIONS + col("partition")).alias("seq"),
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        decode_utf8(col("key")).alias("msg_key"),
        decode_utf8(col("value")).alias("value"),
        _get_message_timestamp().alias("sent_at"),
        _get_message_timestamp().alias("arrived_at"),
    )


def as_change_messages(topic: DataFrame) -> DataFrame:
    """Map Kafka records to the ``change_messages`` schema."""
    return as_record_messages(topic).select(
        "msg_offset", "partition_no", "msg_key", "value", "arrived_at"
    )


def as_rule_changes(topic: DataFrame) -> DataFrame:
    """Parse JSON envelopes, wrapped or not, from a single-partition topic into the ``rule_changes`` schema.

    ``seq`` is the offset, so it orders changes relative to each other but not to records. An extra
    ``unreadable`` column holds the parse error, so the job can quarantine the message or fail.
    """
    field_schemas = {
        "before": RULE_IMAGE_SCHEMA,
        "after": RULE_IMAGE_SCHEMA,
        "source": _SOURCE_METADATA_SCHEMA,
    }
    fields = {
        name: from_json(envelopes.body_text(name), schema)
        for name, schema in field_schemas.items()
    }
    messages_df = envelopes.with_body(
        as_change_messages(topic).filter("value IS NOT NULL")
    )
    is_missing_table = map_contains_key("body", "op") & expr(
        "source.db IS NULL OR source.table IS NULL"
    )
    return messages_df.withColumns({"op": envelopes.body_text("op"), **fields}).select(
        col("msg_offset").alias("seq"),
        "op",
        "before",
        "after",
        col("source").dropFields("ts_ms").alias("source"),
        when(col("op") != "r", envelopes.commit_time(col("source.ts_ms"))).alias(
            "committed_at"
        ),
        "arrived_at",
        when(col("body").isNull(), "not_object")
        .when(is_missing_table, "bad_source")
        .alias("unreadable"),
    )


def as_db_changes(topic: DataFrame) -> DataFrame:
    """Extract change events from JSON envelopes into the ``db_changes`` schema, for tables with any key.

    A malformed message fails the job. To quarantine it instead, decode the topic with
    ``streaming.envelopes.start_decoding`` and read its ``changes`` log.
    """
    return envelopes.to_change_log(
        envelopes.decode_messages(as_change_messages(topic), strict=True)
    )
