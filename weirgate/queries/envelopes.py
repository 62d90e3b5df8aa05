"""Queries over ``change_messages``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirgate.functions.clock import epoch_micros
from weirgate.operators.changelog import CHANGE_ID, EVENT_COLUMNS
from weirgate.operators.envelopes import MESSAGE_ID
from weirgate.queries.terms import ENVELOPES
from weirgate.sources.tables import read_table
from weirgate.streaming import envelopes
from weirgate.streaming.replay import (
    build_ordered_feed,
    replay_feeds,
    build_unordered_feed,
)


def envelope_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message on the envelope topic and decode change events into typed columns."""
    feed = build_unordered_feed(
        spark, data_dir, "change_messages", split_by=epoch_micros(col("arrived_at"))
    )
    decoded = envelopes.read_decoded_messages(
        replay_feeds(envelopes.start_decoding, feed)
    )
    return decoded.select(
        *MESSAGE_ID, "kind", *EVENT_COLUMNS, *CHANGE_ID, "txn_id", "committed_at"
    )


ENVELOPE_DECODE_JOB_SQL = f"""
WITH {ENVELOPES}
SELECT partition_no, msg_offset, kind, change.* FROM envelopes"""


def transaction_release_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change with the time its complete transaction was released, or null if still buffered."""
    feed = build_ordered_feed(
        read_table(spark, data_dir, "change_messages"), epoch_micros(col("arrived_at"))
    )
    run = replay_feeds(envelopes.start_transaction_release, feed)
    all_changes = envelopes.read_released_changes(run).unionByName(
        envelopes.read_pending_changes(run), allowMissingColumns=True
    )
    return all_changes.drop("arrived_at")


TRANSACTION_RELEASE_STREAM_SQL = f"""
WITH {ENVELOPES},
changes AS (
    SELECT *, change.txn_id AS txn_id FROM envelopes WHERE kind = 'change'
    QUALIFY txn_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY txn_id, change.log_file, change.log_pos, change.log_row
        ORDER BY arrived_at, partition_no, msg_offset)),
markers AS (
    SELECT ended AS txn_id, event_count, arrived_at FROM envelopes WHERE ended IS NOT NULL AND event_count IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY ended ORDER BY arrived_at, partition_no, msg_offset)),
complete AS (
    SELECT txn_id, greatest(m.arrived_at, list(c.arrived_at ORDER BY c.arrived_at)[m.event_count]) AS completed_at
    FROM markers m JOIN changes c USING (txn_id)
    GROUP BY txn_id, m.arrived_at, m.event_count HAVING count(*) >= m.event_count)
SELECT partition_no, msg_offset, txn_id, msg_key, value,
       if(txn_id IS NULL OR completed_at IS NOT NULL, greatest(completed_at, arrived_at), NULL) AS released_at
FROM changes LEFT JOIN complete USING (txn_id)"""
