"""Streaming jobs that decode a topic of raw CDC envelopes and emit complete transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, struct
from pyspark.sql.streaming import StreamingQuery

from weirgate.operators.changelog import CHANGE_ID, TableName, filter_tables
from weirgate.operators.envelopes import MESSAGE_ID, decode_messages
from weirgate.operators.errors import filter_valid, filter_rejected
from weirgate.plans.combining import aggregate_by_key
from weirgate.plans.joins import lookup_join
from weirgate.plans.ordered import row_number, with_window_measures
from weirgate.plans.workspace import materialize
from weirgate.sinks.batch_log import append_to_logs
from weirgate.sources.tables import SCHEMAS, get_column_names
from weirgate.streaming.deduplication import MessageDeduplicator
from weirgate.streaming.runs import StreamRun

_MESSAGE_ID_SCHEMA = "partition_no int, msg_offset bigint"
_MESSAGE_KIND_SCHEMA = f"{_MESSAGE_ID_SCHEMA}, kind string"
_DECODED_SCHEMA = f"{_MESSAGE_KIND_SCHEMA}, {SCHEMAS['db_changes']}"
_RAW_CHANGE_SCHEMA = f"{_MESSAGE_ID_SCHEMA}, txn_id bigint, msg_key string, value string, arrived_at timestamp_ntz"
_ARRIVAL_ORDER = ["arrived_at", *MESSAGE_ID]


def _get_deduplicator(run: StreamRun) -> MessageDeduplicator:
    return MessageDeduplicator(run, "partition_no int", "msg_offset")


def start_decoding(
    messages: DataFrame,
    run: StreamRun,
    tables: Sequence[TableName] = (),
    strict: bool = False,
) -> StreamingQuery:
    """Deduplicate and route messages to ``changes``, ``notices`` (non-change events) or ``quarantine``.

    ``changes`` is a change log that the capture, replica and archive jobs can read directly. ``tables``
    filters only that log; malformed messages are quarantined in raw form regardless of their table.
    """
    deduplicator = _get_deduplicator(run)

    def decode_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = decode_messages(deduplicator.unseen(batch_df, batch_id), strict)
        outputs = {
            "quarantine": filter_rejected(decoded_df).select(*batch_df.columns, "kind"),
            "notices": filter_valid(decoded_df)
            .filter("kind != 'change'")
            .select(*get_column_names(_MESSAGE_KIND_SCHEMA)),
            "changes": filter_tables(
                decoded_df.filter("kind = 'change'"), *tables
            ).select(*get_column_names(_DECODED_SCHEMA)),
        }
        append_to_logs(
            decoded_df,
            batch_id,
            {run.log(name): output_df for name, output_df in outputs.items()},
        )

    return run.start(messages, decode_batch)


def read_decoded_messages(run: StreamRun) -> DataFrame:
    """Read all messages written by :func:`start_decoding`, with their ``kind`` and change event columns."""
    non_changes_df = (
        run.log("notices")
        .read(_MESSAGE_KIND_SCHEMA)
        .union(run.log("quarantine").read(_MESSAGE_KIND_SCHEMA))
    )
    return (
        run.log("changes")
        .read(_DECODED_SCHEMA)
        .unionByName(non_changes_df, allowMissingColumns=True)
    )


class _TransactionBuffer:
    """State tables for :func:`start_transaction_release`.

    Each batch looks up only its own changes and one row per affected transaction. Buffered
    changes are read back once, when their transaction completes.
    """

    def __init__(self, run: StreamRun):
        key_schema = "txn_id bigint, log_file string, log_pos bigint, log_row int"
        self.seen = run.table(
            "seen", key_schema, lambda df: df, index=get_column_names(key_schema)
        )
        self.held = run.table(
            "held", _RAW_CHANGE_SCHEMA, lambda df: df, index=["txn_id"]
        )
        self.progress = run.table(
            "transactions",
            f"""txn_id bigint, changes bigint, completed_at timestamp_ntz,
            marker struct<arrived_at timestamp_ntz, {_MESSAGE_ID_SCHEMA}, event_count bigint>""",
            aggregate_by_key(
                ["txn_id"],
                changes="max(changes)",
                completed_at="min(completed_at)",
                marker="min(marker)",
            ),
            index=["txn_id"],
        )

    def new_changes(self, decoded_df: DataFrame, batch_id: int) -> DataFrame:
        """Mark transactional changes as seen, and return the first message for each one not in an earlier batch."""
        key_cols = ["txn_id", *CHANGE_ID]
        changes_df = decoded_df.filter("txn_id IS NOT NULL")
        batch_keys_df = self.seen.merge(
            changes_df.select(*key_cols).distinct(), batch_id
        )
        deduped_df = changes_df.groupBy(*key_cols).agg(
            F.min(struct(*_ARRIVAL_ORDER, "msg_key", "value")).alias("first")
        )
        new_changes_df = deduped_df.join(
            self.seen.rows_for(batch_keys_df, before=batch_id), key_cols, "anti"
        )
        return materialize(new_changes_df.select("txn_id", "first.*"))

    def advance(
        self, new_changes_df: DataFrame, decoded_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Update transaction progress and return the batch's complete transactions with ``completed_at``.

        ``is_news`` is true for transactions that completed in this batch.
        """
        markers_df = decoded_df.filter("end_marker IS NOT NULL").select(
            "end_marker.txn_id",
            struct(*_ARRIVAL_ORDER, "end_marker.event_count").alias("marker"),
        )
        updates_df = new_changes_df.selectExpr("txn_id", "1L AS added").unionByName(
            markers_df, allowMissingColumns=True
        )
        previous_df = self.progress.mentions(
            updates_df.select("txn_id").distinct(), before=batch_id
        )
        progress_df = materialize(
            aggregate_by_key(
                ["txn_id"],
                earlier="coalesce(max(changes), 0)",
                changes="coalesce(max(changes), 0) + count(added)",
                marker="min(marker)",
                completed_before="min(completed_at)",
            )(updates_df.unionByName(previous_df, allowMissingColumns=True))
        )
        ranked_df = with_window_measures(
            new_changes_df.select("txn_id", *_ARRIVAL_ORDER),
            ["txn_id"],
            _ARRIVAL_ORDER,
            place=row_number(),
        )
        completion_rank_df = progress_df.withColumn(
            "place", expr("marker.event_count - earlier")
        )
        completed_at_expr = "if(changes >= marker.event_count, greatest(marker.arrived_at, arrived_at), NULL)"
        updated_progress_df = completion_rank_df.join(
            ranked_df, ["txn_id", "place"], "left"
        ).withColumn(
            "completed_at", expr(f"coalesce(completed_before, {completed_at_expr})")
        )
        completed_df = self.progress.merge(
            updated_progress_df, batch_id, combined=True
        ).filter("completed_at IS NOT NULL")
        completion_flags_df = progress_df.selectExpr(
            "txn_id", "completed_before IS NULL AS is_news"
        )
        return materialize(
            completed_df.select("txn_id", "completed_at").join(
                completion_flags_df, "txn_id"
            )
        )


def start_transaction_release(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Buffer each transaction's changes until it is complete, then append them to ``released`` in one batch.

    A transaction is complete once its first end marker and that marker's ``event_count`` distinct changes have
    arrived, in any order. Non-transactional changes are emitted immediately. Batches must preserve arrival order.
    """
    deduplicator = _get_deduplicator(run)
    txn_buffer = _TransactionBuffer(run)
    released_log = run.log("released")
    raw_cols = get_column_names(_RAW_CHANGE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = decode_messages(deduplicator.unseen(batch_df, batch_id)).filter(
            "kind = 'change' OR end_marker IS NOT NULL"
        )
        decoded_df = materialize(decoded_df.select(*raw_cols, *CHANGE_ID, "end_marker"))
        new_changes_df = txn_buffer.new_changes(decoded_df, batch_id)
        completed_df = txn_buffer.advance(new_changes_df, decoded_df, batch_id)
        joined_df = lookup_join(
            new_changes_df, completed_df, ["txn_id"], spread_by=MESSAGE_ID
        )
        txn_buffer.held.merge(joined_df.filter("completed_at IS NULL"), batch_id)

        buffered_df = txn_buffer.held.mentions(
            completed_df.filter("is_news").select("txn_id"), batch_id, MESSAGE_ID
        )
        released_df = lookup_join(
            new_changes_df.unionByName(buffered_df),
            completed_df,
            ["txn_id"],
            spread_by=MESSAGE_ID,
            how="inner",
        )
        non_txn_df = decoded_df.filter(
            "txn_id IS NULL AND end_marker IS NULL"
        ).selectExpr(*raw_cols, "arrived_at AS released_at")
        released_log.append(
            non_txn_df.union(
                released_df.select(*raw_cols, greatest("completed_at", "arrived_at"))
            ),
            batch_id,
        )

    return run.start(messages, process_batch)


def read_released_changes(run: StreamRun) -> DataFrame:
    return run.log("released").read(f"{_RAW_CHANGE_SCHEMA}, released_at timestamp_ntz")


def read_pending_changes(run: StreamRun) -> DataFrame:
    """Read the buffered changes of transactions that are still incomplete."""
    txn_buffer = _TransactionBuffer(run)
    incomplete_df = (
        txn_buffer.progress.read().filter("completed_at IS NULL").select("txn_id")
    )
    return lookup_join(
        txn_buffer.held.read(),
        incomplete_df,
        ["txn_id"],
        spread_by=MESSAGE_ID,
        how="semi",
    )
