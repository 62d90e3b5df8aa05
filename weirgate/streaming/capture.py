"""CDC jobs: an initial snapshot, then a change stream that may contain duplicate or out-of-order events."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_json, inline, lit
from pyspark.sql.streaming import StreamingQuery

from weirgate.operators import replica
from weirgate.operators.changelog import (
    CHANGE_ID,
    EVENT_COLUMNS,
    LOG_ORDER,
    ROW_KEY,
    TableName,
    filter_from_position,
    filter_tables,
    with_json_line,
)
from weirgate.plans.combining import latest_by_key
from weirgate.sinks.merge_table import MergeTable
from weirgate.streaming.deduplication import MessageDeduplicator
from weirgate.streaming.runs import StreamRun

_CAPTURE_SCHEMA = """tag string, db_name string, table_name string, row_key string, op string, before string,
    after string, log_file string, log_pos bigint, log_row int"""
_LOG_EVENT_SCHEMA = """file_no bigint, log_pos bigint, log_row int, txn_id bigint, db_name string, table_name string,
    row_key string, op string, before string, after string"""


def _get_change_deduplicator(run: StreamRun) -> MessageDeduplicator:
    return MessageDeduplicator(run, "file_no bigint, log_pos bigint", "log_row")


def _append_lines(run: StreamRun, events_df: DataFrame, batch_id: int) -> None:
    run.log("lines", "text").append(
        with_json_line(events_df).select(col("line").alias("value")), batch_id
    )


def _read_lines(run: StreamRun, schema: str) -> DataFrame:
    lines_df = run.log("lines", "text").read("value string")
    return lines_df.select(
        inline(array(from_json("value", schema))), col("value").alias("line")
    )


def _ensure_snapshot_loaded(
    run: StreamRun, snapshot: DataFrame, load_snapshot: Callable[[], object]
) -> DataFrame:
    """Load the snapshot if not already loaded, and return its cutoffs, which also act as the completion marker."""
    run.claim()
    cutoff_log = run.log("cuts")
    if not cutoff_log.has(0):
        load_snapshot()
        cutoff_log.append(replica.get_snapshot_cutoffs(snapshot), 0)
    return cutoff_log.read_batch(0, replica.CUTOFF_SCHEMA)


def start_capture(
    changes: DataFrame,
    run: StreamRun,
    snapshot: DataFrame,
    tables: Sequence[TableName] = (),
    tag: str = "mysql",
) -> StreamingQuery:
    """Write tagged JSON lines to ``lines``: the snapshot as batch 0, then each later change exactly once."""
    deduplicator = _get_change_deduplicator(run)

    def write_events(events_df: DataFrame, batch_id: int) -> None:
        _append_lines(
            run,
            events_df.select(lit(tag).alias("tag"), *EVENT_COLUMNS, *CHANGE_ID),
            batch_id,
        )

    snapshot = filter_tables(snapshot, *tables)
    cutoffs_df = _ensure_snapshot_loaded(
        run,
        snapshot,
        lambda: write_events(replica.snapshot_events(snapshot).distinct(), 0),
    )
    return run.start(
        filter_tables(changes, *tables).select(*EVENT_COLUMNS, *CHANGE_ID),
        lambda batch_df, batch_id: write_events(
            deduplicator.unseen(
                replica.filter_after_cutoff(batch_df, cutoffs_df), batch_id
            ),
            batch_id + 1,
        ),
        reused=True,
    )


def read_captured_feed(run: StreamRun) -> DataFrame:
    """Read the JSON lines written by :func:`start_capture`, along with their parsed columns."""
    return _read_lines(run, _CAPTURE_SCHEMA)


def start_log_follower(
    changes: DataFrame, run: StreamRun, log_file: str, log_pos: int = 0
) -> StreamingQuery:
    """Write each change at or after a log position to ``lines`` as JSON exactly once, including late arrivals."""
    deduplicator = _get_change_deduplicator(run)
    events_df = filter_from_position(changes, log_file, log_pos).select(
        *LOG_ORDER, "txn_id", *EVENT_COLUMNS
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_lines(run, deduplicator.unseen(batch_df, batch_id), batch_id)

    return run.start(events_df, write_batch, reused=True)


def read_log_events(run: StreamRun) -> DataFrame:
    """Read the JSON lines written by :func:`start_log_follower`, along with their parsed columns."""
    return _read_lines(run, _LOG_EVENT_SCHEMA)


def start_cdc_stream(
    changes: DataFrame,
    run: StreamRun,
    snapshot: DataFrame,
    tables: Sequence[TableName],
    apply_entries: Callable[[DataFrame, int], object],
    reused: bool = False,
) -> StreamingQuery:
    """Apply the tables' snapshot entries as version 0, then each batch of changes as the next version."""
    snapshot = filter_tables(snapshot, *tables)
    cutoffs_df = _ensure_snapshot_loaded(
        run, snapshot, lambda: apply_entries(replica.snapshot_entries(snapshot), 0)
    )
    return run.start(
        filter_tables(changes, *tables).drop("before"),
        lambda batch_df, batch_id: apply_entries(
            replica.change_entries(batch_df, cutoffs_df), batch_id + 1
        ),
        reused=reused,
    )


def _get_replica_table(run: StreamRun) -> MergeTable:
    return run.table("replica", replica.ENTRY_SCHEMA, latest_by_key(ROW_KEY, LOG_ORDER))


def start_replica(
    changes: DataFrame,
    run: StreamRun,
    snapshot: DataFrame,
    tables: Sequence[TableName] = (),
) -> StreamingQuery:
    """Maintain the table for :func:`read_replica_rows`: the latest entry per key in log order, not arrival order."""
    return start_cdc_stream(
        changes, run, snapshot, tables, _get_replica_table(run).merge
    )


def read_replica_rows(run: StreamRun) -> DataFrame:
    return (
        _get_replica_table(run)
        .read()
        .selectExpr(
            *ROW_KEY, "image IS NULL AS deleted", "image", "log_file", "log_pos"
        )
    )
