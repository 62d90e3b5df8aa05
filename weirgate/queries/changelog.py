"""Queries over ``db_snapshot`` and ``db_changes``."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from weirgate.functions.clock import epoch_micros
from weirgate.jobs import changelog as jobs
from weirgate.jobs.snapshot import take_snapshot
from weirgate.operators import change_audit, changelog, replica
from weirgate.operators.changelog import TableName, filter_tables
from weirgate.plans.workspace import scratch_path
from weirgate.queries.terms import (
    CHANGE_CTES,
    CURRENT_FIELD_CTES,
    TIMELINE_CTES,
    field_text_sql,
    fleet_rows_sql,
    json_ctes,
)
from weirgate.sinks.files import write_table
from weirgate.sources.tables import read_table
from weirgate.streaming import capture, tagged, views
from weirgate.streaming.replay import (
    ReplayFeed,
    build_ordered_feed,
    replay_feeds,
    build_unordered_feed,
)
from weirgate.streaming.runs import StreamRun

SITES = TableName("fleet", "sites")
DEVICES = TableName("fleet", "devices")
WORK_ORDERS = TableName("fleet", "work_orders")
WORK_ORDER_SCHEMA = (
    "device string, status string, cost decimal(14,2), priority int, note string"
)

SHOP_TABLES = [
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
]
SHOP_KEYS = {
    "nation": ["n_name"],
    "lineitem": ["l_orderkey", "l_linenumber"],
    "events": [],
}

_ROW = "db_name, table_name, row_key"
_COST = (
    r"if(regexp_full_match(cost, '-?\d{1,12}(\.\d{1,2})?'), cost, NULL)::DECIMAL(14,2)"
)


def _read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_snapshot")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_changes")


def _change_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return build_unordered_feed(
        spark, data_dir, "db_changes", split_by=epoch_micros(col("captured_at"))
    )


def _run_change_stream(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    **tables: TableName,
) -> StreamRun:
    return replay_feeds(
        start,
        _change_feed(spark, data_dir),
        snapshot=_read_snapshot(spark, data_dir),
        **tables,
    )


def load_timeline(spark: SparkSession, data_dir: str, *tables: TableName) -> DataFrame:
    """Load the timeline for the given captured tables, or for all tables if none are given."""
    snapshot = _read_snapshot(spark, data_dir)
    changes = _changes(spark, data_dir)
    return replica.build_timeline(
        filter_tables(snapshot, *tables), filter_tables(changes, *tables)
    )


def cdc_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine snapshot rows and subsequent changes into one table of CDC events.

    This is the batch equivalent of :func:`database_capture_job`, for a log that is already stored.
    """
    return replica.captured_events(
        _read_snapshot(spark, data_dir), _changes(spark, data_dir)
    )


CDC_SNAPSHOT_CHANGES_SQL = f"""WITH {TIMELINE_CTES}
SELECT {_ROW}, 'r' AS op, NULL AS before, image AS after, log_file, log_pos, -1 AS log_row FROM snapshot
UNION ALL
SELECT {_ROW}, op, before, after, log_file, log_pos, log_row
FROM changes LEFT JOIN cuts USING (db_name, table_name) WHERE cut IS NULL OR [file_no, log_pos] > cut"""


def database_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the whole server as one tagged feed: the initial snapshot, then incremental changes.

    A consumer can build a replica from this feed alone. Snapshot rows have op ``r`` and ``log_row`` -1.
    Changes up to their table's snapshot position are skipped because the snapshot already includes them.
    """
    return capture.read_captured_feed(
        _run_change_stream(spark, data_dir, capture.start_capture)
    )


DATABASE_CAPTURE_JOB_SQL = f"""
SELECT *, to_json(event)::VARCHAR AS line FROM (SELECT 'mysql' AS tag, * FROM ({CDC_SNAPSHOT_CHANGES_SQL})) AS event"""


def render_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the raw change stream as tagged text lines, one per delivery.

    Nothing is filtered or merged, which makes the output useful for debugging a CDC connector.
    """
    output_columns = [*changelog.CHANGE_ID, *changelog.EVENT_COLUMNS]
    return tagged.read_printed_lines(
        replay_feeds(
            tagged.start_printing,
            _change_feed(spark, data_dir),
            tag="mysql",
            columns=output_columns,
        )
    )


RENDER_CHANGES_SQL = f"""
SELECT 'mysql> ' || to_json(event) AS line
FROM (SELECT log_file, log_pos, log_row, {_ROW}, op, before, after FROM db_changes) AS event"""


def changelog_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events from position 120 of log file 999999 onward, numbered in log order.

    Use this to investigate an incident or to resend events to a consumer from a known position. Events
    are written as JSON Lines.
    """
    return jobs.replay_log(
        _changes(spark, data_dir),
        "changelog.999999",
        120,
        scratch_path(spark, "replay"),
    )


CHANGELOG_REPLAY_JOB_SQL = f"""WITH {CHANGE_CTES}
SELECT row_number() OVER (ORDER BY place) AS replay_no, file_no, log_pos, log_row, {_ROW}, op, before, after
FROM changes WHERE [file_no, log_pos] >= [999999, 120]"""


def changelog_follow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the changelog from log file 999938, emitting each event exactly once across restarts."""
    start_file = "changelog.999938"
    changes = changelog.skip_earlier_files(_changes(spark, data_dir), start_file)
    feed = build_ordered_feed(changes, epoch_micros(col("captured_at")))
    return capture.read_log_events(
        replay_feeds(capture.start_log_follower, feed, log_file=start_file)
    )


CHANGELOG_FOLLOW_JOB_SQL = f"""
WITH {CHANGE_CTES}, events AS (
    SELECT file_no, log_pos, log_row, txn_id, {_ROW}, op, before, after FROM changes WHERE file_no >= 999938)
SELECT *, to_json(events)::VARCHAR AS line FROM events"""


def changelog_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the changelog in two batches, rerun the second, and summarize the archived log files."""
    changes = _changes(spark, data_dir)
    archive = jobs.LogArchive(spark, scratch_path(spark, "archive"))
    is_before_cutoff = expr("captured_at < TIMESTAMP_NTZ '2024-03-07 14:30:00'")
    for batch_filter in (is_before_cutoff, ~is_before_cutoff, ~is_before_cutoff):
        archive.add(changes.filter(batch_filter))
    return archive.files()


CHANGELOG_ARCHIVE_JOB_SQL = f"""
WITH {CHANGE_CTES}
SELECT file_no, log_file, count(*) AS changes, min(log_pos) AS first_pos, max(log_pos) AS last_pos,
       min(committed_at) AS first_commit, max(committed_at) AS last_commit
FROM changes GROUP BY ALL"""


def server_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take one snapshot of the eight typed tables in the ``shop`` database, as JSON row images."""
    tables = {
        TableName("shop", name): spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in SHOP_TABLES
    }
    keys = {TableName("shop", name): key for name, key in SHOP_KEYS.items()}
    snapshot = take_snapshot(
        tables, keys, "changelog.999900", 4, scratch_path(spark, "snapshot")
    )
    return snapshot.select(*changelog.ROW_KEY, "image", "log_file", "log_pos")


def table_change_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract work order changes and decode their row images into typed columns.

    Deletes are decoded from the ``before`` image and all other changes from ``after``. Values that are
    invalid for their column become null, and changes without a parseable image are quarantined.
    """
    changes = _changes(spark, data_dir)
    output_path = scratch_path(spark, "work-orders")
    return jobs.extract_table(
        changes,
        WORK_ORDERS,
        WORK_ORDER_SCHEMA,
        output_path,
        spellings={"priority": "[0-9]{1,9}"},
    )


TABLE_CHANGE_EXTRACT_SQL = rf"""WITH {CHANGE_CTES},
images AS (SELECT *, if(op = 'd', before, after) AS image FROM changes
           WHERE db_name = 'fleet' AND table_name = 'work_orders' AND op IN ('c', 'r', 'u', 'd')),
{json_ctes("SELECT image FROM images")},
texts AS (
    SELECT *, {field_text_sql("image", "cost")} AS cost, {field_text_sql("image", "priority")} AS priority
    FROM images WHERE image IN (FROM objects))
SELECT log_file, log_pos, log_row, CASE op WHEN 'u' THEN 1 WHEN 'd' THEN 2 ELSE 0 END AS change_type, row_key,
       {field_text_sql("image", "device")} AS device, {field_text_sql("image", "status")} AS status, {_COST} AS cost,
       if(regexp_full_match(priority, '\d{{1,9}}'), priority, NULL)::INT AS priority,
       {field_text_sql("image", "note")} AS note
FROM texts"""


def replica_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changelog into the snapshot and return the stored replica of every table.

    Each current row has its latest image, that image's log position and the number of changes applied.
    Changes without a key or an image are excluded from the merge.
    """
    replica_store = jobs.Replica(spark, scratch_path(spark, "replica"))
    replica_store.load(_read_snapshot(spark, data_dir))
    replica_store.merge(_changes(spark, data_dir))
    return replica_store.read()


REPLICA_MERGE_SQL = f"WITH {TIMELINE_CTES} SELECT {_ROW}, image, log_file, log_pos, changes_applied FROM current_rows"


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history table with every row version and its validity interval.

    ``valid_from`` is null for snapshot rows and ``valid_to`` is null for current rows. Version numbering
    continues when a deleted key is reinserted.
    """
    return write_table(
        replica.row_history(load_timeline(spark, data_dir)),
        scratch_path(spark, "history"),
    )


ROW_HISTORY_SQL = f"""WITH {TIMELINE_CTES}
SELECT {_ROW}, count(*) FILTER (op <> 'd') OVER own AS version, image, committed_at AS valid_from,
       lead(committed_at) OVER own AS valid_to, lead(op) OVER own AS ended_by
FROM timeline WINDOW own AS (PARTITION BY {_ROW} ORDER BY place) QUALIFY op <> 'd'"""


def point_in_time_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore all tables as of the start of 8 March 2024.

    Each table is written to its own directory. ``since`` indicates whether a row is still the same or was
    later changed or deleted, which identifies the rows a recovery must write.
    """
    snapshot = _read_snapshot(spark, data_dir)
    changes = _changes(spark, data_dir)
    return jobs.restore_tables(
        snapshot, changes, datetime(2024, 3, 8), scratch_path(spark, "restored")
    )


POINT_IN_TIME_RESTORE_SQL = f"""WITH {TIMELINE_CTES},
past AS (SELECT * FROM timeline WHERE coalesce(committed_at <= TIMESTAMP '2024-03-08', true)
         QUALIFY place = max(place) OVER (PARTITION BY {_ROW}))
SELECT {_ROW}, past.image, past.committed_at AS changed_at,
       CASE WHEN present.op = 'd' THEN 'deleted' WHEN present.image = past.image THEN 'same' ELSE 'changed' END AS since
FROM past JOIN last_entries present USING ({_ROW}) WHERE past.op <> 'd'"""


def changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog to one net change per row.

    Applying the compacted log produces the same state as applying the full log, with far less work.
    """
    return write_table(
        changelog.compact(_changes(spark, data_dir)), scratch_path(spark, "compacted")
    )


CHANGELOG_COMPACTION_SQL = f"""WITH {CHANGE_CTES},
ends AS (SELECT min(place) AS first_place, max(place) AS last_place, count(*) AS merged
         FROM row_changes GROUP BY {_ROW})
SELECT a.db_name, a.table_name, a.row_key,
       CASE WHEN z.op = 'd' THEN 'd' WHEN a.op IN ('u', 'd') THEN 'u' ELSE 'c' END AS op,
       if(a.op IN ('u', 'd'), a.before, NULL) AS before, z.state AS after, z.log_file, z.log_pos, z.log_row,
       merged AS changes
FROM ends JOIN row_changes a ON a.place = first_place JOIN row_changes z ON z.place = last_place
WHERE a.op IN ('u', 'd') OR z.op <> 'd'"""


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields changed by each update, with their old and new text values.

    Differences in key order and whitespace are ignored, and a no-op update produces no rows.
    """
    return change_audit.column_changes(_changes(spark, data_dir))


COLUMN_CHANGE_AUDIT_SQL = f"""WITH {CHANGE_CTES}, {json_ctes("SELECT unnest([before, after]) FROM changes")},
updates AS (SELECT * FROM changes
            WHERE op = 'u' AND row_key IS NOT NULL AND before IN (FROM objects) AND after IN (FROM objects)),
differences AS (
    SELECT place, field, a.field_text AS old_text, b.field_text AS new_text,
           CASE WHEN a.doc IS NULL THEN 'added' WHEN b.doc IS NULL THEN 'removed' ELSE 'changed' END AS kind
    FROM (FROM updates JOIN fields ON doc = before) a FULL JOIN (FROM updates JOIN fields ON doc = after) b
    USING (place, field) WHERE kind <> 'changed' OR old_text IS DISTINCT FROM new_text)
SELECT log_file, log_pos, log_row, field, {_ROW}, kind, old_text, new_text, committed_at
FROM differences JOIN updates USING (place)"""


def changelog_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are inconsistent with the previous change to the same row.

    A continuity break means an intermediate change was lost, so the replica may be wrong for that row.
    """
    return change_audit.find_continuity_breaks(_changes(spark, data_dir))


CHANGELOG_CONTINUITY_CHECK_SQL = f"""WITH {CHANGE_CTES}
SELECT log_file, log_pos, log_row, {_ROW}, op,
       CASE WHEN op = 'r' THEN NULL
            WHEN op = 'c' THEN if(lag(op) OVER own <> 'd', 'insert_over_live', NULL)
            WHEN lag(op) OVER own = 'd' THEN 'change_after_delete'
            WHEN before <> lag(after) OVER own THEN 'image_mismatch' END AS problem,
       lag(log_file) OVER own AS prev_log_file, lag(log_pos) OVER own AS prev_log_pos
FROM row_changes WINDOW own AS (PARTITION BY {_ROW} ORDER BY place) QUALIFY problem IS NOT NULL"""


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the snapshot against the changes logged before it.

    ``match`` and ``ahead`` (the snapshot reflects a later change) are harmless. ``missing``,
    ``unexpected`` and ``different`` mean that the snapshot or the log cannot be trusted.
    """
    return replica.reconcile_snapshot(
        _read_snapshot(spark, data_dir), _changes(spark, data_dir)
    )


SNAPSHOT_RECONCILIATION_SQL = f"""WITH {TIMELINE_CTES},
logged AS (
    SELECT {_ROW}, list(state ORDER BY place) FILTER ([file_no, log_pos] <= cut) AS earlier,
           list([state]) FILTER ([file_no, log_pos] > cut) AS later
    FROM row_changes JOIN cuts USING (db_name, table_name) GROUP BY ALL)
SELECT {_ROW}, earlier[-1] AS log_image, image AS snapshot_image,
       CASE WHEN image IS NOT DISTINCT FROM log_image THEN 'match' WHEN list_contains(later, [image]) THEN 'ahead'
            WHEN image IS NULL THEN 'missing' WHEN log_image IS NULL THEN 'unexpected' ELSE 'different' END AS result
FROM logged LEFT JOIN snapshot USING ({_ROW}) WHERE len(earlier) > 0"""


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each transaction's change counts, affected tables and rows, and capture lag.

    ``complete_at`` is when its last change was captured. Until then a replica shows only part of it.
    """
    return change_audit.summarize_transactions(_changes(spark, data_dir))


TRANSACTION_SUMMARY_SQL = f"""WITH {CHANGE_CTES}
SELECT txn_id, count(*) AS changes, count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes, count(DISTINCT [db_name, table_name]) AS tables_touched,
       count(DISTINCT [{_ROW}]) FILTER (row_key IS NOT NULL) AS rows_touched,
       first(log_file ORDER BY place) AS log_file, first(log_pos ORDER BY place) AS log_pos,
       max(committed_at) AS committed_at, max(captured_at) AS complete_at
FROM changes WHERE txn_id IS NOT NULL GROUP BY txn_id"""


def changelog_undo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an undo log that rolls the database back to the start of log file 999990.

    Apply it in ``undo_no`` order after a bad release. An update or delete logged without its
    ``before`` image is not ``restorable``.
    """
    return write_table(
        changelog.invert_changes(_changes(spark, data_dir), "changelog.999990"),
        scratch_path(spark, "undo"),
    )


CHANGELOG_UNDO_SQL = f"""WITH {CHANGE_CTES}
SELECT row_number() OVER (ORDER BY place DESC) AS undo_no, {_ROW}, translate(op, 'crud', 'dduc') AS undo_op,
       if(undo_op = 'd', NULL, before) AS restore_image, undo_op = 'd' OR restore_image IS NOT NULL AS restorable,
       log_file, log_pos, log_row
FROM row_changes WHERE file_no >= 999990"""


def captured_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's observed fields, with their types and when they were first and last seen.

    The log contains no DDL, so added and dropped columns are inferred from row images. ``in_latest``
    indicates whether the table's latest image still has the field.
    """
    return change_audit.schema_history(_changes(spark, data_dir))


CAPTURED_SCHEMA_HISTORY_SQL = f"""WITH {CHANGE_CTES}, {json_ctes("SELECT after FROM changes")},
totals AS (SELECT db_name, table_name, count(*) AS table_images, last(after ORDER BY place) AS latest
           FROM changes JOIN objects ON doc = after GROUP BY ALL),
seen AS (SELECT db_name, table_name, field, json_type, count(*) AS images,
                min(committed_at) AS first_seen, max(committed_at) AS last_seen
         FROM changes JOIN fields ON doc = after GROUP BY ALL)
SELECT db_name, table_name, field, json_type, images, table_images, first_seen, last_seen,
       EXISTS (FROM fields WHERE doc = latest AND fields.field = seen.field) AS in_latest
FROM seen JOIN totals USING (db_name, table_name)"""


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute change volume and typical and maximum capture lag per table and day.

    Lag is measured from commit to capture, in milliseconds, and bounds how fresh any replica can be.
    """
    return change_audit.capture_lag(_changes(spark, data_dir))


def transaction_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transactions so that different groups share no rows and can be replayed in parallel.

    Each group is identified by its lowest transaction ID and must be replayed in ``replay_no`` order.
    """
    return change_audit.find_replay_groups(_changes(spark, data_dir))


TRANSACTION_REPLAY_GROUPS_SQL = f"""WITH RECURSIVE {CHANGE_CTES},
touches AS (SELECT txn_id, place, min(txn_id) OVER (PARTITION BY {_ROW}) AS other
            FROM row_changes WHERE txn_id IS NOT NULL),
links AS (SELECT txn_id, other FROM touches UNION SELECT other, txn_id FROM touches),
labels(txn_id, group_id) USING KEY (txn_id) AS (
    SELECT DISTINCT txn_id, txn_id FROM touches
    UNION ALL
    SELECT links.other, min(labels.group_id)
    FROM labels JOIN links USING (txn_id) JOIN recurring.labels known ON known.txn_id = links.other
    WHERE labels.group_id < known.group_id GROUP BY links.other)
SELECT txn_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY start) AS replay_no
FROM labels JOIN (SELECT txn_id, min(place) AS start FROM touches GROUP BY txn_id) USING (txn_id)"""


def replica_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each site's root and depth, flagging orphans and cycles.

    A site is an ``orphan`` if its ancestor chain ends at a parent missing from the table, and a ``loop``
    if the chain contains a cycle. A hierarchical rollup would omit both.
    """
    sites = replica.resolve_hierarchy(
        replica.current_rows(load_timeline(spark, data_dir, SITES))
    )
    return sites.withColumnsRenamed({"row_key": "site", "top_key": "top_site"})


REPLICA_HIERARCHY_SQL = f"""WITH RECURSIVE {CURRENT_FIELD_CTES},
sites AS MATERIALIZED (SELECT row_key AS site, {field_text_sql("image", "parent")} AS parent FROM {fleet_rows_sql("sites")}),
walks(site, path, above) AS (
    SELECT site, [site], parent FROM sites
    UNION ALL
    SELECT walks.site, list_append(path, up.site), up.parent
    FROM walks JOIN sites up ON up.site = above WHERE NOT list_contains(path, up.site))
SELECT site, parent, CASE WHEN path IS NULL THEN 'loop' WHEN above IS NULL THEN 'rooted' ELSE 'orphan' END AS status,
       path[-1] AS top_site, (len(path) - 1)::INT AS depth
FROM sites LEFT JOIN (FROM walks WHERE above IS NULL OR above NOT IN (SELECT site FROM sites)) USING (site)"""


def replica_dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find work orders whose device, and devices whose site, is missing from the replica.

    ``problem`` distinguishes a deleted target from one that was never captured.
    """
    orders, devices, sites = (
        load_timeline(spark, data_dir, table) for table in (WORK_ORDERS, DEVICES, SITES)
    )
    dangling_device_refs = replica.find_dangling_references(orders, "device", devices)
    return dangling_device_refs.unionByName(
        replica.find_dangling_references(devices, "site", sites)
    )


REPLICA_DANGLING_REFERENCES_SQL = f"""WITH {CURRENT_FIELD_CTES},
links(db_name, table_name, field, target_table) AS (
    VALUES ('fleet', 'work_orders', 'device', 'devices'), ('fleet', 'devices', 'site', 'sites')),
ends AS (SELECT db_name, table_name AS target_table, row_key AS field_text, op AS last_op FROM last_entries)
SELECT {_ROW}, field, field_text AS target, if(last_op IS NULL, 'unknown', 'deleted') AS problem
FROM current_rows JOIN fields ON doc = image JOIN links USING (db_name, table_name, field)
LEFT JOIN ends USING (db_name, target_table, field_text)
WHERE field_text IS NOT NULL AND coalesce(last_op = 'd', true)"""


def replica_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change stream into a replica and return its rows, including tombstones.

    Changes may be late, out of order or duplicated. Conflicts are resolved by log order, so a late change
    never overwrites a newer one or restores a deleted row.
    """
    feed = build_ordered_feed(
        _changes(spark, data_dir), epoch_micros(col("captured_at"))
    )
    return capture.read_replica_rows(
        replay_feeds(
            capture.start_replica, feed, snapshot=_read_snapshot(spark, data_dir)
        )
    )


REPLICA_UPSERT_STREAM_SQL = f"""WITH {TIMELINE_CTES}
SELECT {_ROW}, op = 'd' AS deleted, image, log_file, log_pos FROM last_entries"""


def change_aggregate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the work order count and total cost per device and status from the change stream.

    An update moves an order from its old group to its new one, and empty groups are removed.
    """
    return views.get_cost_totals_table(
        _run_change_stream(spark, data_dir, views.start_cost_totals, orders=WORK_ORDERS)
    ).read()


CHANGE_AGGREGATE_STREAM_SQL = f"""WITH {CURRENT_FIELD_CTES}
SELECT device, status, count(*) AS work_orders, coalesce(sum({_COST}), 0) AS total_cost
FROM (SELECT {field_text_sql("image", "device")} AS device, {field_text_sql("image", "status")} AS status,
             {field_text_sql("image", "cost")} AS cost FROM {fleet_rows_sql("work_orders")})
GROUP BY ALL"""


def change_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a left join of work orders to devices as both tables change.

    A device change propagates to all of its orders. An order with no matching device is kept, with
    ``device_found`` set to false.
    """
    return views.read_enriched_orders(
        _run_change_stream(
            spark,
            data_dir,
            views.start_wide_orders,
            orders=WORK_ORDERS,
            devices=DEVICES,
        )
    )


CHANGE_JOIN_STREAM_SQL = f"""WITH {CURRENT_FIELD_CTES},
work AS (SELECT row_key AS work_order, {field_text_sql("image", "status")} AS status, {field_text_sql("image", "device")} AS device
         FROM {fleet_rows_sql("work_orders")})
SELECT work.*, row_key IS NOT NULL AS device_found, {field_text_sql("image", "site")} AS site,
       {field_text_sql("image", "status")} AS device_status
FROM work LEFT JOIN {fleet_rows_sql("devices")} ON row_key = device"""
