"""Change log audits: column diffs, continuity checks, transactions, schema history and capture lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    struct,
)

from weirgate.functions import clock
from weirgate.functions.binding import once
from weirgate.functions.json_fields import field_texts, typed_fields
from weirgate.operators.changelog import (
    CHANGE_ID,
    EVENT_COLUMNS,
    LOG_ORDER,
    ROW_KEY,
    TABLE_KEY,
    filter_row_changes,
    with_file_no,
)
from weirgate.plans.graphs import group_by_shared_items
from weirgate.plans.joins import lookup_join
from weirgate.plans.ordered import previous_row, row_number, with_window_measures
from weirgate.plans.sizing import repartition_if_needed
from weirgate.plans.workspace import materialize


def column_changes(changes: DataFrame) -> DataFrame:
    """Return one row for each field that an update added, removed or changed."""
    passthrough_cols = [*CHANGE_ID, *ROW_KEY, "committed_at"]
    updates = changes.filter(
        "op = 'u' AND row_key IS NOT NULL AND before != after"
    ).select(*passthrough_cols, "before", "after")
    return (
        repartition_if_needed(updates)
        .withColumn("old", once(field_texts("before")))
        .withColumn("new", once(field_texts("after")))
        .withColumn("field", expr("explode(array_union(map_keys(old), map_keys(new)))"))
        .selectExpr(
            *CHANGE_ID,
            "field",
            *ROW_KEY,
            """CASE WHEN NOT map_contains_key(old, field) THEN 'added'
                    WHEN NOT map_contains_key(new, field) THEN 'removed'
                    WHEN NOT old[field] <=> new[field] THEN 'changed' END AS kind""",
            "old[field] AS old_text",
            "new[field] AS new_text",
            "committed_at",
        )
        .filter("kind IS NOT NULL")
        .distinct()
    )


def find_continuity_breaks(changes: DataFrame) -> DataFrame:
    """Return row changes that are inconsistent with the state left by the row's previous change."""
    events = (
        filter_row_changes(changes)
        .select(*EVENT_COLUMNS, *CHANGE_ID, "file_no")
        .distinct()
    )
    with_previous = with_window_measures(
        events,
        ROW_KEY,
        LOG_ORDER,
        prior=previous_row("op", "after", "log_file", "log_pos"),
    )
    return with_previous.selectExpr(
        *CHANGE_ID,
        *ROW_KEY,
        "op",
        """CASE WHEN op = 'c' AND prior.op != 'd' THEN 'insert_over_live'
                WHEN op IN ('u', 'd') AND prior.op = 'd' THEN 'change_after_delete'
                WHEN op IN ('u', 'd') AND before != prior.after THEN 'image_mismatch' END AS problem""",
        "prior.log_file AS prev_log_file",
        "prior.log_pos AS prev_log_pos",
    ).filter("problem IS NOT NULL")


def summarize_transactions(changes: DataFrame) -> DataFrame:
    """Return each transaction's change, table and row counts, start position and capture completion time.

    Aggregates by row, then table, then transaction, so even a huge transaction is reduced in parallel.
    """
    count_conditions = {
        "changes": "true",
        "inserts": "op = 'c'",
        "updates": "op = 'u'",
        "deletes": "op = 'd'",
    }
    events = (
        with_file_no(changes.filter("txn_id IS NOT NULL"))
        .select(
            "txn_id",
            *ROW_KEY,
            "op",
            *CHANGE_ID,
            "file_no",
            "committed_at",
            "captured_at",
        )
        .distinct()
        .withColumns(
            {
                name: expr(f"bigint({condition})")
                for name, condition in count_conditions.items()
            }
        )
        .withColumn("start", struct("file_no", "log_pos", "log_file"))
    )
    agg_exprs = [
        *[F.sum(name).alias(name) for name in count_conditions],
        F.min("start").alias("start"),
        F.max("committed_at").alias("committed_at"),
        F.max("captured_at").alias("captured_at"),
    ]
    per_row = events.groupBy("txn_id", *ROW_KEY).agg(*agg_exprs)
    per_table = per_row.groupBy("txn_id", *TABLE_KEY).agg(
        *agg_exprs, count("row_key").alias("keys")
    )
    per_txn = per_table.groupBy("txn_id").agg(
        *agg_exprs,
        count("*").alias("tables_touched"),
        F.sum("keys").alias("rows_touched"),
    )
    return per_txn.selectExpr(
        "txn_id",
        *count_conditions,
        "tables_touched",
        "rows_touched",
        "start.log_file",
        "start.log_pos",
        "committed_at",
        "captured_at AS complete_at",
    )


def find_replay_groups(changes: DataFrame) -> DataFrame:
    """Group transactions so that no two groups share a row, and number them in log order within each group."""
    txn_rows = materialize(
        filter_row_changes(changes)
        .filter("txn_id IS NOT NULL")
        .groupBy("txn_id", *ROW_KEY)
        .agg(F.min(struct(*LOG_ORDER)).alias("start"))
    )
    start_positions = txn_rows.groupBy("txn_id").agg(F.min("start").alias("start"))
    txn_groups = group_by_shared_items(txn_rows, "txn_id", ROW_KEY).join(
        start_positions, "txn_id"
    )
    return with_window_measures(
        txn_groups, ["group_id"], ["start"], replay_no=row_number()
    ).drop("start")


def schema_history(changes: DataFrame) -> DataFrame:
    """Return the fields and types seen in each table's after images, flagging fields in the latest image."""
    images = (
        with_file_no(changes.filter("after IS NOT NULL"))
        .select(*TABLE_KEY, *LOG_ORDER, "after", "committed_at")
        .distinct()
        .withColumn("fields", once(typed_fields("after")))
        .filter("fields IS NOT NULL")
    )
    # Append a null sentinel entry to each image so the same pass also computes per-table totals.
    stats = materialize(
        images.withColumn(
            "entry", expr("explode(array_append(map_entries(fields), NULL))")
        )
        .groupBy(
            *TABLE_KEY,
            expr("entry.key AS field"),
            expr("entry.value.json_type AS json_type"),
        )
        .agg(
            count("*").alias("images"),
            F.min("committed_at").alias("first_seen"),
            F.max("committed_at").alias("last_seen"),
            F.max(struct(*LOG_ORDER)).alias("last_place"),
        )
    )
    table_stats = stats.filter("field IS NULL").selectExpr(
        *TABLE_KEY, "images AS table_images", "last_place AS latest"
    )
    field_stats = lookup_join(
        stats.filter("field IS NOT NULL"), table_stats, TABLE_KEY, spread_by=["field"]
    )
    in_latest = F.max("last_place").over(
        Window.partitionBy(*TABLE_KEY, "field")
    ) == col("latest")
    return field_stats.select(
        *TABLE_KEY,
        "field",
        "json_type",
        "images",
        "table_images",
        "first_seen",
        "last_seen",
        in_latest.alias("in_latest"),
    )


def capture_lag(changes: DataFrame) -> DataFrame:
    """Return change counts and capture lag per table and day. Quantiles have a rank error of at most 0.0005."""
    lag_micros = clock.epoch_micros(col("captured_at")) - clock.epoch_micros(
        col("committed_at")
    )
    lag_ms = call_function("div", clock.round_down(lag_micros, 1000), lit(1000))
    return (
        changes.select(
            *CHANGE_ID,
            *TABLE_KEY,
            expr("date(committed_at) AS day"),
            lag_ms.alias("lag_ms"),
        )
        .distinct()
        .groupBy(*TABLE_KEY, "day")
        .agg(
            count("*").alias("changes"),
            percentile_approx("lag_ms", [0.5, 0.99], 2000).alias("quantiles"),
            F.max("lag_ms").alias("max_ms"),
        )
        .selectExpr(
            *TABLE_KEY,
            "day",
            "changes",
            "quantiles[0] AS p50_ms",
            "quantiles[1] AS p99_ms",
            "max_ms",
        )
    )
