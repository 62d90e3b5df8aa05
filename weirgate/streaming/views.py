"""Materialized views over CDC tables, maintained incrementally from the rows affected by each batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from weirgate.functions.binding import once
from weirgate.functions.json_fields import field_texts
from weirgate.functions.numbers import exact_decimal
from weirgate.operators.changelog import LOG_ORDER, TableName, filter_tables
from weirgate.plans.combining import aggregate_by_key, latest_by_key
from weirgate.plans.joins import lookup_join
from weirgate.plans.workspace import materialize_if_needed
from weirgate.sinks.merge_table import MergeTable
from weirgate.streaming.capture import start_cdc_stream
from weirgate.streaming.runs import StreamRun


class TableReplica:
    """A per-view replica of a CDC table. ``fields`` maps its string columns to source JSON fields.

    Deleted rows are kept as tombstones (``live`` is false) so that late changes cannot restore them.
    """

    def __init__(self, run: StreamRun, name: str, table: TableName, **fields: str):
        self._table, self._fields = table, fields
        fields_ddl = ", ".join(f"{column} string" for column in fields)
        schema = f"row_key string, live boolean, {fields_ddl}, file_no bigint, log_pos bigint, log_row int"
        self.rows = run.table(
            name, schema, latest_by_key(["row_key"], LOG_ORDER), index=["row_key"]
        )

    def merge(self, entries: DataFrame, version: int) -> DataFrame:
        """Upsert this table's changelog entries and return the batch's latest entry for each row key."""
        parsed = filter_tables(entries, self._table).withColumn(
            "fields", once(field_texts("image"))
        )
        field_columns = {
            column: col("fields")[field] for column, field in self._fields.items()
        }
        return self.rows.merge(
            parsed.withColumns({"live": isnotnull("image"), **field_columns}), version
        )


def get_cost_totals_table(run: StreamRun) -> MergeTable:
    """Return the table of current work order counts and total costs by device and status."""
    sum_by_key = aggregate_by_key(
        ["device", "status"],
        work_orders="sum(work_orders)",
        total_cost="sum(total_cost)",
    )
    schema = (
        "device string, status string, work_orders bigint, total_cost decimal(38,2)"
    )
    return run.table(
        "view",
        schema,
        lambda df: sum_by_key(df).filter("work_orders != 0 OR total_cost != 0"),
    )


def start_cost_totals(
    changes: DataFrame, run: StreamRun, snapshot: DataFrame, orders: TableName
) -> StreamingQuery:
    """Maintain :func:`get_cost_totals_table` by retracting each changed order's old state and adding its new one.

    The old state comes from the job's orders replica because ``before`` images may be missing or
    wrong. A late or duplicate change leaves the state unchanged, so its deltas sum to zero.
    """
    replica = TableReplica(
        run, "orders", orders, device="device", status="status", cost="cost"
    )
    view = get_cost_totals_table(run)

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        cost = zeroifnull(exact_decimal(col("cost"), 14, 2))
        return df.filter("live").withColumns(
            {"work_orders": lit(sign), "total_cost": sign * cost}
        )

    def process_batch(entries: DataFrame, version: int) -> None:
        changed_orders = replica.merge(entries, version)
        old_state = materialize_if_needed(
            replica.rows.rows_for(changed_orders.select("row_key"), before=version)
        )
        new_state = replica.rows.combine(changed_orders.unionByName(old_state))
        view.merge(
            to_deltas(new_state, 1).unionByName(to_deltas(old_state, -1)), version
        )

    return start_cdc_stream(changes, run, snapshot, [orders], process_batch)


def _get_enriched_orders_table(run: StreamRun) -> MergeTable:
    schema = """row_key string, live boolean, status string, device string, device_found boolean,
        site string, device_status string, version bigint"""
    return run.table("view", schema, latest_by_key(["row_key"], ["version"]))


def start_wide_orders(
    changes: DataFrame,
    run: StreamRun,
    snapshot: DataFrame,
    orders: TableName,
    devices: TableName,
) -> StreamingQuery:
    """Maintain the :func:`read_enriched_orders` view, rejoining an order only when it or its device changes."""
    order_replica = TableReplica(
        run, "orders", orders, status="status", device="device"
    )
    device_replica = TableReplica(
        run, "devices", devices, site="site", device_status="status"
    )
    # Secondary index of every device each order has ever referenced, to find a device's orders without a full scan.
    device_index = run.table(
        "orders_by_device",
        "device string, row_key string",
        DataFrame.distinct,
        index=["device"],
    )
    view = _get_enriched_orders_table(run)

    def process_batch(entries: DataFrame, version: int) -> None:
        changed_orders = device_index.merge(
            order_replica.merge(entries, version), version
        ).select("row_key")
        changed_devices = device_replica.merge(entries, version).selectExpr(
            "row_key AS device"
        )
        dependent_orders = device_index.mentions(
            changed_devices, before=version, spread_by=["row_key"]
        )
        affected_keys = changed_orders.union(dependent_orders.select("row_key"))
        affected_orders = materialize_if_needed(
            order_replica.rows.rows_for(affected_keys, before=version + 1)
        )
        matched_devices = (
            device_replica.rows.rows_for(
                affected_orders.selectExpr("device AS row_key").distinct(),
                before=version + 1,
            )
            .filter("live")
            .selectExpr("row_key AS device", "true AS found", "site", "device_status")
        )
        joined = lookup_join(
            affected_orders, matched_devices, ["device"], spread_by=["row_key"]
        )
        updates = joined.withColumns(
            {"device_found": isnotnull("found"), "version": lit(version)}
        )
        view.merge(updates, version, combined=True)

    return start_cdc_stream(
        changes, run, snapshot, [orders, devices], process_batch, reused=True
    )


def read_enriched_orders(run: StreamRun) -> DataFrame:
    """Return the current work orders enriched with device site and status."""
    live_orders = _get_enriched_orders_table(run).read().filter("live")
    return live_orders.selectExpr(
        "row_key AS work_order",
        "status",
        "device",
        "device_found",
        "site",
        "device_status",
    )
