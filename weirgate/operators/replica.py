"""Reconstruct the state of captured tables from a snapshot and subsequent changes.

A table's *cutoff* (the ``cut`` column) is the log position recorded before its snapshot was read. A row's
*timeline* is its snapshot row, if any, followed by its changes after the cutoff in log order. Each
timeline *entry* has an ``op`` and the resulting ``image``, which is null for a delete.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, when

from weirgate.functions.binding import once
from weirgate.functions.json_fields import field_texts
from weirgate.operators.changelog import (
    CHANGE_ID,
    EVENT_COLUMNS,
    LOG_ORDER,
    ROW_KEY,
    TABLE_KEY,
    filter_row_changes,
    with_file_no,
)
from weirgate.plans.graphs import find_roots
from weirgate.plans.joins import lookup_join
from weirgate.plans.ordered import next_row, with_window_measures, running_sum
from weirgate.plans.workspace import materialize, materialize_if_needed

# Sentinel file and row number that sorts snapshot entries before every change.
SNAPSHOT_SORT_POSITION = -1

CUTOFF_SCHEMA = (
    "db_name string, table_name string, cut struct<file_no:bigint, log_pos:bigint>"
)
ENTRY_SCHEMA = """db_name string, table_name string, row_key string, image string,
    log_file string, log_pos bigint, log_row int, file_no bigint"""

_POSITION = "struct(file_no, log_pos)"


def get_snapshot_cutoffs(snapshot: DataFrame) -> DataFrame:
    """Return the cutoff (``cut``) of each table that has snapshot rows."""
    positions = (
        with_file_no(snapshot).select(*TABLE_KEY, "file_no", "log_pos").distinct()
    )
    return positions.groupBy(*TABLE_KEY).agg(expr(f"min({_POSITION}) AS cut"))


def _with_cutoff(changes: DataFrame, cutoffs: DataFrame) -> DataFrame:
    return lookup_join(with_file_no(changes), cutoffs, TABLE_KEY, spread_by=CHANGE_ID)


def filter_after_cutoff(changes: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return the changes that the snapshot does not cover."""
    return (
        _with_cutoff(changes, cutoffs)
        .filter(f"cut IS NULL OR {_POSITION} > cut")
        .drop("cut")
    )


def snapshot_events(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to change events with op ``r``. Does not deduplicate."""
    return snapshot.selectExpr(
        *ROW_KEY,
        "'r' AS op",
        "string(NULL) AS before",
        "image AS after",
        "log_file",
        "log_pos",
        f"{SNAPSHOT_SORT_POSITION} AS log_row",
    )


def captured_events(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the deduplicated union of snapshot rows and post-cutoff changes of any op."""
    incremental_changes = filter_after_cutoff(
        changes, get_snapshot_cutoffs(snapshot)
    ).select(*EVENT_COLUMNS, *CHANGE_ID)
    return snapshot_events(snapshot).unionByName(incremental_changes).distinct()


def snapshot_entries(snapshot: DataFrame) -> DataFrame:
    return snapshot.selectExpr(
        *ROW_KEY,
        "'r' AS op",
        "image",
        "log_file",
        "log_pos",
        f"{SNAPSHOT_SORT_POSITION} AS log_row",
        f"bigint({SNAPSHOT_SORT_POSITION}) AS file_no",
        "CAST(NULL AS timestamp_ntz) AS committed_at",
    )


def change_entries(changes: DataFrame, cutoffs: DataFrame) -> DataFrame:
    return filter_after_cutoff(filter_row_changes(changes), cutoffs).selectExpr(
        *ROW_KEY,
        "op",
        "if(op = 'd', NULL, after) AS image",
        *CHANGE_ID,
        "file_no",
        "committed_at",
    )


def build_timeline(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the timeline entries of all rows. Duplicates are kept, since they do not affect the latest entry."""
    return snapshot_entries(snapshot).unionByName(
        change_entries(changes, get_snapshot_cutoffs(snapshot))
    )


def _latest_entry(*columns: str, among: Column | None = None) -> Column:
    sort_key = struct(*LOG_ORDER)
    return max_by(
        struct(*columns), sort_key if among is None else when(among, sort_key)
    )


def current_rows(entries: DataFrame) -> DataFrame:
    """Return the latest ``image`` of each row, excluding deleted rows."""
    latest = entries.groupBy(*ROW_KEY).agg(_latest_entry("image").alias("last"))
    return latest.select(*ROW_KEY, "last.image").filter("image IS NOT NULL")


def row_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every row version with its validity interval and the op that ended it."""
    versioned = with_window_measures(
        entries.drop("log_file").distinct(),
        ROW_KEY,
        LOG_ORDER,
        version=running_sum(expr("int(op != 'd')")),
        next=next_row("committed_at", "op"),
    )
    return versioned.filter("op != 'd'").selectExpr(
        *ROW_KEY,
        "version",
        "image",
        "committed_at AS valid_from",
        "next.committed_at AS valid_to",
        "next.op AS ended_by",
    )


def restore_as_of(entries: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows at time ``as_of`` (UTC if naive), with ``since`` comparing each to its current state."""
    if as_of.tzinfo:
        as_of = as_of.astimezone(UTC).replace(tzinfo=None)
    is_visible = expr(
        f"committed_at IS NULL OR committed_at <= TIMESTAMP_NTZ '{as_of.isoformat()}'"
    )
    states = entries.groupBy(*ROW_KEY).agg(
        _latest_entry("image", "committed_at", among=is_visible).alias("past"),
        _latest_entry("image").alias("present"),
    )
    return states.filter("past.image IS NOT NULL").selectExpr(
        *ROW_KEY,
        "past.image",
        "past.committed_at AS changed_at",
        """CASE WHEN present.image IS NULL THEN 'deleted'
                WHEN present.image = past.image THEN 'same' ELSE 'changed' END AS since""",
    )


def reconcile_snapshot(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare each row's snapshot image with its state in the change log at the cutoff.

    Grouping by row and state finds the snapshot images that match a post-cutoff change, without
    joining a row's snapshot to each of its changes.
    """
    log_states = (
        _with_cutoff(filter_row_changes(changes), get_snapshot_cutoffs(snapshot))
        .filter("cut IS NOT NULL")
        .selectExpr(
            *ROW_KEY,
            "if(op = 'd', NULL, after) AS state",
            f"if({_POSITION} <= cut, struct({', '.join(LOG_ORDER)}), NULL) AS place",
            f"{_POSITION} > cut AS is_later",
        )
    )
    snapshot_states = snapshot.selectExpr(
        *ROW_KEY, "image AS state", "true AS is_taken"
    )
    per_state = (
        log_states.unionByName(snapshot_states, allowMissingColumns=True)
        .groupBy(*ROW_KEY, "state")
        .agg(*[F.max(name).alias(name) for name in ("place", "is_later", "is_taken")])
    )
    per_row = per_state.groupBy(*ROW_KEY).agg(
        count("place").alias("earlier_states"),
        max_by("state", "place").alias("log_image"),
        expr("max(state) FILTER (WHERE is_taken) AS snapshot_image"),
        expr("any(is_later AND is_taken) AS set_later"),
        expr("any(is_later AND state IS NULL) AS deleted_later"),
    )
    return per_row.filter("earlier_states > 0").selectExpr(
        *ROW_KEY,
        "log_image",
        "snapshot_image",
        """CASE WHEN log_image <=> snapshot_image THEN 'match'
                WHEN if(snapshot_image IS NULL, deleted_later, set_later) THEN 'ahead'
                WHEN snapshot_image IS NULL THEN 'missing'
                WHEN log_image IS NULL THEN 'unexpected' ELSE 'different' END AS result""",
    )


def find_dangling_references(
    entries: DataFrame, foreign_key: str, target_entries: DataFrame
) -> DataFrame:
    """Return current rows whose ``foreign_key`` field references a ``deleted`` or ``unknown`` row of another table.

    Both DataFrames are timelines. A replica has no foreign key constraints, so lost changes show up this way.
    """
    references = current_rows(entries).select(
        *ROW_KEY, once(field_texts("image")[foreign_key]).alias("target")
    )
    latest_targets = target_entries.groupBy(col("row_key").alias("target")).agg(
        _latest_entry("op").alias("last")
    )
    return (
        lookup_join(
            materialize_if_needed(references.filter("target IS NOT NULL")),
            latest_targets,
            ["target"],
            spread_by=["row_key"],
        )
        .filter("last IS NULL OR last.op = 'd'")
        .withColumn("field", lit(foreign_key))
        .selectExpr(
            *ROW_KEY,
            "field",
            "target",
            "if(last IS NULL, 'unknown', 'deleted') AS problem",
        )
    )


def resolve_hierarchy(df: DataFrame, parent_field: str = "parent") -> DataFrame:
    """Follow the parent references in one table's current rows to find each row's root, depth and status."""
    edges = materialize(
        df.select(
            col("row_key").alias("node"),
            field_texts("image")[parent_field].alias("parent"),
        )
    )
    return edges.join(find_roots(edges), "node").selectExpr(
        "node AS row_key",
        "parent",
        "CASE WHEN NOT ended THEN 'loop' WHEN beyond IS NULL THEN 'rooted' ELSE 'orphan' END AS status",
        "if(ended, top, NULL) AS top_key",
        "int(if(ended, depth, NULL)) AS depth",
    )
