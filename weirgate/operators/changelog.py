"""Database change log operators: ordering, filtering, replay, compaction and undo.

The log is written with at-least-once semantics, so every operator here counts duplicate rows once.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    max_by,
    min_by,
    struct,
    substring_index,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StructType,
)

from weirgate.functions.binding import once
from weirgate.functions.json_fields import field_texts
from weirgate.functions.numbers import (
    FLOAT_PATTERN,
    INTEGER_PATTERN,
    cast_if_matches,
    decimal_pattern,
)
from weirgate.functions.text import to_json_line
from weirgate.plans.ordered import group_sum, row_number, with_window_measures
from weirgate.plans.pruning import any_of

TABLE_KEY = ["db_name", "table_name"]
ROW_KEY = [*TABLE_KEY, "row_key"]
CHANGE_ID = ["log_file", "log_pos", "log_row"]
LOG_ORDER = ["file_no", "log_pos", "log_row"]
EVENT_COLUMNS = [*ROW_KEY, "op", "before", "after"]

# Values of ``change_type``.
ADD, UPDATE, DELETE = 0, 1, 2


@dataclass(frozen=True)
class TableName:
    db: str
    table: str

    @classmethod
    def parse(cls, name: str) -> "TableName":
        """Parse a qualified ``db.table`` name."""
        db, separator, table = name.partition(".")
        if not separator:
            raise ValueError(f"expected db.table, got {name!r}")
        return cls(db, table)


def file_no(log_file: Column | str = "log_file") -> Column:
    """Extract a log file's numeric suffix. File names stop sorting correctly when the suffix gains a digit."""
    return substring_index(log_file, ".", -1).cast("bigint")


def with_file_no(df: DataFrame) -> DataFrame:
    """Add ``file_no``, reusing the existing column if present, as in a log partitioned by file."""
    return df.withColumn(
        "file_no",
        col("file_no").cast("bigint") if "file_no" in df.columns else file_no(),
    )


def filter_tables(df: DataFrame, *tables: TableName) -> DataFrame:
    """Filter snapshot rows or changes to the given tables. Keep all rows if no table is given."""
    predicate = lit(not tables)
    for name in tables:
        predicate |= (col("db_name") == name.db) & (col("table_name") == name.table)
    return df.filter(predicate)


def change_type() -> Column:
    """Map ``op`` to ``ADD``, ``UPDATE`` or ``DELETE``. Snapshot rows map to ``ADD`` and other ops to null."""
    return expr(
        f"CASE WHEN op IN ('c', 'r') THEN {ADD} WHEN op = 'u' THEN {UPDATE} WHEN op = 'd' THEN {DELETE} END"
    )


def row_image() -> Column:
    return expr("if(op = 'd', before, after)")


def with_row_image(changes: DataFrame) -> DataFrame:
    """Return inserts, snapshot rows, updates and deletes with their ``change_type`` and row ``image``."""
    return changes.filter("op IN ('c', 'r', 'u', 'd')").withColumns(
        {"change_type": change_type(), "image": row_image()}
    )


def filter_row_changes(changes: DataFrame) -> DataFrame:
    """Return upserts and deletes of keyed rows, with ``file_no``. Does not deduplicate."""
    is_applicable = "row_key IS NOT NULL AND (op = 'd' OR (op IN ('c', 'r', 'u') AND after IS NOT NULL))"
    return with_file_no(changes.filter(is_applicable))


def find_inapplicable_changes(changes: DataFrame) -> DataFrame:
    """Return changes that cannot be applied to a row, with the reason in ``error``."""
    error_expr = """CASE WHEN op NOT IN ('c', 'r', 'u', 'd') THEN 'other_op'
                     WHEN row_key IS NULL THEN 'no_key'
                     WHEN op != 'd' AND after IS NULL THEN 'no_image' END"""
    return changes.withColumn("error", expr(error_expr)).filter("error IS NOT NULL")


def with_json_line(df: DataFrame) -> DataFrame:
    """Add a ``line`` column with all other columns serialized as single-line JSON."""
    return df.withColumn("line", to_json_line(*df.columns))


def skip_earlier_files(changes: DataFrame, log_file: str) -> DataFrame:
    """Prune the log files before ``log_file`` from the scan of a stored log.

    Archives use partition pruning on ``file_no``. Otherwise only a filter on the file name can be pushed
    down. Names of equal length sort numerically, so one pass over that column finds a range per length.
    """
    in_range = col("file_no") >= file_no(lit(log_file))
    if "file_no" in changes.columns:
        return changes.filter(in_range)
    files_by_name_length = (
        with_file_no(changes.select("log_file"))
        .filter(in_range)
        .groupBy(length("log_file"))
    )
    ranges = files_by_name_length.agg(F.min("log_file"), F.max("log_file")).collect()
    return changes.filter(
        any_of([col("log_file").between(first, last) for _, first, last in ranges])
    )


def filter_from_position(changes: DataFrame, log_file: str, log_pos: int) -> DataFrame:
    """Return changes at or after a log position. Supports batch and streaming input."""
    start_file_no = file_no(lit(log_file))
    candidates = with_file_no(changes).filter(col("file_no") >= start_file_no)
    return candidates.filter(
        (col("file_no") > start_file_no) | (col("log_pos") >= log_pos)
    )


def replay(changes: DataFrame, log_file: str, log_pos: int) -> DataFrame:
    """Return deduplicated changes at or after a log position, numbered in log order."""
    changes_to_replay = filter_from_position(
        skip_earlier_files(changes, log_file), log_file, log_pos
    )
    events = changes_to_replay.select(*LOG_ORDER, *EVENT_COLUMNS).distinct()
    return with_window_measures(events, [], LOG_ORDER, replay_no=row_number()).select(
        "replay_no", *events.columns
    )


def invert_changes(changes: DataFrame, start_file: str) -> DataFrame:
    """Return the inverse of each row change from ``start_file`` onward, numbered in reverse log order."""
    undo_changes = (
        filter_row_changes(skip_earlier_files(changes, start_file))
        .filter(col("file_no") >= file_no(lit(start_file)))
        .selectExpr(
            *ROW_KEY,
            "CASE op WHEN 'u' THEN 'u' WHEN 'd' THEN 'c' ELSE 'd' END AS undo_op",
            "if(op IN ('u', 'd'), before, NULL) AS restore_image",
            "op IN ('c', 'r') OR before IS NOT NULL AS restorable",
            *CHANGE_ID,
            "file_no",
        )
        .distinct()
    )
    numbered = with_window_measures(
        undo_changes, [], LOG_ORDER, place=row_number(), total=group_sum(lit(1))
    )
    return numbered.selectExpr(
        "total - place + 1 AS undo_no", *undo_changes.columns
    ).drop("file_no")


def compact(changes: DataFrame) -> DataFrame:
    """Compact the log to one net change per row. Rows that were inserted and then deleted are omitted."""
    sort_key = struct(*LOG_ORDER)
    per_row = (
        filter_row_changes(changes)
        .select(*EVENT_COLUMNS, *CHANGE_ID, "file_no")
        .distinct()
        .groupBy(*ROW_KEY)
        .agg(
            min_by(expr("struct(op IN ('u', 'd') AS existed, before)"), sort_key).alias(
                "first"
            ),
            max_by(
                struct(expr("op != 'd' AS remains"), "after", *CHANGE_ID), sort_key
            ).alias("last"),
            count("*").alias("changes"),
        )
    )
    return (
        per_row.select(*ROW_KEY, "first.*", "last.*", "changes")
        .filter("existed OR remains")
        .selectExpr(
            *ROW_KEY,
            "CASE WHEN NOT existed THEN 'c' WHEN NOT remains THEN 'd' ELSE 'u' END AS op",
            "if(existed, before, NULL) AS before",
            "if(remains, after, NULL) AS after",
            *CHANGE_ID,
            "changes",
        )
    )


def extract_table(
    changes: DataFrame,
    table: TableName,
    row_schema: StructType | str,
    spellings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one table's changes with their row images decoded into the columns of ``row_schema``.

    Values that the target type cannot represent exactly become null. ``spellings`` maps column names to regular
    expressions that restrict the accepted formats. Changes without a parsable image get ``error`` and ``raw_image``.
    """
    schema = (
        StructType.fromDDL(row_schema) if isinstance(row_schema, str) else row_schema
    )
    passthrough_cols = [*CHANGE_ID, "change_type", "row_key"]
    images = (
        with_row_image(filter_tables(changes, table))
        .select(*passthrough_cols, "image")
        .distinct()
    )
    decoded_cols = [
        _decode(
            col("fields")[field.name], field.dataType, (spellings or {}).get(field.name)
        ).alias(field.name)
        for field in schema
    ]
    return images.withColumn("fields", once(field_texts("image"))).select(
        *passthrough_cols,
        *decoded_cols,
        expr(
            "CASE WHEN image IS NULL THEN 'no_image' WHEN fields IS NULL THEN 'not_object' END AS error"
        ),
        expr("if(fields IS NULL, image, NULL) AS raw_image"),
    )


def _decode(text: Column, data_type: DataType, pattern: str | None) -> Column:
    if pattern:
        return cast_if_matches(text, pattern, data_type)
    if isinstance(data_type, DecimalType):
        return cast_if_matches(
            text, decimal_pattern(data_type.precision, data_type.scale), data_type
        )
    if isinstance(data_type, (IntegralType, FractionalType)):
        return cast_if_matches(
            text,
            INTEGER_PATTERN if isinstance(data_type, IntegralType) else FLOAT_PATTERN,
            data_type,
        )
    return text.try_cast(data_type)
