"""Take the initial snapshot of a database server from typed tables with arbitrary primary keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    lit,
    map_values,
    unix_micros,
)
from pyspark.sql.types import IntegralType, StringType

from weirgate.functions.clock import from_epoch_micros
from weirgate.functions.text import to_json_line, quoted
from weirgate.operators.changelog import TableName
from weirgate.sinks.files import write_table


def _row_key(df: DataFrame, primary_key: Sequence[str]) -> Column:
    """Format the key as in change envelopes: text for a single column, JSON for a composite key, null for no key."""
    if not primary_key:
        return lit(None).cast("string")
    columns = [quoted(name) for name in primary_key]
    if len(columns) > 1:
        return to_json_line(*columns)
    if isinstance(df.select(*columns).schema[0].dataType, (IntegralType, StringType)):
        return col(columns[0]).cast("string")
    return map_values(from_json(to_json_line(*columns), "map<string,string>"))[0]


def to_snapshot(
    df: DataFrame,
    table: TableName,
    primary_key: Sequence[str],
    log_file: str,
    log_pos: int,
) -> DataFrame:
    """Convert a table's rows to the ``db_snapshot`` schema. ``primary_key`` lists its key columns, if any.

    Record the log position before reading the table. Changes already reflected in the read are then
    reapplied, which is idempotent.
    """
    return df.select(
        _row_key(df, primary_key).alias("row_key"),
        lit(table.db).alias("db_name"),
        lit(table.table).alias("table_name"),
        to_json_line("*").alias("image"),
        lit(log_file).alias("log_file"),
        lit(log_pos).cast("bigint").alias("log_pos"),
        from_epoch_micros(unix_micros(current_timestamp())).alias("taken_at"),
    )


def take_snapshot(
    tables: Mapping[TableName, DataFrame],
    primary_keys: Mapping[TableName, Sequence[str]],
    log_file: str,
    log_pos: int,
    output_path: str,
) -> DataFrame:
    """Write all tables as one snapshot, in a single job without a shuffle, and return its rows.

    Tables missing from ``primary_keys`` are keyed by their first column. An empty sequence means no primary key.
    """
    if not tables:
        raise ValueError("there is no table to capture")
    snapshot_dfs = [
        to_snapshot(
            df, table, primary_keys.get(table, df.columns[:1]), log_file, log_pos
        )
        for table, df in tables.items()
    ]
    return write_table(reduce(DataFrame.union, snapshot_dfs), output_path)
