"""Table readers for MySQL-compatible servers. Requires the server's JDBC driver jar.

``options`` are passed to Spark's JDBC source and include the credentials.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, collect_list, sort_array, struct

from weirgate.functions.text import quoted

CATALOG_SQL = """
SELECT t.table_schema AS db_name, t.table_name AS table_name, k.ordinal_position AS place, k.column_name AS key_column
FROM information_schema.tables t LEFT JOIN information_schema.key_column_usage k
  ON k.table_schema = t.table_schema AND k.table_name = t.table_name AND k.constraint_name = 'PRIMARY'
WHERE t.table_type = 'BASE TABLE' AND t.table_schema NOT IN ('mysql', 'performance_schema', 'sys')"""


def parse_primary_keys(catalog_df: DataFrame) -> dict[tuple[str, str], list[str]]:
    """Map each (database, table) in the ``CATALOG_SQL`` result to its primary key columns, empty if it has none."""
    key_cols = sort_array(collect_list(struct("place", "key_column")))["key_column"]
    tables_df = catalog_df.groupBy("db_name", "table_name").agg(array_compact(key_cols))
    return {(db, table): primary_key for db, table, primary_key in tables_df.collect()}


def list_tables(
    spark: SparkSession, url: str, options: Mapping[str, str]
) -> dict[tuple[str, str], list[str]]:
    return parse_primary_keys(
        spark.read.jdbc(url, f"({CATALOG_SQL}) catalog", properties=dict(options))
    )


def build_hash_predicates(columns: Sequence[str], num_partitions: int) -> list[str]:
    """Build hash partitioning predicates such that each row matches exactly one."""
    concat_expr = f"CONCAT_WS(',', {', '.join(map(quoted, columns))})"
    return [
        f"MOD(CRC32({concat_expr}), {num_partitions:d}) = {bucket}"
        for bucket in range(num_partitions)
    ]


def read_partitioned_table(
    spark: SparkSession,
    url: str,
    db: str,
    table: str,
    key_cols: Sequence[str],
    num_partitions: int,
    options: Mapping[str, str],
) -> DataFrame:
    """Read a table in parallel, partitioned by range if the first key column is an integer and by hash otherwise."""
    qualified_name = f"{quoted(db)}.{quoted(table)}"
    properties = dict(options)
    if key_cols:
        bounds_query = f"(SELECT min({quoted(key_cols[0])}) AS low, max({quoted(key_cols[0])}) AS high FROM {qualified_name}) bounds"
        low, high = spark.read.jdbc(url, bounds_query, properties=properties).first()
        if isinstance(low, int):
            return spark.read.jdbc(
                url,
                qualified_name,
                key_cols[0],
                low,
                high,
                num_partitions,
                properties=properties,
            )
    hash_cols = (
        key_cols or spark.read.jdbc(url, qualified_name, properties=properties).columns
    )
    return spark.read.jdbc(
        url,
        qualified_name,
        predicates=build_hash_predicates(hash_cols, num_partitions),
        properties=properties,
    )
