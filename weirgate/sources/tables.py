"""Schemas and readers for the raw tables. All timestamps are UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import StructType

from weirgate.sources.landing import stream_folder

RULE_IMAGE_SCHEMA = (
    "struct<id:int, source:string, parameter:string, operator:int, value:string>"
)

SCHEMAS = {
    "record_messages": """seq bigint, partition_no int, msg_offset bigint, msg_key string, value string,
        sent_at timestamp_ntz, arrived_at timestamp_ntz""",
    "rule_changes": f"""seq bigint, op string, before {RULE_IMAGE_SCHEMA}, after {RULE_IMAGE_SCHEMA},
        source struct<db:string, `table`:string, file:string, pos:bigint, row:int>,
        committed_at timestamp_ntz, arrived_at timestamp_ntz""",
    "person_messages": """msg_offset bigint, topic string, partition_no int, msg_key binary, value binary,
        sent_at timestamp_ntz""",
    "group_offsets": """commit_no bigint, group_id string, topic string, partition_no int,
        next_offset bigint, committed_at timestamp_ntz""",
    "sensor_lines": "seq bigint, value string, arrived_at timestamp_ntz",
    "text_lines": "seq bigint, file_name string, value string, arrived_at timestamp_ntz",
    "db_snapshot": """row_key string, db_name string, table_name string, image string, log_file string,
        log_pos bigint, taken_at timestamp_ntz""",
    "db_changes": """log_pos bigint, log_file string, log_row int, txn_id bigint, db_name string,
        table_name string, row_key string, op string, before string, after string,
        committed_at timestamp_ntz, captured_at timestamp_ntz""",
    "change_messages": "msg_offset bigint, partition_no int, msg_key string, value string, arrived_at timestamp_ntz",
}


def get_column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw table from a Parquet file, directory, partitioned table or glob."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return read_path(spark, f"{data_dir}/{table}.parquet", table)


def stream_path(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a raw table from Parquet files arriving in a landing directory, oldest first."""
    return stream_folder(spark, path, "parquet", SCHEMAS[table], files_per_batch)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    return (
        spark.range(1)
        .select(from_json(lit("{}"), schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
