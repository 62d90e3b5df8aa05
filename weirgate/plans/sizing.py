"""Size estimates and thresholds used to choose an execution strategy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

SMALL_INPUT_SETTING = "spark.weirgate.smallInputBytes"
BROADCAST_SETTING = "spark.weirgate.broadcastBytes"

MIB = 1 << 20
_ROW_OVERHEAD = 32


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast threshold in bytes, as measured by :func:`row_bytes`."""
    return int(spark.conf.get(BROADCAST_SETTING, str(64 * MIB)))


def input_bytes(df: DataFrame) -> int:
    """Return the total storage size of a DataFrame's sources. Runs no job; unknown sizes count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).computeStats().sizeInBytes()))
        for i in range(sources.size())
    )


def input_file_count(df: DataFrame) -> int:
    """Return ``len(df.inputFiles())`` without fetching each file name from the JVM."""
    return len(df._jdf.inputFiles())


def is_table_scan(df: DataFrame) -> bool:
    """Return whether the DataFrame only selects columns from a stored table."""
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() == "Project" and plan.outputSet().subsetOf(
        plan.child().outputSet()
    ):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _scan_task_bytes(spark: SparkSession) -> int:
    """Return the file size up to which Spark reads in a single task, regardless of idle cores."""
    return min(
        spark._jconf.filesOpenCostInBytes(), spark._jconf.filesMaxPartitionBytes()
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the whole input fits in one scan task, so that key skew is not a concern."""
    spark = df.sparkSession
    return input_bytes(df) < int(
        spark.conf.get(SMALL_INPUT_SETTING, None) or _scan_task_bytes(spark)
    )


def row_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed size of a row in a hash table."""
    size = lit(_ROW_OVERHEAD + 8 * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += zeroifnull(octet_length(to_json(field.name))) * 2
    return size


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table is within the broadcast limit. Skips the scan if its files already exceed it."""
    limit = broadcast_limit(df.sparkSession)
    return input_bytes(df) <= limit and compute_sum(df, row_bytes(df.schema)) <= limit


def compute_sum(df: DataFrame, column: Column | str) -> int:
    """Return the sum of a column over all rows, or 0 for an empty DataFrame."""
    return df.select(F.sum(column)).first()[0] or 0


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition an input whose scan would leave most cores idle, ahead of expensive per-row work.

    Large inputs already have enough splits and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df)
    if (
        df.isStreaming
        or not MIB <= size_bytes < num_cores * _scan_task_bytes(df.sparkSession) // 2
    ):
        return df
    return df.repartition(min(num_cores, 4 * size_bytes // MIB))
