"""Readers that load lines of UTF-8 text into a ``value`` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from weirgate.sources.landing import stream_folder


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file, or recursively from all files under a directory."""
    return spark.read.text(path, recursiveFileLookup=True)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files arriving in a landing directory."""
    return stream_folder(spark, path, "text", "value string", files_per_batch)


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket for manual testing. This source cannot be replayed after a restart."""
    return spark.readStream.format("socket").options(host=host, port=port).load()


def escape_leading_bom(df: DataFrame) -> DataFrame:
    """Escape a leading byte order mark (BOM) in ``value`` so words survive a round trip through text files.

    Readers strip a BOM at the start of a file, so any line that starts with one is prefixed with a
    line containing a single space, which adds no words.
    """
    has_bom = col("value").startswith("\N{BYTE ORDER MARK}")
    return df.withColumn(
        "value", when(has_bom, concat(lit(" \n"), "value")).otherwise(col("value"))
    )
