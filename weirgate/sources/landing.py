"""Streaming file source for landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark permanently skips files over a week older than the newest, such as moved or restored files.
_MAX_FILE_AGE = "100000000d"


def stream_folder(
    spark: SparkSession,
    path: str,
    format: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream all files under a directory as they arrive, oldest first and regardless of age."""
    reader = (
        spark.readStream.format(format)
        .schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True)
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).load(path)
