"""Expansion of integer ranges of any length into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from weirgate.plans.sizing import shuffle_partitions

_CHUNK_SIZE = 10_000


def expand_range(
    df: DataFrame, output_column: str, start: Column, end: Column
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive, in ``output_column``.

    Ranges are split into chunks that are shuffled before being exploded, so a range of billions
    is written by all tasks and never held in a single array.
    """
    chunks = (
        df.filter(start <= end)
        .withColumn("_first", explode(sequence(start, end, lit(_CHUNK_SIZE))))
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    chunk_values = sequence(
        col("_first"), least(col("_first") + (_CHUNK_SIZE - 1), end)
    )
    return chunks.withColumn(output_column, explode(chunk_values)).drop("_first")
