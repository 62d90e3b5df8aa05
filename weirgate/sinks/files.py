"""Write-once sinks for batch jobs. Writing to an existing directory fails instead of overwriting it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr


def write_table(df: DataFrame, path: str, folders_by: Sequence[str] = ()) -> DataFrame:
    """Write Parquet and return the stored table.

    ``folders_by`` partitions the output into ``by_<column>=<value>`` directories. The original columns
    stay in the data files, because partition paths cannot distinguish an empty string from a null.
    """
    partition_cols = {f"by_{column}": col(column) for column in folders_by}
    df.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(
        path, recursiveFileLookup=True
    )


def write_lines(df: DataFrame, path: str) -> DataFrame:
    """Write the ``line`` column as UTF-8 text and return the stored lines."""
    df.select("line").write.text(path)
    return df.sparkSession.read.text(path, lineSep="\n").toDF("line")


def write_with_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write rows to ``outcome=accepted``, or to ``outcome=quarantined`` if they have an ``error``.

    Both come from one pass over the input. Returns the accepted rows.
    """
    routed_df = df.withColumn(
        "outcome", expr("if(error IS NULL, 'accepted', 'quarantined')")
    )
    routed_df.write.partitionBy("outcome").parquet(path)
    stored_df = df.sparkSession.read.schema(routed_df.schema).parquet(path)
    return stored_df.filter("outcome = 'accepted'").drop("outcome", "error")
