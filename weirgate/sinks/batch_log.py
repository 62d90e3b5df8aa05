"""Append-only sink that writes each batch ID exactly once."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirgate import folders
from weirgate.plans.workspace import cached
from weirgate.sources.landing import stream_folder
from weirgate.sources.tables import create_empty_df

_PREFIX = "batch="


@dataclass(frozen=True, eq=False)
class BatchLog:
    """A directory with one ``batch=N`` partition per batch, readable by any Spark reader.

    Each batch is committed with a single rename and never rewritten, so retries are idempotent.
    Like a streaming checkpoint, the log requires atomic renames and a single writer.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{_PREFIX}{batch_id}"

    def has(self, batch_id: int) -> bool:
        return folders.exists(self.spark, self.folder(batch_id))

    def next_batch(self) -> int:
        """Return the next batch ID. IDs are contiguous from 0, so an exponential search avoids a directory listing."""
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            lo=upper_bound // 2,
            key=lambda batch_id: not self.has(batch_id),
        )

    def append(
        self, df: DataFrame, batch_id: int, receipt: DataFrame | None = None
    ) -> DataFrame:
        """Write a batch if it does not already exist, and return the stored rows.

        ``receipt`` is lineage metadata about the batch's inputs, committed atomically with the rows.
        """
        if self.has(batch_id):
            # Force evaluation: a stateful stream only commits its state once the batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            with folders.publishing(self.spark, self.folder(batch_id)) as staging_path:
                writer = df.write.format(self.format).options(
                    **folders.NO_SUCCESS_MARKER_OPTIONS, **self.options
                )
                writer.partitionBy(*self.partition_by).save(staging_path)
                if receipt is not None:
                    receipt.write.options(**folders.NO_SUCCESS_MARKER_OPTIONS).parquet(
                        f"{staging_path}/_receipt"
                    )
        return (
            df.sparkSession.read.format(self.format)
            .schema(df.schema)
            .load(self.folder(batch_id))
        )

    def read_batch(self, batch_id: int, schema: StructType | str) -> DataFrame:
        """Read a single batch. A negative batch ID returns an empty DataFrame."""
        if batch_id < 0:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.format(self.format)
            .schema(schema)
            .load(self.folder(batch_id))
        )

    def stream(self, schema: StructType | str) -> DataFrame:
        """Read the log as a stream for a downstream job."""
        return stream_folder(self.spark, self.path, self.format, schema)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all batches with ``schema``, or with the stored columns plus ``batch`` if it is omitted."""
        reader = self.spark.read.format(self.format)
        if schema is None:
            return reader.load(self.path)
        empty_df = create_empty_df(self.spark, schema)
        if not folders.exists(self.spark, self.path):
            return empty_df
        return reader.schema(schema).load(self.path).select(*empty_df.columns)

    def receipts(self, schema: str) -> DataFrame:
        """Read the receipts (lineage metadata) of all batches."""
        if not self.next_batch():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{_PREFIX}*/_receipt/*.parquet"
        )


def append_to_logs(
    df: DataFrame, batch_id: int, outputs: Mapping[BatchLog, DataFrame]
) -> None:
    """Cache ``df`` so it is computed once, and append each output derived from it to its log."""
    with cached(df):
        for log, output_df in outputs.items():
            log.append(output_df, batch_id)
