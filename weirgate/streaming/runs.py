"""Output paths, checkpoints, triggers and Spark settings for streaming jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirgate import folders
from weirgate.plans.combining import Combiner
from weirgate.plans.workspace import cached, scratch_scope
from weirgate.sinks.batch_log import BatchLog
from weirgate.sinks.merge_table import MergeTable

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Applied unless already set on the session. State is stored off-heap because most of it never expires,
# and concurrent writers avoid a sort when an output has only a few partition directories.
_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Paths and trigger settings for one streaming job. Restarting with the same paths resumes the job.

    With a trigger ``interval``, such as ``"500 milliseconds"``, the job runs until stopped. Otherwise
    it processes all available data and terminates. ``parallelism`` is the number of shuffle partitions.
    """

    spark: SparkSession
    output: str
    checkpoint: str
    interval: str | None = None
    parallelism: int | None = None

    def log(
        self, name: str, format: str = "parquet", partition_by: Sequence[str] = ()
    ) -> BatchLog:
        return BatchLog(self.spark, f"{self.output}/{name}", format, partition_by)

    def table(
        self, name: str, schema: str, combiner: Combiner, index: Sequence[str] = ()
    ) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.output}/{name}", schema, combiner, index=index
        )

    def side_run(self, name: str, interval: str | None = None) -> "StreamRun":
        """Return a run for a secondary stream, using subdirectories of this run's paths."""
        paths = {
            "output": f"{self.output}/{name}",
            "checkpoint": f"{self.checkpoint}/{name}",
        }
        return replace(self, **paths, interval=interval)

    def claim(self) -> None:
        """Create the checkpoint directory if it is missing, raising if the output already has data.

        Sinks skip batch IDs they have already committed, and a new checkpoint restarts from 0, so
        pairing it with an existing output would silently drop rows.
        """
        if not folders.exists(self.spark, self._progress):
            if folders.children(self.spark, self.output):
                raise FileExistsError(
                    f"{self.output} was not written under the checkpoint {self.checkpoint}"
                )
            folders.create(self.spark, self._progress)

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
        mode: str = "append",
        reused: bool = False,
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to ``batch_handler``. The last batch may be replayed after a failure.

        If ``batch_handler`` reads the batch more than once, ``reused`` must be set so that it is cached.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark), (
                cached(batch_df) if reused else nullcontext()
            ):
                batch_handler(batch_df, batch_id)

        self.claim()
        writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", self._progress)
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        # A query copies the session's settings when it starts.
        with _query_start_lock, _override_session_settings(
            self.spark, self._settings()
        ):
            return writer.start()

    def start_upserts(
        self, aggregates_df: DataFrame, table: MergeTable
    ) -> StreamingQuery:
        """Upsert each batch's updated rows from a streaming aggregation into ``table``."""
        return self.start(
            aggregates_df,
            lambda batch_df, batch_id: table.merge(batch_df, batch_id, combined=True),
            mode="update",
        )

    @property
    def _progress(self) -> str:
        return f"{self.checkpoint}/progress"

    def _settings(self) -> dict[str, str]:
        settings = {
            key: value
            for key, value in _DEFAULTS.items()
            if self.spark.conf.get(key, None) is None
        }
        if self.parallelism:
            settings["spark.sql.shuffle.partitions"] = str(self.parallelism)
        return settings


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
