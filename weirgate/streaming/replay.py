"""Replay stored tables through a streaming job, for backfills and test runs.

Rows reach the job unchanged, in multiple batches. Jobs that require ordered input read it from a
landing directory and are restarted from their checkpoint for each delivery.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from weirgate import folders
from weirgate.plans.sizing import MIB, input_bytes, input_file_count, shuffle_partitions
from weirgate.plans.workspace import scratch_path
from weirgate.sources.landing import stream_folder
from weirgate.sources.tables import read_table, stream_path
from weirgate.sources.text import escape_leading_bom
from weirgate.streaming.runs import StreamRun

_FEWEST_BATCHES, _MOST_BATCHES = 3, 100
_LEAST_BYTES_PER_PARTITION = MIB // 2
_MOST_BYTES_PER_PARTITION = 128 * MIB


@dataclass(frozen=True)
class ReplayFeed:
    """A stream over a stored table of ``size`` bytes. Each delivery makes more rows available."""

    stream: DataFrame
    size: int
    deliveries: int = 1
    deliver: Callable[[int], None] = lambda delivery_id: None


def compute_split_points(
    df: DataFrame, order_col: Column, deliveries: int | None = None
) -> list[float]:
    """Return quantiles of the numeric ``order_col`` that split a table into roughly equal deliveries."""
    deliveries = deliveries or _estimate_batch_count(df)
    probabilities = [i / deliveries for i in range(1, deliveries)]
    return df.select(order_col.alias("place")).approxQuantile(
        "place", probabilities, 0.1 / deliveries
    )


def build_ordered_feed(
    df: DataFrame,
    order_col: Column,
    split_points: Sequence[float] | None = None,
    as_text: bool = False,
) -> ReplayFeed:
    """Build a feed ordered by ``order_col``. Feeds on the same clock stay aligned if they share ``split_points``.

    With ``as_text``, the ``value`` column is delivered as text files.
    """
    spark = df.sparkSession
    file_format = "text" if as_text else "parquet"
    split_points = (
        compute_split_points(df, order_col) if split_points is None else split_points
    )
    staging_dir = scratch_path(spark, "waiting")
    landing_dir = scratch_path(spark, "landing")

    bucketed_df = df.withColumn(
        "delivery",
        sum(((order_col > point).cast("int") for point in split_points), lit(0)),
    )
    if as_text:
        bucketed_df = escape_leading_bom(bucketed_df).select("value", "delivery")
    bucketed_df.write.format(file_format).partitionBy("delivery").save(staging_dir)
    folders.create(spark, landing_dir)

    def deliver(delivery_id: int) -> None:
        if folders.exists(spark, f"{staging_dir}/delivery={delivery_id}"):
            folders.rename(
                spark,
                f"{staging_dir}/delivery={delivery_id}",
                f"{landing_dir}/delivery-{delivery_id}",
            )

    stream_df = stream_folder(
        spark, landing_dir, file_format, bucketed_df.drop("delivery").schema
    )
    return ReplayFeed(stream_df, input_bytes(df), len(split_points) + 1, deliver)


def build_unordered_feed(
    spark: SparkSession, data_dir: str, table: str, split_by: Column
) -> ReplayFeed:
    """Build a feed that streams a table's files without copying them, for order-independent jobs.

    Falls back to splitting on ``split_by`` if the table has too few files for multiple batches.
    """
    df = read_table(spark, data_dir, table)
    files_per_batch = input_file_count(df) // _estimate_batch_count(df)
    if not files_per_batch:
        return build_ordered_feed(df, split_by)
    return ReplayFeed(
        stream_path(spark, f"{data_dir}/{table}.parquet", table, files_per_batch),
        input_bytes(df),
    )


def _estimate_batch_count(df: DataFrame) -> int:
    """Estimate how many batches are needed for each to fit the cluster, clamped to the allowed range."""
    num_batches = input_bytes(df) // (
        shuffle_partitions(df.sparkSession) * _MOST_BYTES_PER_PARTITION
    )
    return min(max(num_batches, _FEWEST_BATCHES), _MOST_BATCHES)


def replay_feeds(
    start: Callable[..., StreamingQuery], *feeds: ReplayFeed, **options
) -> StreamRun:
    """Run a job over all deliveries of its feeds and return the run that holds its outputs.

    The job is started as ``start(*streams, run, **options)``.
    """
    run = create_scratch_run(*feeds)
    for delivery_id in range(max(feed.deliveries for feed in feeds)):
        for feed in feeds:
            feed.deliver(delivery_id)
        start(*[feed.stream for feed in feeds], run, **options).awaitTermination()
    return run


def create_scratch_run(*feeds: ReplayFeed) -> StreamRun:
    """Create a run in the shared workspace, with shuffle partitions capped by the feeds' total size."""
    spark = feeds[0].stream.sparkSession
    parallelism = min(
        shuffle_partitions(spark),
        2 + sum(feed.size for feed in feeds) // _LEAST_BYTES_PER_PARTITION,
    )
    return StreamRun(
        spark,
        scratch_path(spark, "output"),
        scratch_path(spark, "checkpoint"),
        parallelism=parallelism,
    )
