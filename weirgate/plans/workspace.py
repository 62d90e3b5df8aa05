"""Intermediate tables on shared storage, which survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from weirgate import folders
from weirgate.plans.sizing import is_small, is_table_scan

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to one under the warehouse, which is also shared."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    ).rstrip("/")


@cache
def _application_folder(application_id: str, shared_folder: str) -> str:
    return folders.create_temp_dir(
        SparkSession.active(), shared_folder, f"weirgate-{application_id}"
    )


def _current_folder(spark: SparkSession) -> str:
    return _scratch_scope.get() or _application_folder(
        spark.sparkContext.applicationId, _shared_folder(spark)
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. It lasts until its scope or the application ends."""
    return f"{_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in the block on exit. Required for jobs that run indefinitely."""
    with folders.temporary(spark, _current_folder(spark)) as scope_dir:
        token = _scratch_scope.set(scope_dir)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist a DataFrame for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, which truncates its lineage and enables column pruning."""
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.options(**folders.NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless it is already a plain table scan."""
    return rows if is_table_scan(rows) else materialize(rows)


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that several branches of a plan read, unless recomputing it is cheaper."""
    return rows if is_small(rows) else stored(rows)
