"""Change data capture (CDC) jobs over a persisted change log and its base snapshot."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bit_or, from_json, inline, lit, zeroifnull

from weirgate.functions.bitsets import bit_mask, block_index
from weirgate.operators import changelog, replica
from weirgate.operators.changelog import (
    CHANGE_ID,
    LOG_ORDER,
    ROW_KEY,
    TABLE_KEY,
    TableName,
)
from weirgate.plans.combining import aggregate_by_key, latest_by_key
from weirgate.plans.joins import lookup_join
from weirgate.plans.pruning import build_range_filter
from weirgate.plans.workspace import materialize_if_needed
from weirgate.sinks.batch_log import BatchLog
from weirgate.sinks.files import write_lines, write_table, write_with_quarantine
from weirgate.sinks.merge_table import MergeTable
from weirgate.sources.tables import SCHEMAS, get_column_names, create_empty_df

_APPLIED_SCHEMA = "file_no bigint, log_pos bigint, block bigint, applied bigint"


class LogArchive:
    """A deduplicated change log, partitioned by log file so that reads can prune earlier files."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path, partition_by=["file_no"])

    def add(self, changes: DataFrame) -> None:
        """Atomically append new changes, including late arrivals. Only their log file partitions are scanned."""
        incoming_df = changelog.with_file_no(
            changes.select(*get_column_names(SCHEMAS["db_changes"]))
        )
        existing_ids_df = (
            self.read()
            .filter(build_range_filter(incoming_df.select("file_no")))
            .select(*CHANGE_ID)
        )
        new_df = incoming_df.distinct().join(existing_ids_df, CHANGE_ID, "anti")
        self._log.append(
            new_df.hint("rebalance", "file_no").sortWithinPartitions(*LOG_ORDER),
            self._log.next_batch(),
        )

    def read(self) -> DataFrame:
        return self._log.read(f"{SCHEMAS['db_changes']}, file_no bigint")

    def files(self) -> DataFrame:
        """Return the number of ``changes``, the position range and the commit time range for each log file."""
        return aggregate_by_key(
            ["file_no", "log_file"],
            changes="count(*)",
            first_pos="min(log_pos)",
            last_pos="max(log_pos)",
            first_commit="min(committed_at)",
            last_commit="max(committed_at)",
        )(self.read())


def replay_log(
    changes: DataFrame, log_file: str, log_pos: int, output_path: str
) -> DataFrame:
    """Write the events from a log position onward as JSON lines, and return them."""
    events_df = changelog.replay(changes, log_file, log_pos)
    lines_df = write_lines(changelog.with_json_line(events_df), output_path)
    return lines_df.select(inline(array(from_json("line", events_df.schema))))


def extract_table(
    changes: DataFrame,
    table: TableName,
    row_schema: str,
    output_path: str,
    spellings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write and return one table's typed changes, quarantining malformed row images."""
    decoded_df = changelog.extract_table(changes, table, row_schema, spellings)
    return write_with_quarantine(decoded_df, output_path).drop("raw_image")


def restore_tables(
    snapshot_df: DataFrame, changes: DataFrame, as_of: datetime, output_path: str
) -> DataFrame:
    """Restore all tables to a point in time, write them partitioned by table, and return the rows."""
    return write_table(
        replica.restore_as_of(replica.build_timeline(snapshot_df, changes), as_of),
        output_path,
        folders_by=TABLE_KEY,
    )


class Replica:
    """A persisted replica of all captured tables, updated by merging batches of changes."""

    def __init__(self, spark: SparkSession, path: str):
        self._rows = MergeTable(
            spark,
            f"{path}/rows",
            f"{replica.ENTRY_SCHEMA}, changes_applied bigint",
            latest_by_key(ROW_KEY, LOG_ORDER, changes_applied="sum(changes_applied)"),
        )
        self._set_aside = MergeTable(
            spark,
            f"{path}/set_aside",
            f"{SCHEMAS['db_changes']}, error string",
            lambda df: df.distinct(),
        )
        self._cuts = BatchLog(spark, f"{path}/cuts")

    def load(self, snapshot_df: DataFrame) -> None:
        """Bootstrap the replica from a snapshot, unless one is already loaded."""
        if not self._rows.log.has(0):
            self._cuts.append(replica.get_snapshot_cutoffs(snapshot_df), 0)
            entries_df = replica.snapshot_entries(snapshot_df).withColumn(
                "changes_applied", lit(0)
            )
            self._rows.merge(
                entries_df,
                0,
                receipt=create_empty_df(snapshot_df.sparkSession, _APPLIED_SCHEMA),
            )

    def merge(self, changes: DataFrame) -> None:
        """Apply the changes that have not been merged yet. They may arrive out of order.

        Each merge stores its change ids together with its rows, to distinguish duplicates from late arrivals.
        """
        if not self._rows.log.has(0):
            raise RuntimeError(
                "load a snapshot, if only an empty one, before merging changes"
            )
        self._set_aside.merge(changelog.find_inapplicable_changes(changes))
        entries_df = replica.change_entries(
            changes, self._cuts.read(replica.CUTOFF_SCHEMA)
        ).distinct()
        new_df = materialize_if_needed(
            entries_df.withColumn("block", block_index("log_row"))
        )
        block_key = ["file_no", "log_pos", "block"]
        if self._rows.log.has(1):
            receipts_df = self._rows.log.receipts(_APPLIED_SCHEMA).filter(
                build_range_filter(new_df.select(*block_key))
            )
            masks_df = receipts_df.groupBy(*block_key).agg(
                bit_or("applied").alias("applied")
            )
            is_new = zeroifnull("applied").bitwiseAND(bit_mask("log_row")) == 0
            new_df = materialize_if_needed(
                lookup_join(new_df, masks_df, block_key).filter(is_new)
            )
        applied_df = new_df.groupBy(*block_key).agg(
            bit_or(bit_mask("log_row")).alias("applied")
        )
        self._rows.merge(
            new_df.withColumn("changes_applied", lit(1)),
            receipt=applied_df.sortWithinPartitions(*block_key),
        )

    def read(self) -> DataFrame:
        """Return the current rows. Deletes are stored as tombstones (null image) so late changes cannot undo them."""
        active_df = self._rows.read().filter("image IS NOT NULL")
        return active_df.select(
            *ROW_KEY, "image", "log_file", "log_pos", "changes_applied"
        )

    def set_aside(self) -> DataFrame:
        """Return the changes that could not be applied, with the reason in ``error``."""
        return self._set_aside.read()
