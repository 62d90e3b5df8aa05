"""Keyed merge-on-read Parquet table that supports upserts without rewriting existing files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirgate.plans.combining import Combiner
from weirgate.plans.joins import lookup_join
from weirgate.plans.pruning import build_range_filter
from weirgate.plans.sizing import is_small
from weirgate.plans.workspace import stored
from weirgate.sinks.batch_log import BatchLog
from weirgate.sources.tables import create_empty_df

# A Parquet page is the smallest unit a reader can fetch.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class MergeTable:
    """A versioned table whose content is ``combine`` applied to all rows merged into it.

    ``combine`` must be associative and commutative, like sum or max. A merge then only appends its
    own combined rows as the next version, so its cost scales with the batch size. Every ``fan_in``
    versions are compacted, as is every ``fan_in`` of those compactions, so a reader opens a
    logarithmic number of directories. Earlier versions stay readable, which lets a retried batch
    start from the same state as its first attempt.

    Set ``index`` to the columns used for lookups. Data is sorted by these columns, so a lookup
    reads only the Parquet pages that may contain its keys.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Combiner
    fan_in: int = 16
    index: Sequence[str] = ()

    @property
    def log(self) -> BatchLog:
        """The log of uncompacted versions, with one batch per merge."""
        return BatchLog(
            self.spark,
            f"{self.path}/merges",
            options=_SMALL_PAGE_OPTIONS if self.index else {},
        )

    @property
    def _compacted(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.path}/compacted", options=self.log.options)

    def merge(
        self,
        df: DataFrame,
        version: int | None = None,
        combined: bool = False,
        receipt: DataFrame | None = None,
    ) -> DataFrame:
        """Merge ``df`` as ``version`` (the next one by default) and return the rows stored for that version.

        Versions are contiguous from 0, and an existing version is left unchanged. Set ``combined``
        to skip the shuffle when the input already has one row per key.
        """
        version = self.log.next_batch() if version is None else version
        df = df.to(StructType.fromDDL(self.schema))
        merged_df = self.log.append(
            self._sorted(df) if combined else self._combined(df), version, receipt
        )
        end, span = version + 1, self._span(version + 1)
        if span > 1 and not self._compacted.has(version):
            self._compacted.append(
                self._combined(self._parts(end, start=end - span)), version
            )
        return merged_df

    def read(
        self, before: int | None = None, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Read the current table, or its state before the given version.

        ``columns`` prunes what is read and shuffled. It must include every column ``combine`` references.
        """
        return self.combine(self._parts(before).select(*columns))

    def rows_for(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the rows for the keys in ``keys_df``, filtering before combining."""
        return self.combine(self.mentions(keys_df, before))

    def mentions(
        self,
        keys_df: DataFrame,
        before: int | None = None,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return stored rows, including superseded ones, that match ``keys_df`` on all of its columns.

        If those columns are not the table's key, the join can be skewed and ``spread_by`` must name the key.
        """
        stored_df = self._parts(before)
        if not is_small(stored_df):
            keys_df = stored(keys_df)
            stored_df = stored_df.filter(build_range_filter(keys_df))
        return lookup_join(
            stored_df, keys_df, keys_df.columns, spread_by, "left_semi"
        ).select(*stored_df.columns)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.index) if self.index else df

    def _combined(self, df: DataFrame) -> DataFrame:
        """Combine and sort rows. Large inputs are range-partitioned by the index, so only hot keys span files."""
        if not self.index or is_small(df):
            return self._sorted(self.combine(df))
        return self._sorted(
            self.combine(df).repartitionByRange(*self.index, F.hash(*df.columns))
        )

    def _span(self, end: int) -> int:
        """Return the number of versions covered by the compaction ending at ``end`` (exclusive)."""
        span = 1
        while end % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _parts(self, end: int | None, start: int = 0) -> DataFrame:
        end = self.log.next_batch() if end is None else end
        paths = []
        while end > start:
            span = self._span(end)
            is_compacted = span > 1 and self._compacted.has(end - 1)
            paths.append(
                (self._compacted if is_compacted else self.log).folder(end - 1)
            )
            end -= span if is_compacted else 1
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
