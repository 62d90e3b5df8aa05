"""Running counts maintained across micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from weirgate.plans.combining import aggregate_by_key
from weirgate.plans.ranges import expand_range
from weirgate.streaming.runs import StreamRun


class RunningCounts:
    """Per-key running totals that never expire. Only each batch's per-key counts are shuffled."""

    def __init__(self, run: StreamRun, key: str, key_type: str):
        self._key = key
        sum_totals = aggregate_by_key([key], total="sum(total)")
        self._totals = run.table(
            "totals", f"{key} {key_type}, total bigint", sum_totals, index=[key]
        )

    def advance(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the totals and return each batch key with its previous total (``before``) and row count (``added``)."""
        counts_df = self._totals.merge(batch_df.withColumn("total", lit(1)), batch_id)
        previous_df = self._totals.rows_for(
            counts_df.select(self._key), before=batch_id
        )
        joined_df = counts_df.withColumnRenamed("total", "added").join(
            previous_df, self._key, "left"
        )
        return joined_df.selectExpr(self._key, "coalesce(total, 0) AS before", "added")

    def count_up(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the totals and return one row per increment, with the key and its running count ``cnt``."""
        running_counts_df = expand_range(
            self.advance(batch_df, batch_id),
            "cnt",
            expr("before + 1"),
            expr("before + added"),
        )
        return running_counts_df.select(self._key, "cnt")
