"""Stream deduplication with no limit on how late a duplicate can arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by, struct, zeroifnull

from weirgate.functions.bitsets import bit_mask, block_index
from weirgate.plans.combining import aggregate_by_key
from weirgate.plans.joins import lookup_join
from weirgate.sources.tables import get_column_names
from weirgate.streaming.runs import StreamRun

_PERIOD_S = 6 * 3600


class MessageDeduplicator:
    """Deduplicates messages across batches using a 64-bit mask per block of sequence numbers.

    A message is identified by the ``scope`` columns, such as its partition, and a dense ``number``,
    such as its offset. Unlike streaming ``dropDuplicates``, this keeps no state row per message,
    and duplicates within a batch can be merged before the shuffle.
    """

    def __init__(self, run: StreamRun, scope: str, number: str):
        self._keys = [*get_column_names(scope), "block"]
        self._number = number
        merge_masks = aggregate_by_key(self._keys, seen="bit_or(seen)")
        self._seen = run.table(
            "ledger",
            f"{scope}, block bigint, seen bigint",
            merge_masks,
            index=self._keys,
        )

    def unseen(
        self, batch_df: DataFrame, batch_id: int, first_by: str | None = None
    ) -> DataFrame:
        """Mark a batch's messages as seen, and return one row per message not seen in an earlier batch.

        Duplicates must be identical rows unless ``first_by`` is set, in which case its lowest value is kept.
        """
        bucketed_df = batch_df.withColumn("block", block_index(self._number))
        batch_masks_df = self._seen.merge(
            bucketed_df.withColumn("seen", bit_mask(self._number)), batch_id
        )
        previous_masks_df = self._seen.rows_for(
            batch_masks_df.select(*self._keys), before=batch_id
        )
        if first_by:
            first_row = min_by(struct(*bucketed_df.columns), first_by).alias("first")
            deduped_df = (
                bucketed_df.groupBy(*self._keys, self._number)
                .agg(first_row)
                .select("first.*")
            )
        else:
            deduped_df = bucketed_df.distinct()
        is_new = zeroifnull("seen").bitwiseAND(bit_mask(self._number)) == 0
        return (
            lookup_join(deduped_df, previous_masks_df, self._keys)
            .filter(is_new)
            .select(*batch_df.columns)
        )


class ReadingDeduplicator:
    """Deduplicates readings by sensor and second, with one state row per sensor and six-hour period."""

    def __init__(self, run: StreamRun):
        merge_seconds = aggregate_by_key(
            ["period", "name"], seconds="array_distinct(flatten(collect_list(seconds)))"
        )
        schema = "period bigint, name string, seconds array<smallint>"
        self._seen = run.table(
            "ledger", schema, merge_seconds, index=["period", "name"]
        )

    def unseen(self, readings_df: DataFrame, batch_id: int) -> DataFrame:
        """Mark readings as seen, and return the one with the lowest ``seq`` for each new (``name``, ``epoch_s``)."""
        by_period = readings_df.groupBy(
            expr(f"epoch_s div {_PERIOD_S} AS period"), "name"
        )
        seconds = expr(f"collect_set(smallint(epoch_s % {_PERIOD_S})) AS seconds")
        batch_state_df = self._seen.merge(by_period.agg(seconds), batch_id)
        previous_state_df = self._seen.mentions(
            batch_state_df.select("period", "name"), before=batch_id
        )
        seen_df = previous_state_df.selectExpr(
            "name",
            f"explode(transform(seconds, s -> period * {_PERIOD_S} + s)) AS epoch_s",
        )
        first_values = [
            min_by(column, "seq").alias(column)
            for column in readings_df.columns
            if column not in seen_df.columns
        ]
        return (
            readings_df.groupBy(*seen_df.columns)
            .agg(*first_values)
            .join(seen_df, seen_df.columns, "anti")
        )
