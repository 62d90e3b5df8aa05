"""Streaming word counts over lines of text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode
from pyspark.sql.streaming import StreamingQuery

from weirgate.functions import clock
from weirgate.operators.words import count_words, tokenize
from weirgate.plans.combining import aggregate_by_key
from weirgate.plans.sizing import compute_sum
from weirgate.plans.workspace import materialize
from weirgate.sinks.merge_table import MergeTable
from weirgate.streaming.counters import RunningCounts
from weirgate.streaming.runs import StreamRun

SUMMARY_COUNTERS = 4000

_SUMMARY_SCHEMA = "word string, weight bigint, total_words bigint"


def start_live_count(lines: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append a word's running count to ``counts`` for each of its occurrences."""
    totals = RunningCounts(run, "word", "string")
    counts = run.log("counts")
    return run.start(
        tokenize(lines),
        lambda words, batch_id: counts.append(
            totals.count_up(words, batch_id), batch_id
        ),
    )


def read_live_counts(run: StreamRun) -> DataFrame:
    return run.log("counts").read("word string, cnt bigint")


def get_word_totals_table(run: StreamRun) -> MergeTable:
    """Return the table of totals updated by each batch. Reading it gives the latest total per word."""
    return run.table(
        "totals", "word string, cnt bigint", aggregate_by_key(["word"], cnt="max(cnt)")
    )


def start_totals(lines: DataFrame, run: StreamRun) -> StreamingQuery:
    """Maintain word totals in Spark's state store and upsert changes into :func:`get_word_totals_table`."""
    return run.start_upserts(count_words(lines), get_word_totals_table(run))


def get_window_counts_table(run: StreamRun) -> MergeTable:
    schema = "window_start timestamp_ntz, word string, cnt bigint"
    return run.table(
        "windows", schema, aggregate_by_key(["window_start", "word"], cnt="sum(cnt)")
    )


def start_window_counts(
    lines: DataFrame,
    run: StreamRun,
    slide_s: int = clock.SECONDS_PER_HOUR,
    slides_per_window: int = 2,
) -> StreamingQuery:
    """Count words in sliding windows over ``arrived_at``, including open ones, into :func:`get_window_counts_table`.

    Each batch's counts are added to the table, so windows are never finalized and late data is never dropped.
    """
    counts_table = get_window_counts_table(run)
    window_starts = array(
        *[
            col("slide") - clock.seconds_interval(i * slide_s)
            for i in range(slides_per_window)
        ]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts_table.merge(
            count_words(batch, "slide").withColumn(
                "window_start", explode(window_starts)
            ),
            batch_id,
        )

    return run.start(
        lines.select(
            "value", clock.window_start(col("arrived_at"), slide_s).alias("slide")
        ),
        process_batch,
    )


def start_frequent_words(
    lines: DataFrame, run: StreamRun, counters: int = SUMMARY_COUNTERS
) -> StreamingQuery:
    """Maintain a Misra-Gries summary of word frequencies, with at most ``counters`` + 1 rows.

    Each batch's exact counts are merged into the summary. The top words by weight are kept, and the
    weight at rank ``counters`` + 1, if any, is subtracted from each (Agarwal et al., "Mergeable
    Summaries", 2012). A weight underestimates the true count by at most ``total_words / counters``.
    """
    summaries = run.log("summaries")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        summary = summaries.read_batch(batch_id - 1, _SUMMARY_SCHEMA)
        counts = materialize(count_words(batch))
        total_words = compute_sum(
            counts.select("cnt").union(summary.select(F.max("total_words"))), "cnt"
        )
        weights = (
            counts.union(summary.select("word", "weight"))
            .groupBy("word")
            .agg(F.sum("cnt").alias("weight"))
        )
        pruned_summary = (
            weights.orderBy(desc("weight"), "word")
            .limit(counters + 1)
            .selectExpr(
                "collect_list(struct(*)) AS words",
                f"if(count(*) > {counters:d}, min(weight), 0) AS excess",
            )
            .selectExpr("inline(words)", "excess")
            .selectExpr(
                "word", "weight - excess AS weight", f"{total_words}L AS total_words"
            )
        )
        summaries.append(pruned_summary, batch_id)

    return run.start(lines.select("value"), process_batch)


def estimate_frequent_words(
    run: StreamRun, inverse_support: int = 1000, counters: int = SUMMARY_COUNTERS
) -> DataFrame:
    """Return estimated counts for words whose relative frequency so far may be at least ``1 / inverse_support``."""
    summaries = run.log("summaries")
    summary = summaries.read_batch(summaries.next_batch() - 1, _SUMMARY_SCHEMA)
    candidates = summary.filter(
        f"weight + total_words / {counters:d} >= total_words / {inverse_support:d}"
    )
    return candidates.withColumnRenamed("weight", "est_cnt")
