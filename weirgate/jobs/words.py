"""Batch and incremental word count jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from weirgate.operators.words import count_words, with_count_line, with_day
from weirgate.plans.combining import aggregate_by_key
from weirgate.sinks.files import write_lines
from weirgate.sinks.merge_table import MergeTable
from weirgate.sources.text import read_lines


def count_words_in_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    parallelism: int | None = None,
) -> DataFrame:
    """Write a ``(word,cnt)`` line for each word in the text files, and return those lines.

    ``parallelism`` sets the number of tasks that tokenize lines. The default is one per input split.
    """
    lines_df = read_lines(spark, input_path)
    if parallelism:
        lines_df = lines_df.repartition(parallelism)
    return write_lines(with_count_line(count_words(lines_df)), output_path)


def word_totals(spark: SparkSession, path: str) -> MergeTable:
    """Return the table of each word's total count, first and last day seen, and number of days seen."""
    return MergeTable(
        spark,
        path,
        "word string, cnt bigint, first_day date, last_day date, days bigint",
        aggregate_by_key(
            ["word"],
            cnt="sum(cnt)",
            first_day="min(first_day)",
            last_day="max(last_day)",
            days="sum(days)",
        ),
    )


def merge_days(totals_table: MergeTable, lines_df: DataFrame) -> int:
    """Merge complete days of lines into the totals, in any order, and return the number of new days.

    Each merge stores its days together with its counts, so a resubmitted day is not double-counted.
    """
    lines_df = with_day(lines_df)
    new_days_df = (
        lines_df.select("day")
        .distinct()
        .join(totals_table.log.receipts("day date"), "day", "left_anti")
    )
    new_days = [row.day for row in new_days_df.collect()]
    if new_days:
        counts_df = count_words(lines_df.filter(col("day").isin(new_days)), "day")
        receipt_df = totals_table.spark.range(0, 1, numPartitions=1).select(
            explode(lit(new_days)).alias("day")
        )
        totals_table.merge(
            counts_df.selectExpr(
                "*", "day AS first_day", "day AS last_day", "1L AS days"
            ),
            receipt=receipt_df,
        )
    return len(new_days)
