"""Tests for table sinks and the batch jobs that maintain them."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col

from tests.support import assert_same_rows, run_duckdb, table
from weirgate.jobs import changelog as changelog_jobs
from weirgate.jobs.records import collect_dead_letters
from weirgate.jobs.words import merge_days, word_totals
from weirgate.operators.changelog import TableName
from weirgate.plans.combining import aggregate_by_key
from weirgate.plans.pruning import build_range_filter
from weirgate.plans.sizing import SMALL_INPUT_SETTING
from weirgate.queries.changelog import REPLICA_MERGE_SQL
from weirgate.queries.records import DEAD_LETTER_TABLE_SQL
from weirgate.queries.terms import CHANGE_CTES
from weirgate.sinks.batch_log import BatchLog
from weirgate.sinks.files import write_table
from weirgate.sinks.merge_table import MergeTable
from weirgate.sources.tables import read_table
from weirgate.streaming.counters import RunningCounts


def test_batch_log_append_is_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"))
    assert log.read("id bigint").isEmpty()
    log.append(spark.range(2), 0)
    assert_same_rows(log.append(spark.range(5), 0), [(0,), (1,)])
    with pytest.raises(SparkRuntimeException):
        log.append(spark.range(9).filter("assert_true(id < 8) IS NULL"), 1)
    assert log.next_batch() == 1
    assert_same_rows(log.read(), [(0, 0), (1, 0)])


def test_merge_table_compaction_preserves_all_versions(spark, tmp_path, large_plans):
    sums = MergeTable(
        spark,
        str(tmp_path),
        "key int, total bigint",
        aggregate_by_key(["key"], total="sum(total)"),
        fan_in=2,
    )
    for version in range(7):
        sums.merge(table(spark, [(version % 2, 10**version)], sums.schema))
    assert_same_rows(sums.read(), [(0, 1010101), (1, 101010)])
    assert_same_rows(sums.read(before=3), [(0, 101), (1, 10)])
    assert_same_rows(
        sums.rows_for(table(spark, [(1,), (5,)], "key int"), before=5), [(1, 1010)]
    )
    assert len({file.rpartition("/")[0] for file in sums.read().inputFiles()}) == 3


def test_write_table_fails_if_output_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))


def test_merge_days_is_idempotent_and_order_independent(spark, tmp_path):
    totals = word_totals(spark, str(tmp_path))

    def ingest_days(*days):
        lines = [("a a", datetime(2024, 3, day, 23, 59)) for day in days]
        return merge_days(
            totals, table(spark, lines, "value string, arrived_at timestamp_ntz")
        )

    assert [ingest_days(5, 7), ingest_days(7), ingest_days(4, 5)] == [2, 0, 1]
    assert_same_rows(totals.read(), [("a", 6, date(2024, 3, 4), date(2024, 3, 7), 3)])


def test_overlapping_merges_apply_each_change_once(spark, data_dir, tmp_path):
    replica = changelog_jobs.Replica(spark, str(tmp_path))
    changes = read_table(spark, data_dir, "db_changes")
    replica.load(read_table(spark, data_dir, "db_snapshot"))
    replica.merge(changes.filter("log_file LIKE 'changelog.9%'"))
    replica.load(read_table(spark, data_dir, "db_snapshot"))
    replica.merge(changes)
    assert_same_rows(replica.read(), run_duckdb(data_dir, REPLICA_MERGE_SQL))
    skipped_changes_sql = f"WITH {CHANGE_CTES} SELECT log_file, log_pos, log_row FROM changes ANTI JOIN row_changes USING (place)"
    assert_same_rows(
        replica.set_aside().select("log_file", "log_pos", "log_row"),
        run_duckdb(data_dir, skipped_changes_sql),
    )


def test_rerun_appends_only_new_dead_letters(spark, data_dir, tmp_path):
    table_names = ("record_messages", "person_messages", "sensor_lines")
    records, people, sensors = (
        read_table(spark, data_dir, name) for name in table_names
    )
    collect_dead_letters(records, people, sensors.limit(0), str(tmp_path / "letters"))
    dead_letters = collect_dead_letters(
        records, people, sensors, str(tmp_path / "letters")
    )
    assert_same_rows(dead_letters, run_duckdb(data_dir, DEAD_LETTER_TABLE_SQL))


def test_incremental_merges_match_single_merge(spark, data_dir, tmp_path):
    replica = changelog_jobs.Replica(spark, str(tmp_path))
    changes = read_table(spark, data_dir, "db_changes")
    replica.load(read_table(spark, data_dir, "db_snapshot"))
    for predicate in (
        "day(captured_at) < 8",
        "day(captured_at) = 8",
        "day(captured_at) > 8",
    ):
        replica.merge(changes.filter(predicate))
    assert_same_rows(replica.read(), run_duckdb(data_dir, REPLICA_MERGE_SQL))


def rows_scanned(executed_df):
    scans = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


@pytest.mark.parametrize("n_words", [4_000, 400_000])
def test_small_batch_scans_one_page_per_key_regardless_of_state_size(
    spark, run, configure, n_words
):
    configure({SMALL_INPUT_SETTING: "0", "spark.sql.adaptive.enabled": "false"})
    counts = RunningCounts(run, "word", "string")
    word_expr = "conv(xxhash64(id), 10, 36) AS word"
    counts.advance(spark.range(n_words).selectExpr(word_expr), 0)
    actual = counts.advance(spark.range(-1, 4).selectExpr(word_expr), 1).drop("word")
    assert_same_rows(actual.collect(), [(0, 1), *[(1, 1)] * 4])
    assert 1000 <= rows_scanned(actual) <= 5 * 1000 + 20


@pytest.mark.parametrize("n_keys", [0, 3, 2000])
def test_range_filter_matches_all_keys_with_few_false_positives(spark, n_keys):
    df = spark.range(100_000).selectExpr("nullif(string(id % 3), '2') AS part", "id")
    keys = df.filter(f"id < {n_keys} OR (id = 99998 AND {n_keys} > 0)")
    filtered = df.filter(build_range_filter(keys))
    assert keys.exceptAll(filtered).isEmpty() and filtered.count() <= 2 * n_keys


def test_extract_table_decodes_types_and_quarantines_invalid_images(spark, tmp_path):
    images = [
        '{"n":-7,"ok":true,"x":1e2}',
        '{"n":" 7","ok":"maybe","x":"inf"}',
        None,
        '{"n":',
    ]
    rows = [
        (4, "log.1", log_row, None, "d", "t", "k", "c", None, image)
        for log_row, image in enumerate(images)
    ]
    changes = table(spark, rows, "db_changes")
    output = str(tmp_path / "out")
    decoded = changelog_jobs.extract_table(
        changes, TableName("d", "t"), "n int, ok boolean, x double", output
    )
    assert_same_rows(
        decoded.select("n", "ok", "x"), [(-7, True, 100.0), (None, None, None)]
    )
    quarantine = spark.read.parquet(output).filter(col("outcome") == "quarantined")
    assert_same_rows(
        quarantine.select("error", "raw_image"),
        [("no_image", None), ("not_object", '{"n":')],
    )
