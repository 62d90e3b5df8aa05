"""End-to-end tests that run jobs through the CLI against file sources."""

import json
import os
import re
import time
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import LandingZone, assert_same_rows, physical_plan, table
from weirgate.cli import main
from weirgate.jobs import changelog as changelog_jobs
from weirgate.jobs.rules import PublishedRecords
from weirgate.jobs.words import word_totals
from weirgate.plans import ordered
from weirgate.sources.text import stream_lines
from weirgate.streaming import capture, envelopes, rules, sensors, views, words
from weirgate.streaming.tagged import start_printing


@pytest.fixture
def call(spark):
    def run_job(job, *flags, **options):
        main(
            [
                job,
                *flags,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ],
            spark,
        )

    return run_job


@pytest.fixture
def stream(call, run):
    return lambda *flags, **options: call(
        *flags, "--once", output=run.output, checkpoint=run.checkpoint, **options
    )


@pytest.fixture
def texts(tmp_path):
    (tmp_path / "texts").mkdir()
    return tmp_path / "texts"


def read_output_lines(output_dir):
    return sorted(
        line
        for file in Path(output_dir).rglob("part-*.txt")
        for line in file.read_text().splitlines()
    )


def test_word_count(call, texts, tmp_path):
    (texts / "a.txt").write_bytes(b"red fox\r\nred  hen")
    call("word-count", source=texts, output=tmp_path / "counts", parallelism=3)
    assert read_output_lines(tmp_path / "counts") == [
        "(,1)",
        "(fox,1)",
        "(hen,1)",
        "(red,2)",
    ]


def test_live_word_count_resumes_with_new_files(stream, run, texts):
    for name, text in {"a.txt": "red red fox", "b.txt": "red"}.items():
        (texts / name).write_text(text)
        stream("live-word-count", source=texts)
    assert_same_rows(
        words.read_live_counts(run), [("fox", 1), ("red", 1), ("red", 2), ("red", 3)]
    )


def test_stream_word_count_writes_only_changed_totals(spark, stream, run, texts):
    (texts / "a.txt").write_text("red fox")
    (texts / "b.txt").write_text("red hen")
    stream("stream-word-count", source=texts, files_per_batch=1, parallelism=1)
    assert_same_rows(
        words.get_word_totals_table(run).log.read().drop("batch"),
        [("fox", 1), ("hen", 1), ("red", 1), ("red", 2)],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_ingests_files_regardless_of_age(stream, run, texts):
    for batch in (
        {"a.txt": ("red fox", 0)},
        {"b.txt": ("owl", 0), "c.txt": ("red hen", 8)},
    ):
        for name, (text, age_days) in batch.items():
            (texts / name).write_text(text)
            os.utime(texts / name, (time.time() - age_days * 86_400,) * 2)
        stream("stream-word-count", source=texts)
    assert_same_rows(
        words.get_word_totals_table(run).read(),
        [("fox", 1), ("hen", 1), ("owl", 1), ("red", 2)],
    )


def test_word_windows_include_late_data(spark, stream, run, tmp_path):
    lines = LandingZone(spark, tmp_path, "text_lines")
    on_time = [datetime(2024, 3, 4, 12), datetime(2024, 3, 4, 7)]
    for timestamps in (on_time, [datetime(2024, 3, 4, 6), datetime(1969, 1, 1, 3)]):
        lines.add([(0, "a.txt", "owl", timestamp) for timestamp in timestamps])
        stream("follow", "word-windows", source=lines.folder)
    hourly_counts_df = (
        words.get_window_counts_table(run)
        .read()
        .selectExpr("hour(window_start)", "cnt")
    )
    assert_same_rows(
        hourly_counts_df, [(2, 1), (3, 1), (5, 1), (6, 2), (7, 1), (11, 1), (12, 1)]
    )


@pytest.mark.parametrize(("group", "first"), [("mine", 2), ("new", 0)])
def test_people_sql_resumes_from_committed_group_offset(
    spark, stream, run, tmp_path, group, first
):
    topic = LandingZone(spark, tmp_path, "person_messages")
    commits = LandingZone(spark, tmp_path, "group_offsets")
    topic.add(
        [(offset, "people", 0, None, f"a,b,{offset}".encode()) for offset in range(3)]
    )
    commits.add([(1, "mine", "people", 0, 2), (2, "other", "people", 0, 0)])
    stream(
        "people-sql",
        source=topic.folder,
        topic="people",
        commits=commits.folder,
        group=group,
    )
    assert_same_rows(run.log("append").read().select("id"), zip(range(first, 3)))


def test_sensor_count_assigns_sequence_numbers_to_plain_text_lines(stream, run, texts):
    for name, text in {
        "a.txt": "a,1,2.5\nb,2,2.5\nc,3,NaN\nbad",
        "b.txt": "d,4,1",
    }.items():
        (texts / name).write_text(text)
        stream("sensor-count", source=texts, lanes=2)
    assert_same_rows(
        sensors.read_lane_counts(run).drop("seq"),
        [("a", 1, 1), ("b", 0, 1), ("c", 1, 2), ("d", 1, 3)],
    )
    assert_same_rows(
        run.log("quarantine").read().select("value", "error"),
        [("bad", "too_few_fields")],
    )


def test_rule_filter_reads_rules_from_configured_table(spark, stream, run, tmp_path):
    records = LandingZone(spark, tmp_path, "record_messages")
    changes = LandingZone(spark, tmp_path, "rule_changes")
    changes.add(
        [
            {
                "seq": 1,
                "op": "c",
                "after": (1, "a", "v", 0, "1"),
                "source": {"db": "shop", "table": "limits"},
            }
        ]
    )
    records.add(
        [{"seq": seq, "value": f'{{"v":{seq},"source":"a"}}'} for seq in (1, 2)]
    )
    stream(
        "rule-filter", records=records.folder, rules=changes.folder, table="shop.limits"
    )
    assert_same_rows(
        rules.read_filter_feeds(run).filter("tag = 'out'").select("line"),
        [("{source=a, v=1}",)],
    )


def test_late_reading_merges_two_sessions(spark, stream, run, tmp_path):
    lines = LandingZone(spark, tmp_path, "sensor_lines")
    lines.add([(1, "s,0,1.0"), (2, "s,14400,2.0"), (3, "s,21601,3.0")])
    stream("follow", "sensor-sessions", source=lines.folder)
    assert sensors.get_sessions_table(run).read().count() == 3
    lines.add([(4, "s,7200,0.0"), (5, "s,14400,99.0")])
    stream("follow", "sensor-sessions", source=lines.folder)
    assert_same_rows(
        sensors.get_sessions_table(run).read(),
        [("s", 0, 14400, 3, 2.0), ("s", 21601, 21601, 1, 3.0)],
    )


@pytest.fixture
def database(spark, tmp_path):
    snapshot = LandingZone(spark, tmp_path, "db_snapshot")
    changes = LandingZone(spark, tmp_path, "db_changes")
    snapshot.add([("k", "d", name, "{}", "log.9", 50) for name in ("kept", "other")])
    events = [
        (50, "log.9", "kept", "c"),
        (4, "log.10", "kept", "d"),
        (8, "log.10", "other", "d"),
    ]
    for txn, (position, file, name, op) in enumerate(events, 1):
        changes.add(
            [
                (
                    position,
                    file,
                    0,
                    txn,
                    "d",
                    name,
                    "k",
                    op,
                    None,
                    None,
                    datetime(2024, 3, 4, 12),
                )
            ]
        )
    return {"snapshot": snapshot.folder, "changes": changes.folder}


def test_capture_filters_by_table_list(stream, run, database):
    for _ in range(2):
        stream("capture-database", tables="d.kept", **database)
    assert_same_rows(
        capture.read_captured_feed(run).select("table_name", "op"),
        [("kept", "r"), ("kept", "d")],
    )


def test_replay_log(call, database, tmp_path):
    call(
        "replay-log",
        changes=database["changes"],
        file="log.9",
        position=51,
        output=tmp_path / "replay",
    )
    events = [json.loads(line) for line in read_output_lines(tmp_path / "replay")]
    assert [
        (event["replay_no"], event["file_no"], event["log_pos"]) for event in events
    ] == [(1, 10, 4), (2, 10, 8)]


@pytest.mark.parametrize("archived", [False, True])
def test_replay_and_undo_prune_earlier_log_files(
    spark, call, database, tmp_path, monkeypatch, configure, archived
):
    log_dir = database["changes"]
    plans = []
    original_stored = ordered.stored
    if archived:
        log_dir = tmp_path / "archive"
        for _ in range(2):
            call("archive-log", changes=database["changes"], output=log_dir)
        assert spark.read.parquet(str(log_dir)).count() == 3
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    monkeypatch.setattr(
        ordered,
        "stored",
        lambda df: plans.append(physical_plan(df)) or original_stored(df),
    )
    for job in ("replay-log", "undo-log"):
        call(job, changes=log_dir, file="log.10", output=tmp_path / job)
    pruning_pattern = (
        r"PartitionFilters: \[[^]]*file_no#\d+L? >= 10"
        if archived
        else r"GreaterThanOrEqual\(log_file,log.10\)"
    )
    assert [bool(re.search(pruning_pattern, plan)) for plan in plans] == [True, True]
    assert (
        len(read_output_lines(tmp_path / "replay-log"))
        == spark.read.parquet(str(tmp_path / "undo-log")).count()
        == 2
    )


def test_follow_log_resumes_without_duplicates(stream, run, database):
    for _ in range(2):
        stream("follow-log", changes=database["changes"], file="log.9", position=51)
    assert_same_rows(
        capture.read_log_events(run).select("file_no", "log_pos"), [(10, 4), (10, 8)]
    )


def test_builds_replica_from_snapshot_and_decoded_envelopes(
    spark, call, stream, run, tmp_path
):
    for name in ("stock", "unlisted"):
        table(spark, [("a", 1), ("a", 2)], "bin string, sku int").write.parquet(
            f"{tmp_path}/server/{name}.parquet"
        )
    snapshot_options = {
        "tables": "d.stock",
        "key": "d.stock=bin,sku",
        "file": "log.1",
        "position": 4,
    }
    call(
        "snapshot-server",
        source=tmp_path / "server",
        output=tmp_path / "snapshot",
        **snapshot_options,
    )

    topic = LandingZone(spark, tmp_path, "change_messages")
    log_dir = run.log("changes").path
    replica = changelog_jobs.Replica(spark, str(tmp_path / "replica"))
    for sku, remaining_keys in ((1, ['{"bin":"a","sku":2}']), (2, [])):
        source = {"db": "d", "table": "stock", "file": "log.1", "pos": 9, "row": sku}
        delete_event = json.dumps({"op": "d", "before": {}, "source": source})
        topic.add(
            [
                (sku, 0, json.dumps({"bin": "a", "sku": sku}), delete_event),
                (7, 0, "k", "cut off"),
            ]
        )
        stream("decode-envelopes", source=topic.folder, tables="d.stock")
        call(
            "merge-replica",
            snapshot=tmp_path / "snapshot",
            changes=log_dir,
            output=tmp_path / "replica",
        )
        assert [row.row_key for row in replica.read().collect()] == remaining_keys
    assert_same_rows(
        run.log("quarantine").read().select("msg_key", "value", "kind"),
        [("k", "cut off", "not_object")],
    )
    assert envelopes.read_decoded_messages(run).count() == 3


def test_enriched_orders_reflect_device_changes_across_runs(
    spark, stream, run, tmp_path
):
    snapshot = LandingZone(spark, tmp_path, "db_snapshot")
    changes = LandingZone(spark, tmp_path, "db_changes")
    snapshot.add(
        [
            (key, "f", "orders", '{"status":"open","device":"d1"}', "log.1", 4)
            for key in ("o1", "o2", "o3")
        ]
    )
    batches = [
        [
            (9, "devices", "d1", "c", '{"site":"north","status":"up"}'),
            (10, "orders", "o2", "u", '{"device":"d9"}'),
        ],
        [
            (12, "devices", "d1", "u", '{"site":"south"}'),
            (11, "orders", "o3", "d", None),
            (8, "orders", "o2", "d", None),
        ],
    ]
    for batch in batches:
        changes.add(
            [
                (position, "log.1", 0, None, "f", *event, None, after_image)
                for position, *event, after_image in batch
            ]
        )
        stream(
            "wide-orders",
            snapshot=snapshot.folder,
            changes=changes.folder,
            orders="f.orders",
            devices="f.devices",
        )
    expected = [
        ("o1", "open", "d1", True, "south", None),
        ("o2", None, "d9", False, None, None),
    ]
    assert_same_rows(views.read_enriched_orders(run), expected)


def test_order_costs_retract_previous_values_on_update(spark, stream, run, tmp_path):
    snapshot = LandingZone(spark, tmp_path, "db_snapshot")
    changes = LandingZone(spark, tmp_path, "db_changes")
    snapshot.add(
        [
            (key, "f", "orders", '{"status":"open","cost":2}', "log.1", 4)
            for key in ("o1", "o2")
        ]
    )
    changes.add(
        [
            (
                9,
                "log.1",
                0,
                None,
                "f",
                "orders",
                "o2",
                "u",
                None,
                '{"status":"done","cost":3}',
            )
        ]
    )
    stream(
        "order-costs",
        snapshot=snapshot.folder,
        changes=changes.folder,
        orders="f.orders",
    )
    assert_same_rows(
        views.get_cost_totals_table(run).read(),
        [(None, "open", 1, 2), (None, "done", 1, 3)],
    )


def test_malformed_record_is_counted_and_dead_lettered(
    spark, call, stream, run, tmp_path
):
    table_names = ("record_messages", "rule_changes", "person_messages", "sensor_lines")
    records, changes, people, readings = (
        LandingZone(spark, tmp_path, name) for name in table_names
    )
    records.add(
        [{"seq": 1, "value": "ping", "arrived_at": datetime(2024, 3, 4, 12, 30)}]
    )
    stream("verdict-windows", records=records.folder, rules=changes.folder)
    assert_same_rows(
        rules.get_verdict_windows_table(run).read(),
        [(None, datetime(2024, 3, 4, 12), 0, 0, 1, 0)],
    )
    call(
        "dead-letters",
        records=records.folder,
        people=people.folder,
        sensors=readings.folder,
        output=tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_second_run_updates_existing_tables(spark, call, tmp_path):
    lines = LandingZone(spark, tmp_path, "text_lines")
    records = LandingZone(spark, tmp_path, "record_messages")
    changes = LandingZone(spark, tmp_path, "rule_changes")
    records.add(
        [{"seq": seq, "value": f'{{"v":{seq},"source":"a"}}'} for seq in (1, 2)]
    )
    for day in (1, 2):
        lines.add([(day, "a.txt", "owl", datetime(2024, 3, day))])
        rule = (1, "a", "v", 0, str(day))
        changes.add(
            [
                {
                    "seq": day,
                    "op": "c",
                    "after": rule,
                    "source": {"db": "app", "table": "rules"},
                }
            ]
        )
        call("merge-word-counts", source=lines.folder, output=tmp_path / "totals")
        call(
            "backfill-rules",
            records=records.folder,
            rules=changes.folder,
            output=tmp_path / "passing",
        )
        assert_same_rows(
            word_totals(spark, str(tmp_path / "totals")).read().select("cnt"), [(day,)]
        )
        assert_same_rows(
            PublishedRecords(spark, str(tmp_path / "passing")).read().select("seq"),
            [(day,)],
        )


@pytest.mark.parametrize("moment", ["2024-03-04T11:59", "2024-03-04T13:59+02:00"])
def test_restore_partitions_output_by_table(spark, call, database, tmp_path, moment):
    call("restore", moment=moment, output=tmp_path / "restored", **database)
    restored_df = spark.read.parquet(
        str(tmp_path / "restored" / "by_db_name=d" / "by_table_name=kept")
    )
    assert_same_rows(restored_df, [("d", "kept", "k", "{}", None, "deleted")])


def test_query(spark, call, database, tmp_path):
    (tmp_path / "db_changes.parquet").symlink_to(database["changes"])
    call("query", "transaction_summary", data=tmp_path, output=tmp_path / "result")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")).select("txn_id", "deletes"),
        [(1, 0), (2, 1), (3, 1)],
    )


def test_prints_stream_with_tag_prefix(spark, run, texts):
    (texts / "a.txt").write_text("red fox")
    start_printing(stream_lines(spark, str(texts)), run, "in").awaitTermination()
    assert read_output_lines(run.output) == ['in> {"value":"red fox"}']
