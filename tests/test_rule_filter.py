"""Test the rule filter's semantics on an example timeline, and check its physical plan."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from tests.support import (
    LandingZone,
    assert_same_rows,
    run_duckdb,
    physical_plan,
    table,
    to_sorted_tuples,
)
from weirgate.cli import main
from weirgate.jobs import rules as jobs
from weirgate.operators.changelog import TableName
from weirgate.operators.rule_filter import RuleBook, apply_rules_as_of
from weirgate.operators.rules import current_rules, decode_changes, valid_changes
from weirgate.queries import rules as queries
from weirgate.queries.terms import RECORD_CTES, RULE_CTES, verdict_ctes
from weirgate.sources.tables import stream_path
from weirgate.streaming import rule_feed
from weirgate.streaming import rules as streams
from weirgate.streaming.runs import StreamRun

# Rule changes are (op, (id, source, parameter, operator, value)); records are (payload, expected verdict).
TIMELINE = [
    ('{"source":"a","temp":1}', "pass"),
    ("c", (1, "a", "temp", 3, "30")),
    ('{"source":"a","temp":40}', "pass"),
    ('{"source":"a","temp":100}', "drop"),
    ('{"source":"a","temp":9}', "pass"),
    ('{"source":"a","temp":30}', "drop"),
    ('{"source":"a"}', "pass"),
    ('{"source":"b","temp":1}', "pass"),
    ("r", (2, "a", "city", 0, "x")),
    ('{"source":"a","temp":40,"city":"x"}', "pass"),
    ('{"source":"a","temp":40,"city":"y"}', "drop"),
    ("u", (2, "a", "city", 1, "x")),
    ('{"source":"a","temp":40,"city":"y"}', "pass"),
    ("d", (1, "a", "temp", 3, "30")),
    ('{"source":"a","temp":100}', "pass"),
    ("u", (2, "b", "city", 2, "m")),
    ('{"source":"a","city":"x"}', "drop"),
    ('{"source":"b","city":"c"}', "pass"),
    ('{"source":"b","city":"x"}', "drop"),
    ("c", (3, "c", "v", 9, "1")),
    ('{"source":"c","v":1}', "drop"),
    ('{"source":"c"}', "pass"),
    ("d", (99, "z", "v", 0, "1")),
    ('{"source":"z","v":2}', "pass"),
    ('{"temp":1}', "error"),
    ('{"source":"b","city":null}', "error"),
    ('{"source":"b","other":null}', "pass"),
    ("u", (4, "e", "v", 1, None)),
    ('{"source":"e","v":1}', "pass"),
    ("u", (4, "e", "v", 0, None)),
    ('{"source":"e","v":1}', "drop"),
    ("u", (4, "e", "v", 2, None)),
    ('{"source":"e","v":1}', "error"),
    ("d", (4, "e", "v", 2, None)),
    ('{"source":"e","v":1}', "pass"),
    ("c", (4, "e", "v", 0, "1.50")),
    ('{"source":"e","v":1.50}', "pass"),
    ('{"source":"e","v":1.5}', "drop"),
    ("c", (5, "7", "v", 2, "\N{FULLWIDTH TILDE}")),
    ('{"source":7,"v":"\N{DOOR}"}', "pass"),
    ('{"source":7,"v":"\N{FULLWIDTH TILDE}"}', "drop"),
    ("ping", "error"),
]
EXPECTED_OUTCOMES = {
    seq: verdict
    for seq, (_, verdict) in enumerate(TIMELINE)
    if isinstance(verdict, str)
}


def make_envelope(seq, op, rule, db="app", table_name="rules"):
    return {
        "seq": seq,
        "op": op,
        "before" if op == "d" else "after": rule,
        "source": {"db": db, "table": table_name},
    }


MESSAGES = [{"seq": seq, "value": TIMELINE[seq][0]} for seq in EXPECTED_OUTCOMES]
ENVELOPES = [
    make_envelope(seq, *event)
    for seq, event in enumerate(TIMELINE)
    if seq not in EXPECTED_OUTCOMES
]


@pytest.fixture
def messages(spark):
    return table(spark, MESSAGES, "record_messages")


def make_rule_book(spark, envelopes):
    return RuleBook(valid_changes(table(spark, envelopes, "rule_changes")))


def test_as_of_verdicts_match_timeline(spark, messages):
    assert (
        dict(
            apply_rules_as_of(messages, make_rule_book(spark, ENVELOPES))
            .select("seq", "verdict")
            .collect()
        )
        == EXPECTED_OUTCOMES
    )


@pytest.mark.parametrize("seq", [0, 2**63 - 2])
def test_rule_change_applies_to_record_with_same_seq(spark, seq):
    records_df = table(
        spark,
        [(seq + offset, '{"source":"a","v":1}') for offset in (-1, 0, 1)],
        "seq bigint, value string",
    )
    verdicts_df = apply_rules_as_of(
        records_df,
        make_rule_book(spark, [make_envelope(seq, "c", (1, "a", "v", 0, "2"))]),
    )
    assert [
        row.verdict for row in sorted(verdicts_df.select("seq", "verdict").collect())
    ] == ["pass", "drop", "drop"]


def test_source_change_leaves_stale_rule_unless_keyed_by_id(spark):
    changes_df = make_rule_book(spark, ENVELOPES).changes
    expected_by_id = [("7", 5), ("b", 2), ("c", 3), ("e", 4)]
    assert_same_rows(
        current_rules(changes_df).select("source", "id"), [("a", 2), *expected_by_id]
    )
    assert_same_rows(
        current_rules(changes_df, key=["id"]).select("source", "id"), expected_by_id
    )


def test_cdc_decoding_options(spark, tmp_path):
    rule = (1, "a", "v", 0, "x")
    source_table = TableName("shop", "limits")
    events = [
        ("r", rule),
        ("c", rule),
        ("t", None),
        ("u", None),
        ("d", (None, *rule[1:])),
    ]
    rows = [
        make_envelope(seq, *event, "shop", "limits") for seq, event in enumerate(events)
    ] + [make_envelope(9, "c", rule)]
    envelopes_df = table(spark, rows, "rule_changes")
    jobs.export_changes(envelopes_df, str(tmp_path), source_table, skip_snapshot=True)
    assert_same_rows(
        spark.read.json(str(tmp_path / "lines")).select("seq", "change_type"), [(1, 0)]
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(
        quarantine_df.select("seq", "error"), [(3, "no_image"), (4, "no_id")]
    )
    with pytest.raises(SparkRuntimeException, match="bad input"):
        decode_changes(envelopes_df, source_table, strict=True).count()


def test_batch_filter_quarantines_errors(spark, messages, tmp_path):
    jobs.filter_by_current_rules(
        messages, make_rule_book(spark, ENVELOPES), str(tmp_path / "out")
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "outcome=quarantined"))
    assert_same_rows(
        quarantine_df.select("seq", "error"),
        [(24, "no_source"), (25, "rule_error"), (41, "not_object")],
    )
    with pytest.raises(SparkRuntimeException, match="bad input"):
        jobs.filter_by_current_rules(
            messages, make_rule_book(spark, []), str(tmp_path / "strict"), strict=True
        )


def test_backfill_applies_current_rules_and_is_idempotent(spark, tmp_path):
    records_df = table(
        spark,
        [(1, '{"source":"a","v":1}'), (3, '{"source":"a","v":2}')],
        "seq bigint, value string",
    )
    changes = [
        make_envelope(2, "c", (1, "a", "v", 0, "1")),
        make_envelope(4, "u", (1, "a", "v", 0, "2")),
    ]
    published = jobs.PublishedRecords(spark, str(tmp_path))
    published.publish(records_df, make_rule_book(spark, changes))

    def backfill(envelopes):
        actions = to_sorted_tuples(
            published.backfill(records_df, make_rule_book(spark, envelopes)).select(
                "seq", "action"
            )
        )
        return actions, sorted(row.seq for row in published.read().collect())

    assert backfill(changes) == ([(1, "delete"), (3, "insert")], [3])
    assert backfill(changes) == ([], [3])
    assert backfill([*changes, make_envelope(5, "d", (1, "a", "v", 0, "2"))]) == (
        [(1, "insert")],
        [1, 3],
    )


def test_records_are_parsed_once_and_never_shuffled(spark, sample_dir):
    plan = physical_plan(queries.rule_filter_asof(spark, sample_dir))
    record_side = plan.partition("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in record_side
    assert "hashpartitioning" not in record_side
    assert record_side.count('{"objects":[') == 1
    assert "Python" not in plan


def assert_expected_feeds(run):
    tags = {"pass": "out", "error": "error"}
    expected = [
        (seq, tags[verdict])
        for seq, verdict in EXPECTED_OUTCOMES.items()
        if verdict in tags
    ]
    assert_same_rows(
        streams.read_filter_feeds(run).filter("tag != 'in'").select("seq", "tag"),
        expected,
    )


def test_running_stream_applies_rule_changes(spark, run, tmp_path):
    records = LandingZone(spark, tmp_path, "record_messages")
    changes = LandingZone(spark, tmp_path, "rule_changes")
    query = streams.start_rule_filter(
        records.stream, changes.stream, replace(run, interval="100 milliseconds")
    )
    try:
        for start_seq, end_seq in ((0, 1), (1, 15), (15, 99)):
            changes.add(
                [
                    row
                    for row in [*ENVELOPES, make_envelope(98, "c", None)]
                    if start_seq <= row["seq"] < end_seq
                ]
            )
            records.add([row for row in MESSAGES if start_seq <= row["seq"] < end_seq])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_expected_feeds(run)
    assert_same_rows(
        rule_feed.read_invalid_rule_changes(run).select("seq", "error"),
        [(98, "no_image")],
    )


def test_handles_unaligned_record_and_rule_micro_batches(
    spark, run, tmp_path, monkeypatch
):
    original_start = StreamRun.start
    started_queries = []
    monkeypatch.setattr(
        StreamRun,
        "start",
        lambda *args: started_queries.append(original_start(*args))
        or started_queries[-1],
    )
    records = LandingZone(spark, tmp_path, "record_messages")
    changes = LandingZone(spark, tmp_path, "rule_changes")
    for start in range(0, len(ENVELOPES), 4):
        changes.add(ENVELOPES[start : start + 4])
    records.add(MESSAGES[:-3])
    records.add(MESSAGES[-3:])
    input_streams = [
        stream_path(spark, str(feed.folder), feed.name, files_per_batch=1)
        for feed in (records, changes)
    ]
    streams.start_rule_filter(*input_streams, run).awaitTermination()
    assert_expected_feeds(run)
    assert [query.isActive for query in started_queries] == [False, False]
    assert rule_feed.read_late_rule_changes(run).isEmpty()


def test_late_rule_change_is_reported_and_verdicts_are_corrected(spark, run, tmp_path):
    records = LandingZone(spark, tmp_path, "record_messages")
    changes = LandingZone(spark, tmp_path, "rule_changes")
    messages = [
        {"seq": seq, "value": f'{{"source":"{source}","v":1}}'}
        for seq, source in enumerate("aab", 4)
    ]
    records.add(messages)
    streams.start_rule_filter(records.stream, changes.stream, run).awaitTermination()
    changes.add(
        [
            make_envelope(5, "c", (1, "a", "v", 0, "2")),
            make_envelope(7, "c", (2, "b", "v", 0, "2")),
        ]
    )
    streams.start_rule_filter(records.stream, changes.stream, run).awaitTermination()

    assert_same_rows(
        rule_feed.read_late_rule_changes(run).select("seq", "judged_up_to"), [(5, 6)]
    )
    corrected_df = rule_feed.compute_corrected_verdicts(
        run, table(spark, messages, "record_messages")
    )
    assert_same_rows(corrected_df, [(5, "a", "drop", "rule_failed", 1)])
    with pytest.raises(ValueError, match="rule change 5 came after record 6"):
        streams.start_rule_filter(
            records.stream, changes.stream, run, strict=True
        ).awaitTermination()


def test_corrected_feeds_match_run_with_on_time_rules(
    spark, run, tmp_path, large_plans
):
    records = LandingZone(spark, tmp_path, "record_messages")
    changes = LandingZone(spark, tmp_path, "rule_changes")
    fields_by_seq = {
        2: ("a", 1),
        4: ("a", 1),
        5: ("b", 1),
        7: ("b", 1),
        8: ("b", "null"),
        10: ("b", 2),
        9: ("a", 1),
    }
    messages = [
        {"seq": seq, "value": f'{{"source":"{source}","v":{v}}}'}
        for seq, (source, v) in fields_by_seq.items()
    ]
    changes.add([make_envelope(1, "c", (1, "a", "v", 0, "2"))])
    records.add(messages[:-1])
    streams.start_rule_filter(records.stream, changes.stream, run).awaitTermination()
    assert streams.compute_feed_corrections(
        run, table(spark, messages, "record_messages")
    ).isEmpty()
    changes.add(
        [
            make_envelope(3, "u", (1, "a", "v", 0, "1")),
            make_envelope(6, "c", (2, "b", "v", 0, "2")),
        ]
    )
    streams.start_rule_filter(records.stream, changes.stream, run).awaitTermination()
    records.add(messages[-1:])

    main(
        [
            "amend-feeds",
            f"--filtered={run.output}",
            f"--records={records.folder}",
            f"--output={tmp_path}/late",
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/late/late_changes").select("seq"), [(3,), (6,)]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/late/amendments").select(
            "seq", "tag", "action"
        ),
        [
            (4, "out", "add"),
            (7, "out", "retract"),
            (8, "out", "retract"),
            (8, "error", "add"),
        ],
    )
    streams.start_rule_filter(records.stream, changes.stream, run).awaitTermination()
    on_time_run = StreamRun(
        spark, f"{tmp_path}/in_time", f"{tmp_path}/in_time_checkpoint"
    )
    streams.start_rule_filter(
        records.stream, changes.stream, on_time_run
    ).awaitTermination()
    corrected_df = streams.compute_corrected_feeds(
        run, table(spark, messages, "record_messages")
    )
    assert_same_rows(corrected_df, streams.read_filter_feeds(on_time_run))


def test_hourly_counts_are_corrected_for_late_rule_changes(
    spark, run, tmp_path, large_plans
):
    def at_hour(hour):
        return datetime(2024, 3, 10, hour)

    records = LandingZone(spark, tmp_path, "record_messages")
    changes = LandingZone(spark, tmp_path, "rule_changes")
    # seq -> (source, field value, sent hour, arrival hour)
    fields_by_seq = {
        2: ("a", 1, 2, 2),
        4: ("a", 1, 2, 2),
        5: ("a", 1, 2, 4),
        7: ("b", "null", 3, 3),
        8: ("c", 1, 3, 3),
    }
    fields_by_seq |= {9: ("a", 1, 2, 2)}
    messages = [
        {
            "seq": seq,
            "value": f'{{"source":"{source}","v":{v}}}',
            "sent_at": at_hour(sent),
            "arrived_at": at_hour(arrived),
        }
        for seq, (source, v, sent, arrived) in fields_by_seq.items()
    ]
    changes.add([make_envelope(1, "c", (1, "a", "v", 0, "2"))])
    records.add(messages[:-1])
    streams.start_verdict_windows(
        records.stream, changes.stream, run
    ).awaitTermination()
    assert streams.compute_window_corrections(
        run, table(spark, messages, "record_messages")
    ).isEmpty()
    changes.add(
        [
            make_envelope(3, "u", (1, "a", "v", 0, "1")),
            make_envelope(6, "c", (2, "b", "v", 0, "2")),
        ]
    )
    with pytest.raises(ValueError, match="came after record 8"):
        streams.start_verdict_windows(
            records.stream, changes.stream, run, strict=True
        ).awaitTermination()
    records.add(messages[-1:])

    main(
        [
            "amend-windows",
            f"--counted={run.output}",
            f"--records={records.folder}",
            f"--output={tmp_path}/new",
        ],
        spark,
    )
    corrections_df = spark.read.parquet(f"{tmp_path}/new/amendments")
    assert_same_rows(
        corrections_df, [("a", at_hour(2), 1, -1, 0, 0), ("b", at_hour(3), -1, 0, 1, 0)]
    )
    streams.start_verdict_windows(
        records.stream, changes.stream, run
    ).awaitTermination()
    corrected_df = streams.compute_corrected_windows(
        run, table(spark, messages, "record_messages")
    )
    assert_same_rows(
        corrected_df,
        [
            ("a", at_hour(2), 2, 1, 0, 1),
            ("b", at_hour(3), 0, 0, 1, 0),
            ("c", at_hour(3), 1, 0, 0, 0),
        ],
    )
    with pytest.raises(ValueError, match="are not those that were counted"):
        streams.compute_window_corrections(
            run, table(spark, messages[1:], "record_messages")
        )


@pytest.mark.parametrize(
    ("payload", "rule"), [("ping", (1, "a", "v", 0, "x")), ('{"source":"a"}', None)]
)
def test_strict_mode_fails_on_invalid_record_or_rule_change(
    spark, run, tmp_path, payload, rule
):
    records = LandingZone(spark, tmp_path, "record_messages")
    changes = LandingZone(spark, tmp_path, "rule_changes")
    changes.add([make_envelope(1, "c", rule)])
    records.add([{"seq": 2, "value": payload}])
    with pytest.raises(StreamingQueryException, match="bad input"):
        streams.start_rule_filter(
            records.stream, changes.stream, run, strict=True
        ).awaitTermination()
    assert streams.read_filter_feeds(run).isEmpty()


def test_unordered_stream_verdicts_match_recorded_rule_version(
    spark, data_dir, large_plans
):
    verdicts_df = queries.rule_filter_unordered_stream(spark, data_dir)
    actual = to_sorted_tuples(
        verdicts_df.select("seq", "verdict", "rule_id", "rules_seq")
    )
    expected_by_version = {}
    for rules_seq in {row[3] for row in actual}:
        as_of_ctes = verdict_ctes(
            "",
            f"v.valid_from <= {rules_seq} AND coalesce({rules_seq} < v.valid_to, true)",
        )
        rows = run_duckdb(
            data_dir,
            f"WITH {RECORD_CTES}, {RULE_CTES}, {as_of_ctes} SELECT seq, verdict, rule_id, {rules_seq} FROM verdicts",
        )
        expected_by_version[rules_seq] = set(to_sorted_tuples(rows))
    assert len(expected_by_version) == 3
    assert len({row[0] for row in actual}) == len(actual) == rows.num_rows
    assert all(row in expected_by_version[row[3]] for row in actual)
