"""Tests for report queries on small synthetic inputs, with expected results computed by hand rather than by SQL."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import arrow_table, assert_same_rows
from weirgate.queries import changelog, envelopes, rules, sensors

NOON = datetime(2024, 3, 4, 12)


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            pq.write_table(arrow_table(rows, name), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def hours_after_noon(hours):
    return NOON + timedelta(hours=hours)


def make_rule_change(seq, op, *image):
    source_metadata = {"db": "app", "table": "rules"}
    return {
        "seq": seq,
        "op": op,
        "before" if op == "d" else "after": image,
        "source": source_metadata,
        "arrived_at": NOON,
    }


def record(seq, source, v, at=NOON):
    return {"seq": seq, "value": f'{{"source":"{source}","v":{v}}}', "arrived_at": at}


def make_db_change(file_no, log_pos, key, op, before=None, after=None):
    return log_pos, f"changelog.{file_no}", 0, None, "d", "t", key, op, before, after


def test_rule_lint(result):
    conditions = [
        (None, 9, None),
        ("v", 9, None),
        ("v", 0, None),
        ("v", 0, "5"),
        ("v", 0, "5"),
        ("v", 2, "40"),
    ]
    conditions += [("w", 2, "100"), ("w", 3, "30"), ("x", 2, "9"), ("x", 3, "10")]
    changes = [
        make_rule_change(rule_id, "c", rule_id, "a", *condition)
        for rule_id, condition in enumerate(conditions, 1)
    ]
    actual = result(rules.rule_lint, rule_changes=changes)
    single_rule_findings = [
        (1, 1, "never_applies"),
        (2, 2, "unknown_operator"),
        (3, 3, "null_value"),
    ]
    pairwise_findings = [
        (4, 5, "duplicate"),
        (4, 6, "conflict"),
        (5, 6, "conflict"),
        (7, 8, "conflict"),
    ]
    assert_same_rows(
        actual.select("id", "other_id", "finding"),
        single_rule_findings + pairwise_findings,
    )


def test_rule_change_audit(result):
    steps = [
        ("d", 1, "x"),
        ("c", 1, "old"),
        ("u", 1, "new"),
        ("d", 2, "x"),
        ("d", 1, "stale"),
        ("d", 1, "x"),
    ]
    changes = [
        make_rule_change(seq, op, rule_id, "a", "v", 0, value)
        for seq, (op, rule_id, value) in enumerate(steps)
    ]
    audit = result(rules.rule_change_audit, rule_changes=changes)
    actual = audit.select("seq", "action", "value", "existed", "live_rules")
    upserts = [(1, "upsert", "old", False, 1), (2, "upsert", "new", True, 1)]
    assert_same_rows(
        actual, [*upserts, (3, "delete", None, False, 1), (4, "delete", "new", True, 0)]
    )


def test_rule_change_impact(result):
    record_specs = [(1, 2, -7), (2, 2, -6), (11, 1, 0), (12, 2, 5), (13, 1, 6)]
    actual = result(
        rules.rule_change_impact,
        rule_changes=[
            make_rule_change(10, "c", 1, "a", "v", 0, "1"),
            make_rule_change(20, "c", 2, "silent", "v", 0, "1"),
        ],
        record_messages=[
            record(seq, "a", v, hours_after_noon(hours))
            for seq, v, hours in record_specs
        ],
    )
    assert_same_rows(
        actual,
        [(10, "a", 1, 1, 1, 2, 1, 1.0, 0.5), (20, "silent", 2, 0, 0, 0, 0, None, None)],
    )


def test_stale_rule_impact(result):
    actual = result(
        rules.stale_rule_impact,
        rule_changes=[
            make_rule_change(1, "c", 7, "a", "v", 0, "1"),
            make_rule_change(5, "u", 7, "b", "v", 0, "1"),
        ],
        record_messages=list(map(record, range(4, 9), "aaaba", [2, 2, 1, 2, "null"])),
    )
    assert_same_rows(
        actual, [(5, "a", "drop", "pass", 7), (8, "a", "error", "pass", 7)]
    )


def test_snapshot_reconciliation(result):
    snapshot = {
        "match": "1",
        "ahead": "2",
        "unexpected": "1",
        "different": "3",
        "untouched": "1",
    }
    changes = [
        make_db_change(9, n, key, "c", after="1")
        for n, key in enumerate(["match", "ahead", "missing", "different"])
    ]
    actual = result(
        changelog.snapshot_reconciliation,
        db_snapshot=[
            (key, "d", "t", image, "changelog.10", 4) for key, image in snapshot.items()
        ],
        db_changes=[
            *changes,
            make_db_change(10, 4, "unexpected", "d"),
            make_db_change(10, 5, "ahead", "u", after="2"),
        ],
    )
    statuses = ["match", "ahead", "missing", "different", "unexpected"]
    assert_same_rows(actual.select("row_key", "result"), zip(statuses, statuses))


def test_changelog_compaction(result):
    ops_by_key = {"fleeting": "cd", "new": "cu", "back": "dc", "gone": "ud"}
    changes = [
        make_db_change(9 + step, position, key, op, f"b{step}", f"a{step}")
        for position, (key, ops) in enumerate(ops_by_key.items())
        for step, op in enumerate(ops)
    ]
    compacted = result(changelog.changelog_compaction, db_changes=2 * changes)
    actual = compacted.select("row_key", "op", "before", "after", "changes")
    assert_same_rows(
        actual,
        [
            ("new", "c", None, "a1", 2),
            ("back", "u", "b0", "a1", 2),
            ("gone", "d", "b0", None, 2),
        ],
    )


def test_changelog_undo(result):
    changes = [make_db_change(999989, 9, "k", "d", "0")]
    changes += [
        make_db_change(999990, 4, "k", "c", "x", "1"),
        make_db_change(999990, 8, "k", "u", None, "2"),
    ]
    changes += [
        make_db_change(1000000, 4, "k", "d", "2"),
        make_db_change(1000000, 4, "k", "d", "2"),
        make_db_change(1000000, 8, "k", "t"),
    ]
    actual = result(changelog.changelog_undo, db_changes=changes).select(
        "undo_no", "undo_op", "restore_image", "restorable"
    )
    assert_same_rows(
        actual, [(1, "c", "2", True), (2, "u", None, False), (3, "d", None, True)]
    )


def test_sensor_rolling_stats(result):
    lines = ["s,21601,20", "s,0,1", "s,0,99", "s,1,2", "s,2,3", "s,21600,8", "s,3,NaN"]
    actual = result(
        sensors.sensor_rolling_stats, sensor_lines=list(enumerate(lines))
    ).filter("epoch_s NOT IN (1, 2)")
    later_rows = [
        (21600, 8.0, 3, 2.0, 1.0, 3.0, False),
        (21601, 20.0, 3, 13 / 3, 2.0, 8.0, True),
    ]
    assert_same_rows(
        actual.drop("name"), [(0, 1.0, 0, None, None, None, False), *later_rows]
    )


def test_transaction_release(result):
    def make_change_event(txn_id, log_row):
        source_metadata = (
            f'{{"db":"d","table":"t","file":"log.1","pos":4,"row":{log_row}}}'
        )
        return f'{{"op":"c","after":{{}},"source":{source_metadata},"transaction":{{"id":{txn_id}}}}}'

    def make_end_marker(txn_id, event_count):
        return f'{{"status":"END","id":"{txn_id}","event_count":{event_count}}}'

    # Txn 1's END marker precedes its last change, txn 2 never reaches its event count, and txn 3 gets a change after completing.
    values = [
        make_change_event(1, 0),
        make_end_marker(1, 2),
        make_change_event(2, 0),
        make_change_event(1, 0),
        make_change_event("null", 0),
        make_end_marker(2, 2),
        make_change_event(3, 0),
        make_end_marker(3, 1),
    ]
    values += [make_end_marker(2, 1), make_change_event(1, 1), make_change_event(3, 1)]
    messages = [
        (offset, 0, None, value, hours_after_noon(offset))
        for offset, value in enumerate(values)
    ]
    actual = result(
        envelopes.transaction_release_stream, change_messages=2 * messages
    ).select("msg_offset", "released_at")
    assert_same_rows(
        actual,
        [
            (0, hours_after_noon(9)),
            (9, hours_after_noon(9)),
            (2, None),
            (4, hours_after_noon(4)),
            (6, hours_after_noon(7)),
            (10, hours_after_noon(10)),
        ],
    )


def test_server_snapshot_includes_all_rows(spark, sample_dir):
    snapshot = changelog.server_snapshot_job(spark, sample_dir)
    row_counts = [
        (name, pq.read_table(f"{sample_dir}/{name}.parquet").num_rows)
        for name in changelog.SHOP_TABLES
    ]
    assert_same_rows(snapshot.groupBy("table_name").count(), row_counts)
    assert_same_rows(
        snapshot.filter("row_key IS NULL").select("table_name").distinct(),
        [("events",)],
    )
