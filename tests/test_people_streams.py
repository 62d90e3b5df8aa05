"""Test SQL over the person stream and offset-based topic reads. All person data is synthetic."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    LandingZone,
    assert_same_rows,
    run_duckdb,
    table,
    to_sorted_tuples,
)
from weirgate.queries import people as queries
from weirgate.queries.terms import PEOPLE_CTES
from weirgate.streaming import messages, sql


def make_message(offset, value, partition=0):
    return offset, "people", partition, None, value, datetime(2024, 3, 4)


FIRST_BATCH = [
    make_message(0, b"ann,a,1"),
    make_message(1, b"bob,b,2"),
    make_message(1, b"bob,b,2"),
    make_message(2, b"short"),
]
SECOND_BATCH = [
    make_message(0, b"ann,a,1"),
    make_message(2, b"short"),
    make_message(3, b"ann,c,3"),
]
SELF_JOIN_SQL = "SELECT a.id, b.id AS other FROM people a JOIN people b ON a.id < b.id"


@pytest.fixture
def topic(spark, tmp_path):
    return LandingZone(spark, tmp_path, "person_messages")


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        (
            "SELECT concat(name, '{}') AS shown FROM people WHERE id != 2;",
            [(0, True, "ann{}"), (1, True, "ann{}")],
        ),
        (
            "WITH named AS (SELECT name FROM people) SELECT name FROM named GROUP BY name HAVING count(*) = 1",
            [(0, True, "ann"), (0, True, "bob"), (1, False, "ann")],
        ),
        (
            "SELECT alias FROM (SELECT *, rank() OVER (PARTITION BY name ORDER BY id DESC) r FROM people) WHERE r = 1",
            [(0, True, "a"), (0, True, "b"), (1, False, "a"), (1, True, "c")],
        ),
        (
            "SELECT count(DISTINCT alias) FROM people",
            [(0, True, 2), (1, False, 2), (1, True, 3)],
        ),
        (
            "SELECT id FROM people ORDER BY id DESC LIMIT 1",
            [(0, True, 2), (1, False, 2), (1, True, 3)],
        ),
        (
            "SELECT id FROM people UNION ALL SELECT 10 * count(*) FROM people",
            [
                (0, True, 1),
                (0, True, 2),
                (0, True, 20),
                (1, False, 20),
                (1, True, 3),
                (1, True, 30),
            ],
        ),
        (
            "SELECT id FROM people WHERE id > (SELECT avg(id) FROM people)",
            [(0, True, 2), (1, False, 2), (1, True, 3)],
        ),
        ("SELECT DISTINCT name FROM people", [(0, True, "ann"), (0, True, "bob")]),
    ],
    ids=[
        "appended",
        "aggregated",
        "ranked",
        "count-distinct",
        "top",
        "union",
        "subquery",
        "distinct",
    ],
)
def test_adhoc_sql_emits_expected_changelog(run, topic, statement, expected):
    for batch in (FIRST_BATCH, SECOND_BATCH):
        topic.add(batch)
        sql.start_adhoc_sql(
            topic.stream, run, statement, recompute=True
        ).awaitTermination()
    assert_same_rows(
        [(row[-1], *row[:-1]) for row in run.log("changes").read().collect()], expected
    )


@pytest.mark.parametrize(
    ("having", "later"),
    [
        ("", [(False, None, 1, 1), (True, None, 2, 1)]),
        ("HAVING count(*) = 1", [(False, None, 1, 1)]),
    ],
    ids=["updated", "vanished"],
)
def test_group_by_retracts_rows_with_null_key(run, topic, having, later):
    statement = (
        f"SELECT nullif(name, 'ann') AS who, count(*) FROM people GROUP BY who {having}"
    )
    for batch in (FIRST_BATCH, SECOND_BATCH):
        topic.add(batch)
        sql.start_adhoc_sql(topic.stream, run, statement).awaitTermination()
    assert_same_rows(
        run.log("changes").read(), [(True, None, 1, 0), (True, "bob", 1, 0), *later]
    )
    assert not run.log("results").has(0)


@pytest.mark.parametrize(
    "deliveries",
    [[FIRST_BATCH + SECOND_BATCH], [FIRST_BATCH[:1], FIRST_BATCH[1:], SECOND_BATCH]],
    ids=["one", "three"],
)
def test_self_join_requires_recompute_and_is_independent_of_batching(
    run, topic, deliveries
):
    with pytest.raises(ValueError, match="recompute"):
        sql.start_adhoc_sql(topic.stream, run, SELF_JOIN_SQL)
    for batch in deliveries:
        topic.add(batch)
        sql.start_adhoc_sql(
            topic.stream, run, SELF_JOIN_SQL, recompute=True
        ).awaitTermination()
    assert_same_rows(
        run.log("changes").read().drop("batch"),
        [(True, 1, 2), (True, 1, 3), (True, 2, 3)],
    )


def test_changelog_replay_matches_batch_query(spark, one_or_several_files, large_plans):
    data_dir = one_or_several_files
    row_counts = Counter()
    for _, is_add, *row in to_sorted_tuples(queries.adhoc_sql_stream(spark, data_dir)):
        row_counts[tuple(row)] += 1 if is_add else -1
        assert row_counts[tuple(row)] >= 0
    assert_same_rows(
        row_counts.elements(),
        run_duckdb(data_dir, f"WITH {PEOPLE_CTES} {queries.NAME_SUMMARY}"),
    )


def test_writes_raw_retract_append_and_quarantine_outputs(run, topic):
    statement = "SELECT name, id FROM people WHERE id > 1 AND name <> 'Exchange'"
    for batch in (FIRST_BATCH, SECOND_BATCH):
        topic.add(batch)
        sql.start_people_sql(topic.stream, run, "people", statement).awaitTermination()
    outputs = {name: run.log(name).read() for name in ("raw", "retract", "append")}
    assert [dict(df.dtypes)["id"] for df in outputs.values()] == [
        "int",
        "int",
        "bigint",
    ]
    assert_same_rows(outputs["raw"].select("id"), [(1,), (2,), (3,)])
    assert_same_rows(outputs["retract"], [(True, "bob", 2, 0), (True, "ann", 3, 1)])
    assert_same_rows(
        run.log("quarantine").read().select("value", "error"),
        [(b"short", "too_few_fields")],
    )


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT name, count(*) FROM people GROUP BY name",
        "SELECT DISTINCT name FROM people",
        "SELECT * FROM people LIMIT 3",
        "SELECT id FROM range(3)",
        SELF_JOIN_SQL,
        "SELECT id FROM people WHERE id > (SELECT avg(id) FROM people)",
    ],
)
def test_rejects_queries_that_are_not_append_only(run, topic, statement):
    with pytest.raises(ValueError, match="cannot be appended"):
        sql.start_people_sql(topic.stream, run, "people", statement)


def test_strict_mode_fails_on_malformed_message(run, topic):
    topic.add(FIRST_BATCH)
    with pytest.raises(StreamingQueryException, match="too_few_fields"):
        sql.start_people_sql(
            topic.stream, run, "people", strict=True
        ).awaitTermination()


def test_topic_reader_saves_offsets_and_ignores_later_commits(spark, run, topic):
    for batch, committed_offset in (
        (FIRST_BATCH, 1),
        ([*SECOND_BATCH, make_message(7, None, partition=1)], 99),
    ):
        topic.add(batch)
        commits_df = table(
            spark, [(1, "test", "people", 0, committed_offset, None)], "group_offsets"
        )
        messages.start_topic_reader(
            topic.stream, run, commits_df, "people", "test"
        ).awaitTermination()
    assert_same_rows(
        messages.read_text_messages(run).select("partition_no", "msg_offset"),
        [(0, 1), (0, 2), (0, 3), (1, 7)],
    )
    assert_same_rows(
        messages.get_offsets_table(run).read(), [("people", 0, 4), ("people", 1, 8)]
    )
