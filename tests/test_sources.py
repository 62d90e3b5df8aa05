"""Tests that Kafka and JDBC sources map to the raw table schemas, using synthetic messages."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, table
from weirgate.cli import build_parser, kafka_options
from weirgate.jobs.snapshot import to_snapshot
from weirgate.operators.changelog import TableName
from weirgate.operators.rules import decode_changes
from weirgate.sources import jdbc, kafka
from weirgate.sources.tables import SCHEMAS

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
CONTACTS = TableName("crm", "contacts")
NOON = datetime(2024, 3, 4, 12)
COMMIT_TIME = datetime(1970, 1, 1, 0, 0, 1)
ROW_IMAGE = '{"id":7,"source":"a","parameter":"v","operator":2,"value":"x","cost":1.50}'
SOURCE_METADATA = '{"db":"app","table":"rules","file":"log.12","pos":4,"row":1,"ts_ms":1000,"gtid":null}'
ENVELOPE = f'{{"before":null,"after":{ROW_IMAGE},"source":{SOURCE_METADATA},"op":"c"}}'


def topic(spark, *values):
    rows = [
        (b'{"id":7}', value, "t", 3, offset, NOON.replace(tzinfo=UTC))
        for offset, value in enumerate(values)
    ]
    return table(spark, rows, KAFKA_SCHEMA)


def assert_matches_raw_table(df, table_name, expected):
    assert (
        df.schema.simpleString()
        == StructType.fromDDL(SCHEMAS[table_name]).simpleString()
    )
    assert_same_rows(df, table(df.sparkSession, expected, table_name))


def test_person_messages(spark):
    expected = (0, "t", 3, b'{"id":7}', b"a,b,1", NOON)
    assert_matches_raw_table(
        kafka.as_person_messages(topic(spark, b"a,b,1")), "person_messages", [expected]
    )


def test_record_messages(spark):
    expected = (3, 3, 0, '{"id":7}', "\N{REPLACEMENT CHARACTER}", NOON, NOON)
    assert_matches_raw_table(
        kafka.as_record_messages(topic(spark, b"\xff")), "record_messages", [expected]
    )


def test_rule_changes(spark):
    expected = (
        0,
        "c",
        None,
        (7, "a", "v", 2, "x"),
        ("app", "rules", "log.12", 4, 1),
        COMMIT_TIME,
        NOON,
    )
    assert_matches_raw_table(
        kafka.as_rule_changes(topic(spark, ENVELOPE.encode())).drop("unreadable"),
        "rule_changes",
        [expected],
    )


def test_messages_with_same_timestamp_get_distinct_seq(spark):
    assert (
        kafka.as_record_messages(topic(spark, b"a", b"b"))
        .select("seq")
        .distinct()
        .count()
        == 2
    )


def test_decodes_wrapped_envelopes_and_reports_malformed_ones(spark):
    values = [
        f'{{"schema":{{}},"payload":{ENVELOPE}}}',
        ENVELOPE[:-9],
        '{"op":"c"}',
        '{"ts_ms":1}',
    ]
    messages = topic(spark, *[value.encode() for value in values], None)
    decoded = decode_changes(kafka.as_rule_changes(messages)).select(
        "seq", "id", "error"
    )
    assert_same_rows(
        decoded, [(0, 7, None), (1, None, "not_object"), (2, None, "bad_source")]
    )
    for strict_df in (
        decode_changes(kafka.as_rule_changes(messages), strict=True),
        kafka.as_db_changes(messages),
    ):
        with pytest.raises(SparkRuntimeException, match="bad input"):
            strict_df.collect()


def test_kafka_options_set_starting_offsets_and_batch_limit():
    source = "kafka://broker.example:9092/people"
    required_args = [
        f"--{name}={source}"
        for name in ("source", "topic", "commits", "output", "checkpoint")
    ]
    optional_args = [
        "--group=audit",
        "--partitions=3",
        "--kafka-option=kafka.sasl.mechanism=PLAIN",
    ]
    assert kafka_options(
        build_parser().parse_args(["read-topic", *required_args, *optional_args]),
        source,
        {1: 70},
    ) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "people",
        "groupIdPrefix": "audit",
        "startingOffsets": '{"people": {"0": -2, "1": 70, "2": -2}}',
        "maxOffsetsPerTrigger": "1000000",
        "kafka.sasl.mechanism": "PLAIN",
    }


def test_db_changes_preserve_raw_row_images(spark):
    expected = (
        4,
        "log.12",
        1,
        None,
        "app",
        "rules",
        "7",
        "c",
        None,
        ROW_IMAGE,
        COMMIT_TIME,
        NOON,
    )
    assert_matches_raw_table(
        kafka.as_db_changes(topic(spark, ENVELOPE.encode(), None)),
        "db_changes",
        [expected],
    )


def test_table_snapshot(spark):
    snapshot = to_snapshot(
        table(spark, [(1, None)], "id int, name string"), CONTACTS, ["id"], "log.3", 9
    )
    assert (
        snapshot.schema.simpleString()
        == StructType.fromDDL(SCHEMAS["db_snapshot"]).simpleString()
    )
    assert_same_rows(
        snapshot.drop("taken_at"),
        [("1", "crm", "contacts", '{"id":1,"name":null}', "log.3", 9)],
    )


def test_snapshot_supports_any_primary_key_and_preserves_values(spark):
    timestamp = NOON.replace(microsecond=1)
    schema = "`a.b` int, note string, ratio double, at timestamp_ntz, zoned timestamp"
    df = table(
        spark,
        [(None, "two\nlines", float("nan"), timestamp, timestamp.replace(tzinfo=UTC))],
        schema,
    )
    expected_keys = {
        (): None,
        ("a.b", "ratio"): '{"a.b":null,"ratio":"NaN"}',
        ("at",): timestamp.isoformat(),
    }
    for key_columns, row_key in expected_keys.items():
        actual = to_snapshot(df, CONTACTS, key_columns, "log.3", 9).first()
        assert actual.row_key == row_key
    expected_timestamps = {
        "at": timestamp.isoformat(),
        "zoned": f"{timestamp.isoformat()}Z",
    }
    assert json.loads(actual.image) == {
        "a.b": None,
        "note": "two\nlines",
        "ratio": "NaN",
        **expected_timestamps,
    }


def test_jdbc_primary_keys_and_hash_predicates(spark):
    catalog = [
        ("d", "items", 2, "line"),
        ("d", "items", 1, "order"),
        ("d", "log", None, None),
    ]
    schema = "db_name string, table_name string, place int, key_column string"
    assert jdbc.parse_primary_keys(table(spark, catalog, schema)) == {
        ("d", "items"): ["order", "line"],
        ("d", "log"): [],
    }
    df = spark.range(50).selectExpr("nullif(string(id), '7') AS `order`")
    assert (
        sum(
            df.filter(predicate).count()
            for predicate in jdbc.build_hash_predicates(["order"], 3)
        )
        == 50
    )
