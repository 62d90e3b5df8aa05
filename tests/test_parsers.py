"""Test word splitting and the person and sensor parsers on inputs where Spark's defaults would differ."""

import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tests.support import assert_same_rows, table
from weirgate.functions.text import split_words
from weirgate.operators.people import parse_people
from weirgate.operators.records import unpack_fields
from weirgate.operators.sensors import parse_sensors

WORD_CASES = {
    "a  b": ["a", "", "b"],
    " a": ["", "a"],
    "a  ": ["a"],
    "": [""],
    "  ": [],
    "a\tb\t": ["a\tb\t"],
    "A a a,": ["A", "a", "a,"],
    "a\N{NO-BREAK SPACE}b": ["a\N{NO-BREAK SPACE}b"],
}

# Synthetic person messages; some intentionally contain invalid UTF-8.
PERSON_CASES = {
    b"ann,a,1": ("ann", "a", 1),
    b"bob,b,-2,extra,more": ("bob", "b", -2),
    b",,+3": ("", "", 3),
    b"al,a,0000000000000000000007,,": ("al", "a", 7),
    b"mi,m,-2147483648": ("mi", "m", -2147483648),
    b"caf\xe9,\xe2\x82,4": (
        "caf\N{REPLACEMENT CHARACTER}",
        "\N{REPLACEMENT CHARACTER}",
        4,
    ),
    b"\xff\xfe,\xf0\x9f\x98,5": (
        "\N{REPLACEMENT CHARACTER}" * 2,
        "\N{REPLACEMENT CHARACTER}",
        5,
    ),
    None: "null_value",
    b"": "too_few_fields",
    b"cy,c": "too_few_fields",
    b"cy,c,,": "too_few_fields",
    b"cy,c,,x": "bad_id",
    b"di,d, 4": "bad_id",
    b"di,d,4\n": "bad_id",
    b"di,d,4.0": "bad_id",
    b"ed,e,2147483648": "bad_id",
    b'"f,g",h,5': "bad_id",
    "gi,g,\N{ARABIC-INDIC DIGIT THREE}".encode(): "bad_id",
}

SENSOR_CASES = {
    "sensor-1,1618128710,28.1": ("sensor-1", 1618128710, 28.1),
    "s,1,2.5,extra": ("s", 1, 2.5),
    ",-1,\t 2.5\x01": ("", -1, 2.5),
    "s,+1,5.": ("s", 1, 5.0),
    "s,1,-.5e1f": ("s", 1, -5.0),
    "s,1,0.1F": ("s", 1, 0.1),
    "s,1,1e999": ("s", 1, math.inf),
    "s,1,-Infinity": ("s", 1, -math.inf),
    "s,1,+NaN": ("s", 1, math.nan),
    "s,9223372036854775807,1D": ("s", 2**63 - 1, 1.0),
    "": "too_few_fields",
    "s,1,,": "too_few_fields",
    "s, 1,2.5": "bad_time",
    "s,9223372036854775808,x": "bad_time",
    "s,1,inf": "bad_temperature",
    "s,1,nan": "bad_temperature",
    "s,1,NaNd": "bad_temperature",
    "s,1,.": "bad_temperature",
    "s,1,0x1p3": "bad_temperature",
    "s,1,,x": "bad_temperature",
}


def expected_rows(cases):
    return [
        (
            (index, None, None, None, result)
            if isinstance(result, str)
            else (index, *result, None)
        )
        for index, result in enumerate(cases.values())
    ]


def person_messages(spark, values):
    rows = [("people", 0, offset, value) for offset, value in enumerate(values)]
    return table(
        spark, rows, "topic string, partition_no int, msg_offset bigint, value binary"
    )


def numbered_lines(spark, values):
    return table(spark, list(enumerate(values)), "seq bigint, value string")


def test_split_words(spark):
    lines_df = numbered_lines(spark, WORD_CASES)
    assert (
        dict(lines_df.select("value", split_words(col("value"))).collect())
        == WORD_CASES
    )


def test_parse_people(spark):
    parsed_df = parse_people(person_messages(spark, PERSON_CASES))
    assert_same_rows(
        parsed_df.select("msg_offset", "name", "alias", "id", "error"),
        expected_rows(PERSON_CASES),
    )


def test_parse_sensors(spark):
    assert_same_rows(
        parse_sensors(numbered_lines(spark, SENSOR_CASES)).drop("value"),
        expected_rows(SENSOR_CASES),
    )


@pytest.mark.parametrize(
    ("parse", "build", "good", "bad", "reason"),
    [
        (parse_people, person_messages, b"a,b,1", b"a,b,c", "bad_id"),
        (parse_sensors, numbered_lines, "s,1,2", "s,1", "too_few_fields"),
        (unpack_fields, numbered_lines, '{"a":1}', "[1]", "not_object"),
    ],
)
def test_strict_mode_fails_even_if_no_column_is_read(
    spark, parse, build, good, bad, reason
):
    assert parse(build(spark, [good]), strict=True).count() == 1
    with pytest.raises(SparkRuntimeException, match=reason):
        parse(build(spark, [good, bad]), strict=True).count()
