"""Test JSON field extraction against Python's JSON parser, on hand-picked and generated payloads."""

import json
import random
import re

from pyspark.sql.functions import col

from tests.support import table
from weirgate.functions.json_fields import (
    field_text,
    field_texts,
    unchecked_field_text,
    render_fields,
    typed_fields,
)

EMOJI = "\N{DOOR}"
ESCAPED_EMOJI = json.dumps(EMOJI)
ESCAPED_A = '"\\' + 'u0061"'

VALID_PAYLOADS = [
    "{}",
    ' \t{ "a" : 1.50 ,\n"b":0.0001, "c":-0, "d":12345678.5, "e":1E+3 }\r\n',
    '{"n":1,"s":"1","t":true,"q":"true","z":null,"w":"null","e":"","c":":","d":"1:","l":"[1]"}',
    '{"a":"", "":"b", "c":"x,y}", "d":" "}',
    '{"a":1,"b":2,"a":3}',
    '{"a":1,"a":null}',
    '{"a":1,' + ESCAPED_A + ":2}",
    r'{"a\"b":"c\\","d\/":"line\nbreak \"1.50\": 2","it' + "'s\":\"o'clock\\\\'\"}",
    '{"raw":"' + EMOJI + '","escaped":' + ESCAPED_EMOJI + "}",
    '{"nested":[ "'
    + EMOJI
    + '", '
    + ESCAPED_EMOJI
    + r', {"k\n" : [1.50, "a b\/", null, true], "k\n": ":"} ]}',
    '{"deep":' + "[ " * 200 + "1.0" + " ]" * 200 + "}",
    '{"end":0,"objects":[],"broken":"x"}',
    '{"long":"' + "ab\\n" * 20_000 + '","many":[' + ",".join(["1.0"] * 20_000) + "]}",
    "{" + ",".join(f'"k{i}":{i}' for i in range(3000)) + "}",
]

# Synthetic payloads that are intentionally invalid.
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "1",
    '"a"',
    "[]",
    '[{"a":1}]',
    "{",
    '{"a":1',
    '{"a":"b',
    '{"a"}',
    '{"a":}',
    "{,}",
    '{"a":1,}',
    '{"a":[1,]}',
    '{"a":1} x',
    '{"a":1}{"b":2}',
    '{"a":1},{"b":2}',
    '{"a":1},{"end":0}]}',
    '{"a":1}}',
    "{'a':1}",
    "{a:1}",
    "{1:2}",
    '{"a":01}',
    '{"a":1.}',
    '{"a":.5}',
    '{"a":+1}',
    '{"a":-}',
    '{"a":1e}',
    '{"a":1 2}',
    '{"a":NaN}',
    '{"a":-Infinity}',
    '{"a":tru}',
    '{"a":True}',
    r'{"a":"\x"}',
    r'{"a":"x\q,"b":1}',
    '{"a":"tab\there"}',
    '{"a":1/**/}',
    "\N{BYTE ORDER MARK}{}",
    "\N{NO-BREAK SPACE}{}",
    '{"a":[1}]}',
    '{"a":1}\n,',
    '{"a"\f:1}',
]


def _reject_constant(constant):
    raise ValueError(constant)


def expected_fields(payload):
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    try:
        if not isinstance(decoder.decode(payload or ""), dict):
            return None
    except ValueError:
        return None
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    fields, rest = {}, payload.lstrip()[1:].lstrip()
    while rest[0] != "}":
        name, end = decoder.raw_decode(rest)
        rest = rest[end:].lstrip()[1:].lstrip()
        value, end = decoder.raw_decode(rest)
        minified = re.sub(r'("(?:[^"\\]|\\.)*")|\s', r"\1", rest[:end])
        fields[name] = (
            json_types.get(type(value), "number"),
            value if value is None or isinstance(value, str) else minified,
        )
        rest = rest[end:].lstrip().removeprefix(",").lstrip()
    return fields


def assert_fields_match(spark, payloads):
    df = table(spark, [(payload,) for payload in payloads], "value string")
    for row in df.withColumns(
        {"texts": field_texts("value"), "typed": typed_fields("value")}
    ).collect():
        expected = expected_fields(row.value)
        assert row.typed == expected, row.value
        assert row.texts == (
            expected and {name: text for name, (_, text) in expected.items()}
        ), row.value


def test_valid_payloads_preserve_field_text(spark):
    assert all(expected_fields(payload) is not None for payload in VALID_PAYLOADS)
    assert_fields_match(spark, VALID_PAYLOADS)


def test_invalid_payloads_return_null(spark):
    assert all(expected_fields(payload) is None for payload in INVALID_PAYLOADS)
    assert_fields_match(spark, INVALID_PAYLOADS)


def test_fuzzed_payloads_match_python_parser(spark):
    """Check randomly generated payloads and an intentionally corrupted copy of each."""
    rng = random.Random(7)
    fragments = [
        "a",
        "b",
        " ",
        ":",
        ",",
        "}",
        "[",
        "1",
        "-",
        "'",
        "é",
        EMOJI,
        r"\"",
        "\\\\",
        r"\n",
        ESCAPED_A[1:-1],
    ]

    def gen_string():
        return '"' + "".join(rng.choices(fragments, k=rng.choice([0, 1, 1, 3]))) + '"'

    def gen_space():
        return rng.choice([""] * 8 + [" ", "\n\t"])

    def gen_object(depth):
        return (
            "{"
            + ",".join(
                f"{gen_space()}{gen_string()}{gen_space()}:{gen_space()}{gen_value(depth)}"
                for _ in range(rng.randrange(4))
            )
            + "}"
        )

    def gen_value(depth):
        kind = rng.randrange(6 if depth else 4)
        if kind < 4:
            return (
                gen_string()
                if kind < 2
                else rng.choice(["0", "-1.50", "2e-3", "10", "true", "false", "null"])
            )
        items = ",".join(
            gen_space() + gen_value(depth - 1) for _ in range(rng.randrange(3))
        )
        return gen_object(depth - 1) if kind == 4 else f"[{items}]"

    def corrupt(payload):
        pos = rng.randrange(len(payload))
        return (
            payload[:pos]
            + rng.choice(["", *'"\\,:{}[]0 '])
            + payload[pos + rng.randrange(2) :]
        )

    payloads = [gen_object(2) for _ in range(2000)]
    assert_fields_match(spark, payloads + [corrupt(payload) for payload in payloads])


def test_render_fields_sorts_keys_and_omits_quotes(spark):
    df = table(
        spark, [('{"b":"x, y","a":null,"B":[1, 2]}',), ("{}",), ("[]",)], "value string"
    )
    rendered_df = df.select(field_texts("value").alias("fields")).select(
        render_fields(col("fields"))
    )
    assert [row[0] for row in rendered_df.collect()] == [
        "{B=[1,2], a=null, b=x, y}",
        "{}",
        None,
    ]


def test_single_field_extraction_matches_full_parse(spark):
    edge_cases = [
        '{"b":"a","a":"x"}',
        '{"a":"x","b":{"a":"y"}}',
        '{"b":{"a":"y"}}',
        '{"a":"x","a":"y"}',
        '{"a":"x"',
        None,
    ]
    df = table(
        spark,
        [(payload,) for payload in [*VALID_PAYLOADS, *edge_cases, '{"b":1, "a":"x"}']],
        "value string",
    )
    results = df.select(
        field_texts("value")["a"],
        field_text("value", "a"),
        unchecked_field_text("value", "a"),
    ).collect()
    assert all(
        expected == checked and expected in (None, unchecked)
        for expected, checked, unchecked in results
    )
