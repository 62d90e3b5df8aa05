"""Generators for small raw tables with many ties, nulls, duplicates and hot keys.

All data is synthetic, including the malformed payloads and person records. Values are
sampled from short lists so that otherwise rare collisions occur frequently.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    "",
    "a",
    "A",
    "30",
    "100",
    "9",
    "1.50",
    "1.5",
    "-2",
    "\N{FULLWIDTH TILDE}",
    "\N{DOOR}",
]
SOURCES = ["hot", "hot", "hot", "Hot", "", "4017"]
KEYS = ["k0", "k0", "k0", "k1", "k2", "k3", "K3", "k4", "k5", "k6", "k7", ""]
TABLES = [
    ("fleet", "devices"),
    ("fleet", "work_orders"),
    ("fleet", "sites"),
    ("Fleet", "devices"),
    ("", "007"),
]
START = datetime(2024, 3, 7)


def _random_timestamp(rng):
    """Return a timestamp in a four-day range, usually on a ten-minute mark where windows close."""
    offset = timedelta(
        hours=rng.randrange(96),
        minutes=rng.choice([0, 0, 10]),
        microseconds=rng.choice([0, 0, -1]),
    )
    return START + offset


def _random_unique_stamps(rng, count):
    return rng.sample(range(-100, 900), count)


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 2)


def _random_scalar(rng):
    text = json.dumps(rng.choice(TEXTS), ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [
            text,
            text,
            "30",
            "100",
            "9",
            "1.50",
            "-2",
            str(rng.randrange(9999)),
            "true",
            "null",
            "[1, 2]",
        ]
    )


def _random_payload(rng, **fields):
    if rng.random() < 0.1:
        return rng.choice(
            [None, "", "{}", "[]", '{"source":"hot"', '{"source":"hot"} x']
        )
    sampled_fields = [
        f'"{name}":{rng.choice(["", " "])}{token}'
        for name, token in fields.items()
        if rng.random() < 0.85
    ]
    return "{" + ",".join(rng.choice([[], [], ['"x":0']]) + sampled_fields) + "}"


def record_messages(rng):
    def make_row(seq):
        source = rng.choice([*map(json.dumps, SOURCES), "4017", "null"])
        value = _random_payload(
            rng,
            source=source,
            device=json.dumps(rng.choice(KEYS)),
            x=_random_scalar(rng),
            y=_random_scalar(rng),
        )
        arrived_at = _random_timestamp(rng)
        sent_at = rng.choice(
            [None, arrived_at - timedelta(minutes=rng.choice([-60, 0, 11, 70, 5000]))]
        )
        offset = rng.choice(
            [rng.randrange(-5, 140), rng.randrange(-5, 140), 2**40 + rng.randrange(70)]
        )
        return (
            seq,
            rng.choice([0, 0, 1, -1]),
            offset,
            rng.choice([None, "key"]),
            value,
            sent_at,
            arrived_at,
        )

    return [make_row(seq) for seq in _random_unique_stamps(rng, 600)]


def rule_changes(rng):
    def make_rule():
        operator = rng.choice([0, 1, 1, 1, 2, 2, 3, 3] * 2 + [9, None])
        parameter = rng.choice(["x", "x", "x", "y", "z", None])
        fields = (
            rng.choice([*range(-1, 11), None]),
            rng.choice([*SOURCES, None]),
            parameter,
            operator,
        )
        return None if rng.random() < 0.03 else (*fields, rng.choice([*TEXTS, None]))

    def make_row(seq):
        # Deletes dominate early so that many records pass, then stop so that rules accumulate.
        op = rng.choice(
            ["c", "r", "u", "u", "t", None] + ["d"] * (14 if seq < 700 else 0)
        )
        table = rng.choice(
            [("app", "rules")] * 20 + [("app", "rules_draft"), ("APP", "rules"), None]
        )
        source = table and (*table, "changelog.1", 4, 0)
        arrived_at = _random_timestamp(rng)
        return (
            seq,
            op,
            make_rule(),
            make_rule(),
            source,
            rng.choice([None, arrived_at, _random_timestamp(rng)]),
            arrived_at,
        )

    return [make_row(seq) for seq in _random_unique_stamps(rng, 500)]


def person_messages(rng):
    def make_row(topic, partition, offset):
        alias = rng.choice(["", "", "a", f"alias{rng.randrange(120)}"])
        person_id = rng.choice(
            [
                "0",
                "0",
                "+0",
                "007",
                "-3",
                str(rng.randrange(60)),
                str(rng.randrange(60)),
                "x",
                "",
            ]
        )
        value = (
            rng.choice([b"ann", b"ann", b"", b"caf\xe9"])
            + f",{alias},{person_id}".encode()
        )
        return (
            offset,
            topic,
            partition,
            rng.choice([None, b"\xff"]),
            rng.choice([value] * 20 + [None]),
            _random_timestamp(rng),
        )

    topic_partitions = [
        (topic, partition) for topic in ("people", "People") for partition in range(3)
    ]
    return _with_duplicates(
        rng,
        [
            make_row(*topic_partition, offset)
            for topic_partition in topic_partitions
            for offset in rng.sample(range(-3, 140), 50)
        ],
    )


def group_offsets(rng):
    def make_row(seq):
        group_topic_partition = (
            rng.choice(["test", "Test", "audit"]),
            rng.choice(["people", "People", "gone"]),
            rng.randrange(1, 4),
        )
        return (
            seq,
            *group_topic_partition,
            rng.choice([None, 0, 64, 65, 999]),
            _random_timestamp(rng),
        )

    return [make_row(seq) for seq in _random_unique_stamps(rng, 40)]


def sensor_lines(rng):
    def make_row(seq):
        hours = rng.randrange(96)
        event_time = rng.choice(
            [1_709_769_600 + 3600 * hours + rng.choice([0, 0, 1])] * 30
            + [0, -1, 4_102_444_800, "x"]
        )
        temperature = rng.choice(
            [
                0.0,
                -0.0,
                10,
                "10.0f",
                10.5,
                round(rng.gauss(5, 9), 1),
                "NaN",
                "Infinity",
                "inf",
                "",
            ]
        )
        name = rng.choice(["k0", "k0", "k0", "k1", "k2", "K3", "", "unknown"])
        return (
            seq,
            f"{name},{event_time},{temperature}",
            START + timedelta(hours=hours, minutes=rng.choice([0, 69, 70, 900])),
        )

    return [make_row(seq) for seq in _random_unique_stamps(rng, 900)]


def text_lines(rng):
    words = ["the"] * 6 + [
        "",
        "a,1)",
        "\N{BYTE ORDER MARK}b",
        "c\td",
        '"',
        "\N{LINE SEPARATOR}",
        *TEXTS,
    ]

    def make_row(seq):
        line = " ".join(rng.choices(words, k=rng.randrange(7)))
        return (
            seq,
            rng.choice(["a.txt", "a.txt", "A.txt", ""]),
            line,
            _random_timestamp(rng),
        )

    return [(-999, "a.txt", "\N{BYTE ORDER MARK}first", START)] + [
        make_row(seq) for seq in _random_unique_stamps(rng, 300)
    ]


def _random_row_image(rng):
    key, status = (
        json.dumps(rng.choice(values))
        for values in (KEYS + ["absent"], ["open", "done", None])
    )
    cost = rng.choice(
        ['"1.50"', "-2", "1.505", '"n/a"', "999999999999.99", "1000000000000"]
    )
    if rng.random() < 0.3:
        return '{"status":"open"}'
    return _random_payload(
        rng,
        device=key,
        parent=key,
        site=key,
        status=status,
        cost=cost,
        priority=_random_scalar(rng),
    )


def _random_log_position(rng):
    return (
        f"changelog.{rng.choice([999_989, 999_990, 999_999, 1_000_000])}",
        rng.choice([4, 119, 120, 121, 2**33]),
    )


def db_snapshot(rng):
    def make_row(db, table, key):
        position = rng.choice(
            [
                ("changelog.999999", 120),
                ("changelog.999999", 121),
                ("changelog.1000000", 4),
            ]
        )
        return key, db, table, _random_row_image(rng) or "", *position, START

    return _with_duplicates(
        rng,
        [
            make_row(*table, key)
            for table in TABLES[:4]
            for key in [*rng.sample(KEYS[2:], 6), "idle"]
        ],
    )


def db_changes(rng):
    def make_row(log_file, log_pos, log_row):
        qualified_key = *rng.choice(TABLES), rng.choice([*KEYS, None])
        op = rng.choice("cruuuuddt")
        txn = rng.choice([None, rng.randrange(600), rng.randrange(600)])
        return (
            log_pos,
            log_file,
            log_row,
            txn,
            *qualified_key,
            op,
            _random_row_image(rng),
            _random_row_image(rng),
            _random_timestamp(rng),
            _random_timestamp(rng),
        )

    positions = sorted(
        {(*_random_log_position(rng), rng.randrange(70)) for _ in range(450)}
    )
    return _with_duplicates(
        rng, [make_row(*position) for position in rng.sample(positions, len(positions))]
    )


def change_messages(rng):
    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.04 else default

    def serialize(body):
        body = rng.choice(
            [
                body,
                body,
                {
                    "schema": None,
                    "payload": maybe_edge_case(body, json.dumps(body), None),
                },
            ]
        )
        text = json.dumps(
            body, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        ).replace("6.5", "6.50")
        return maybe_edge_case(text, None, text[:-1], "[]", "{}")

    def make_transaction_id():
        return maybe_edge_case(
            rng.choice([0, str(rng.randrange(70)), rng.randrange(70)]),
            None,
            "x",
            -1,
            "007",
        )

    def make_envelope():
        source = {
            "db": maybe_edge_case("d", None),
            "table": rng.choice(TEXTS),
            "file": maybe_edge_case("log.9", "log.09", "log", 7.5),
        }
        source |= {
            "pos": maybe_edge_case(4, "4", 4.0, 10**18),
            "row": maybe_edge_case(rng.randrange(6), 2**31),
        }
        source["ts_ms"] = maybe_edge_case(9, 10**17)
        before, after = (
            maybe_edge_case({"cost": 6.5, "note": "a b"}, None, "{}") for _ in range(2)
        )
        change = {
            "op": maybe_edge_case(rng.choice("crudt"), None, "x"),
            "before": before,
            "after": after,
        }
        change["source"] = maybe_edge_case(source, json.dumps(source))
        return change | {
            "transaction": maybe_edge_case({"id": make_transaction_id()}, 1)
        }

    def make_row(offset):
        txn_marker = {
            "status": maybe_edge_case("END", "BEGIN"),
            "id": make_transaction_id(),
        }
        txn_marker["event_count"] = maybe_edge_case(rng.randrange(5), "x")
        key = maybe_edge_case(
            rng.choice([{"code": "a b"}, {"bin": "a b", "sku": 6.5}, {"id": [1, 2]}]),
            {"id": None},
        )
        value = serialize(txn_marker if rng.random() < 0.15 else make_envelope())
        return (
            offset,
            rng.randrange(3),
            serialize(key),
            value,
            START + timedelta(hours=rng.randrange(30)),
        )

    return _with_duplicates(
        rng, [make_row(offset) for offset in _random_unique_stamps(rng, 700)]
    )


def write_edge_case_tables(output_dir, seed=0):
    feed_generators = (
        record_messages,
        rule_changes,
        person_messages,
        group_offsets,
        sensor_lines,
        text_lines,
    )
    for generate_rows in (*feed_generators, db_snapshot, db_changes, change_messages):
        rows = generate_rows(random.Random(f"{generate_rows.__name__}-{seed}"))
        pq.write_table(
            arrow_table(rows, generate_rows.__name__),
            Path(output_dir, f"{generate_rows.__name__}.parquet"),
        )
