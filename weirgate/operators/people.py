"""Parsing, alias history and identity resolution for person messages of the form ``name,alias,id``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from weirgate.functions.binding import once
from weirgate.functions.numbers import INTEGER_PATTERN, cast_if_matches
from weirgate.functions.text import split_comma_fields, decode_utf8
from weirgate.operators.errors import filter_valid, fail_on_error
from weirgate.plans.graphs import group_by_shared_items
from weirgate.plans.ordered import (
    next_row,
    group_sum,
    previous_row,
    row_number,
    with_window_measures,
)
from weirgate.plans.workspace import materialize

MESSAGE_ID = ["topic", "partition_no", "msg_offset"]
MESSAGE_ORDER = ["sent_at", *MESSAGE_ID]


def parse_people(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``name``, ``alias`` and ``id`` to each message, or an ``error`` if it cannot be parsed.

    Quoting is not supported, whitespace is not trimmed, and fields after the third are ignored.
    """
    tokenized = messages.withColumn(
        "_fields", once(split_comma_fields(decode_utf8(col("value")), 3))
    )
    with_id = tokenized.withColumn(
        "_id", once(cast_if_matches(get("_fields", 2), INTEGER_PATTERN, "int"))
    )
    parsed = with_id.selectExpr(
        *messages.columns,
        "if(_id IS NULL, NULL, _fields[0]) AS name",
        "if(_id IS NULL, NULL, _fields[1]) AS alias",
        "_id AS id",
        """CASE WHEN _fields IS NULL THEN 'null_value'
                WHEN size(_fields) < 3 THEN 'too_few_fields'
                WHEN _id IS NULL THEN 'bad_id' END AS error""",
    )
    return fail_on_error(parsed, *MESSAGE_ID) if strict else parsed


def alias_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per id, with one version for each run of messages with the same name and alias."""
    people = (
        filter_valid(parse_people(messages))
        .select("id", "name", "alias", *MESSAGE_ORDER)
        .distinct()
    )
    numbered = with_window_measures(
        people,
        ["id"],
        MESSAGE_ORDER,
        place=row_number(),
        total=group_sum(lit(1)),
        prior=previous_row("name", "alias"),
    )
    versions = numbered.filter("NOT prior <=> struct(name, alias)").drop(
        "prior", *MESSAGE_ID
    )
    return with_window_measures(
        versions,
        ["id"],
        ["place"],
        version=row_number(),
        next=next_row("sent_at", "place"),
    ).selectExpr(
        "id",
        "version",
        "name",
        "alias",
        "sent_at AS valid_from",
        "next.sent_at AS valid_to",
        "coalesce(next.place, total + 1) - place AS messages",
    )


def find_identity_groups(messages: DataFrame) -> DataFrame:
    """Group ids into connected components linked by shared non-empty aliases."""
    aliases = (
        filter_valid(parse_people(messages))
        .selectExpr("id", "nullif(alias, '') AS alias")
        .distinct()
    )
    return group_by_shared_items(materialize(aliases), "id", ["alias"])
