"""PII detection: find email addresses, IP addresses, card numbers and phone numbers, with their text offsets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from weirgate.functions.binding import let
from weirgate.llm.arrays import prefix_scan


@dataclass(frozen=True)
class EntityType:
    """A PII entity type. ``pattern`` is a Java regular expression that must not match the empty string."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda _: lit(True)
    canonical: Callable[[Column], Column] = lower
    """Normalizes a matched value so that mentions of the same entity compare equal."""
    needs: str = ""
    """A substring required for any match, used as a prefilter to skip the regex."""


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]", "")


def _is_ip_address(found: Column) -> Column:
    return forall(
        split(found, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_phone(found: Column) -> Column:
    return length(_extract_digits(found)).between(9, 15)


def _is_card(found: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(found)), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(found)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


# Possessive quantifiers and lookbehinds prevent quadratic time and deep recursion on long runs of letters or digits.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    EntityType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    EntityType(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits, needs="+"
    ),
)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``value``, ``start`` and ``end`` (0-based code point offsets)."""

    def add_offsets(parts: Column) -> Column:
        values, gaps = parts[0], parts[1]

        def build_match(end: Column, i: Column) -> Column:
            fields = {"value": values[i], "start": end - length(values[i]), "end": end}
            return struct(*[value.alias(name) for name, value in fields.items()])

        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            let(offset_deltas, lambda deltas: prefix_scan(deltas)), build_match
        )

    parts = array(regexp_extract_all(text, lit(pattern), 0), split(text, pattern))
    return when(text.rlike(pattern), let(parts, add_offsets)).otherwise(array())


def mentions(
    text: Column,
    entity_types: Sequence[EntityType],
    build_mention: Callable[[int, EntityType, Column], Column],
) -> Column:
    """Return ``build_mention(type_index, entity_type, match)`` for each valid match of each entity type.

    Matches come from :func:`find_matches`. Those that fail validation are dropped without rescanning their span.
    """

    def find_mentions(type_index: int, entity_type: EntityType) -> Column:
        valid = F.filter(
            find_matches(text, entity_type.pattern),
            lambda match: entity_type.is_valid(match["value"]),
        )
        type_mentions = transform(
            valid, lambda match: build_mention(type_index, entity_type, match)
        )
        return when(text.contains(entity_type.needs), type_mentions).otherwise(array())

    return concat(
        *[
            find_mentions(type_index, entity_type)
            for type_index, entity_type in enumerate(entity_types)
        ]
    )
