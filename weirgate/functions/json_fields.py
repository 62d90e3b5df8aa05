"""Extract the top-level fields of JSON objects that have no fixed schema.

A field's *text* is the unescaped content of a string, the original literal of a number or boolean
(``1.50`` stays ``1.50``), the minified JSON of an array or object, and null for JSON null. Duplicate
keys keep the last value. Input that is not exactly one standard JSON object has no fields.

Most payloads are *plain*: flat, with no escapes, nulls or duplicate keys. They take a regex fast path,
which is cheaper than parsing. All others fall back to ``from_json``, which on its own would
reformat numbers and lose the difference between ``"1"`` and ``1``. To prevent that, their scalars are
first *tagged*: the string ``"abc"`` becomes ``":abc"`` and the number ``1.50`` becomes ``"1.50:"``.
"""

import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    transform_values,
    when,
)

from weirgate.functions.binding import let

# Tokens of the JSON grammar (RFC 8259).
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_ESCAPE = r'(\\["\\])|\\(?=[/bfnrt]|u[0-9a-fA-F]{4})'

_PLAIN_TEXT = r'[^"\\\x00-\x1f]*+'
_BARE_VALUE = rf"{_NUMBER}|true|false"
# Matches the next member of a plain object (key and quoted or unquoted value), the closing brace, or any remaining input.
_PLAIN_PART = rf'\G(?:(?:\A\{{|(?!\A), ?+)"({_PLAIN_TEXT})": ?+(?:"({_PLAIN_TEXT})"|({_BARE_VALUE}))|(?!\A)(\}})\z|(?s:.++))'

_KEY = rf'"{_STRING_BODY}"(?=\s*+:)'
_NEXT_SCALAR = (
    rf'\G((?:[^"0-9-]++|{_KEY})*+)(?:"({_STRING_BODY})"|({_NUMBER})(?!\s*+:))'
)
_NEXT_TAGGED_SCALAR = rf'\G((?:[^"]++|{_KEY})*+)(?:("):({_STRING_BODY}")|"([^:]++):")'

# from_json ignores anything after the first value, so the payload is wrapped in an array and followed
# by a sentinel. A payload cannot forge the sentinel because its own numbers have been tagged.
_OPENING = '{"objects":['
_CLOSING = ',{"end":0}]}'
_WRAPPER_SCHEMA = "objects array<map<string,string>>, broken string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def _unescape(text: Column) -> Column:
    quoted = concat(lit("['"), replace(text, lit("'"), lit(r"\'")), lit("']"))
    return when(text.contains("\\"), from_json(quoted, "array<string>")[0]).otherwise(
        text
    )


def _tag_scalars(payload: Column) -> Column:
    """Tag scalars and double-escape the escape sequences so that the parser preserves them."""
    escaped = when(payload.contains("\\"), regexp_replace(payload, _ESCAPE, r"\\\\$1"))
    return regexp_replace(escaped.otherwise(payload), _NEXT_SCALAR, '$1"$3:$2"')


def _extract_single_object(parsed: Column) -> Column:
    objects = parsed["objects"]
    is_complete = (size(objects) == 2) & (get(objects, 1)["end"] == "0")
    return when(parsed["broken"].isNull() & is_complete, get(objects, 0))


def _normalize_keys(fields: Column) -> Column:
    """Unescape and deduplicate the keys, keeping the last value for each."""

    def deduplicate(keys: Column) -> Column:
        distinct_keys = array_distinct(keys)
        values = map_values(fields)
        positions_from_end = transform(
            distinct_keys, lambda key: array_position(reverse(keys), key).cast("int")
        )
        last_values = transform(
            positions_from_end, lambda position: element_at(values, -position)
        )
        return map_from_arrays(
            distinct_keys, when(_all_distinct(keys), values).otherwise(last_values)
        )

    return let(transform(map_keys(fields), _unescape), deduplicate)


def _all_distinct(keys: Column) -> Column:
    return size(array_distinct(keys)) == size(keys)


def _parse_tagged_fields(payload: Column) -> Column:
    def normalize_if_needed(fields: Column) -> Column:
        is_normalized = _all_distinct(map_keys(fields)) & ~payload.contains("\\")
        return when(is_normalized, fields).otherwise(_normalize_keys(fields))

    wrapped = concat(lit(_OPENING), _tag_scalars(payload), lit(_CLOSING))
    return let(
        let(
            from_json(wrapped, _WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS),
            _extract_single_object,
        ),
        normalize_if_needed,
    )


def _decode_tagged_text(tagged: Column) -> Column:
    nested = let(regexp_replace(tagged, _NEXT_TAGGED_SCALAR, "$1$2$3$4"), _unescape)
    return (
        when(tagged.startswith(":"), _unescape(substr(tagged, lit(2))))
        .when(tagged.endswith(":"), substring_index(tagged, ":", 1))
        .when(tagged.isin("true", "false"), tagged)
        .otherwise(nested)
    )


def _json_type(tagged: Column) -> Column:
    return (
        when(tagged.isNull(), "null")
        .when(tagged.startswith(":"), "string")
        .when(tagged.isin("true:", "false:"), "boolean")
        .when(tagged.endswith(":"), "number")
        .when(tagged.startswith("["), "array")
        .when(tagged.startswith("{"), "object")
        .otherwise("boolean")
    )


def _parse_plain_fields(payload: Column, value_template: str) -> Column:
    """Validate and tokenize a plain payload in one pass. ``value_template`` combines groups ``$2`` and ``$3``.

    Tokens are delimited by quotes, which plain text never contains. The last token is ``}`` only for a plain payload.
    """

    def parse_tokens(tokens: Column) -> Column:
        def take_alternating(offset: int) -> Column:
            return F.filter(
                tokens,
                lambda _, i: (i.bitwiseAND(1) == offset) & (i < size(tokens) - 3),
            )

        def build_map(keys: Column) -> Column:
            return when(_all_distinct(keys), map_from_arrays(keys, take_alternating(1)))

        return when(element_at(tokens, -1) == "}", let(take_alternating(0), build_map))

    return let(
        split(regexp_replace(payload, _PLAIN_PART, f'$1"{value_template}"$4'), '"'),
        parse_tokens,
    )


@cache
def field_texts(column: str) -> Column:
    """Return a map from field name to text, or null if the column is not a JSON object."""
    payload = col(column)
    parsed = transform_values(
        _parse_tagged_fields(payload), lambda _, tagged: _decode_tagged_text(tagged)
    )
    return coalesce(_parse_plain_fields(payload, "$2$3"), parsed)


@cache
def typed_fields(column: str) -> Column:
    """Like :func:`field_texts`, but map each field to a struct of ``json_type`` and ``field_text``."""
    payload = col(column)
    return transform_values(
        coalesce(_parse_plain_fields(payload, "$3:$2"), _parse_tagged_fields(payload)),
        lambda _, tagged: struct(
            _json_type(tagged).alias("json_type"),
            _decode_tagged_text(tagged).alias("field_text"),
        ),
    )


def field_text(column: str, field_name: str) -> Column:
    """Return one entry of :func:`field_texts` without extracting the other members of a plain payload."""
    key = f'"{re.escape(field_name)}"'
    other_member = rf'(?!{key})"{_PLAIN_TEXT}": ?+(?:"{_PLAIN_TEXT}"|{_BARE_VALUE})'
    plain_text = regexp_extract(
        column,
        rf'\A\{{(?:{other_member}, ?+)*+{key}: ?+"({_PLAIN_TEXT})"(?:, ?+{other_member})*+\}}\z',
        1,
    )
    return let(
        plain_text,
        lambda text: when(text != "", text).otherwise(field_texts(column)[field_name]),
    )


def unchecked_field_text(column: str, field_name: str) -> Column:
    """Like :func:`field_text`, but skip validation for most payloads. Undefined where that function returns null."""
    payload, key = col(column), f'"{field_name}"'
    occurs_once = octet_length(payload) - octet_length(
        replace(payload, lit(key))
    ) == len(key.encode())
    use_fast_path = occurs_once & payload.contains(f'{key}:"') & ~payload.contains("\\")
    fast_path_text = substring_index(substring_index(payload, f'{key}:"', -1), '"', 1)
    return when(use_fast_path, fast_path_text).otherwise(field_text(column, field_name))


def minify_json(json: Column) -> Column:
    """Remove the whitespace between the tokens of valid JSON, leaving the tokens unchanged."""
    return regexp_replace(json, rf'("{_STRING_BODY}")|[ \t\n\r]++', "$1")


def render_fields(fields: Column) -> Column:
    """Format a map of field texts as ``{k=v, k=v}``, sorted by key and unquoted."""
    pairs = transform(
        sort_array(map_entries(fields)),
        lambda entry: concat(
            entry["key"], lit("="), coalesce(entry["value"], lit("null"))
        ),
    )
    return concat(lit("{"), array_join(pairs, ", "), lit("}"))
