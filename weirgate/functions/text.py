"""Helpers for splitting, decoding and sorting text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    encode,
    lit,
    make_valid_utf8,
    rtrim,
    split,
    struct,
    to_json,
    when,
)


def split_words(line: Column) -> Column:
    """Split a line on each space, preserving case and punctuation.

    Trailing empty tokens are dropped and other empty tokens are kept. An empty line yields one empty
    word, and a line of only spaces yields none.
    """
    trimmed = rtrim(line)
    return when((trimmed != "") | (line == ""), split(trimmed, " ")).otherwise(
        array().cast("array<string>")
    )


def split_comma_fields(line: Column, n_fields: int) -> Column:
    """Return the first ``n_fields`` comma-separated fields and the unsplit remainder, dropping trailing empty fields."""
    return split(rtrim(line, lit(",")), ",", n_fields + 1)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def utf16_sort_key(text: Column) -> Column:
    """Return a sort key that orders text by UTF-16 code unit. Spark sorts strings by code point."""
    return encode(text, "UTF-16BE")


def to_json_line(*columns: str) -> Column:
    """Serialize the given columns as one line of JSON, including null fields."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    return to_json(struct(*columns), options)


def quoted(name: str) -> str:
    """Quote a column or table name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
