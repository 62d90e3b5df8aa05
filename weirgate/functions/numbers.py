"""Strict string-to-number casts and deterministic pseudorandom values.

Spark's casts accept whitespace, ``inf`` and ``nan``, and lose extra decimal places. These casts
validate the format first and return null for input that does not match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned, when, xxhash64
from pyspark.sql.types import DataType

# Accepted formats. FLOAT_PATTERN allows surrounding control characters and a float or double suffix.
INTEGER_PATTERN = r"[+-]?[0-9]+"
FLOAT_PATTERN = (
    r"[\x00-\x20]*+[+-]?"
    r"(?:NaN|Infinity|(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[fFdD]?)"
    r"[\x00-\x20]*+"
)


def cast_if_matches(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast the text to ``data_type`` if it fully matches ``pattern`` and the value fits; otherwise return null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def decimal_pattern(precision: int, scale: int) -> str:
    """Build a regex for plain decimals that fit DECIMAL(precision, scale) without rounding."""
    integer_part = f"[0-9]{{1,{precision - scale}}}" if precision > scale else "0"
    fractional_part = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
    return f"-?{integer_part}{fractional_part}"


def exact_decimal(text: Column, precision: int, scale: int) -> Column:
    return cast_if_matches(
        text, decimal_pattern(precision, scale), f"decimal({precision},{scale})"
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform pseudorandom number in (0, 1] that is stable across retries."""
    return (shiftrightunsigned(xxhash64(*columns), 11) + 1) / float(1 << 53)
