"""Bitsets for dense integers such as offsets, stored as one 64-bit mask per block of 64 values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def block_index(column: str) -> Column:
    return expr(f"shiftright(bigint({column}), 6)")


def bit_mask(column: str) -> Column:
    """Return a mask with only this value's bit set. Combine masks from the same block with ``bit_or``."""
    return expr(f"shiftleft(1L, int({column} & 63))")
