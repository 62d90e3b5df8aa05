"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0 00:00:00.000001' DAY TO SECOND"


def epoch_micros(timestamp: Column) -> Column:
    return call_function("div", timestamp - expr(_EPOCH), expr(_MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def from_epoch_seconds(epoch_s: Column) -> Column:
    return from_epoch_micros(epoch_s * MICROS_PER_SECOND)


def seconds_interval(seconds: int) -> Column:
    """Return an interval of the given number of seconds for timestamp arithmetic."""
    return expr(f"INTERVAL '{seconds:d}' SECOND")


def round_down(value: Column, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def window_start(timestamp: Column, duration_s: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``timestamp``."""
    return from_epoch_micros(
        round_down(epoch_micros(timestamp), duration_s * MICROS_PER_SECOND)
    )
