"""Parse and analyze sensor lines of the form ``name,time,temperature``, with the time in epoch seconds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    get,
    min_by,
    percentile_approx,
    struct,
)

from weirgate.functions import clock
from weirgate.functions.binding import once
from weirgate.functions.json_fields import field_texts
from weirgate.functions.numbers import FLOAT_PATTERN, INTEGER_PATTERN, cast_if_matches
from weirgate.functions.text import split_comma_fields
from weirgate.operators.errors import filter_valid, fail_on_error
from weirgate.plans.ordered import max_before, row_number, with_window_measures
from weirgate.plans.workspace import materialize

# The last second of 2099. Larger values are assumed to be milliseconds or to come from a faulty clock.
MAX_EPOCH_SECONDS = 4_102_444_799
DEFAULT_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def parse_sensors(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each line into ``name``, ``epoch_s`` and ``temperature``, or set ``error`` if it is malformed."""
    numeric_fields = struct(
        cast_if_matches(get("_fields", 1), INTEGER_PATTERN, "bigint").alias("time"),
        cast_if_matches(get("_fields", 2), FLOAT_PATTERN, "double").alias("degrees"),
    )
    tokenized = lines.withColumn("_fields", once(split_comma_fields(col("value"), 3)))
    is_valid = "_numbers.time IS NOT NULL AND _numbers.degrees IS NOT NULL"
    parsed = tokenized.withColumn("_numbers", once(numeric_fields)).selectExpr(
        *lines.columns,
        f"if({is_valid}, _fields[0], NULL) AS name",
        f"if({is_valid}, _numbers.time, NULL) AS epoch_s",
        f"if({is_valid}, _numbers.degrees, NULL) AS temperature",
        """CASE WHEN get(_fields, 2) IS NULL THEN 'too_few_fields'
                WHEN _numbers.time IS NULL THEN 'bad_time'
                WHEN _numbers.degrees IS NULL THEN 'bad_temperature' END AS error""",
    )
    return fail_on_error(parsed, "value") if strict else parsed


def plausible_readings(lines: DataFrame) -> DataFrame:
    """Return valid readings with a finite temperature and a time from 1970 to 2099, including duplicates."""
    readings = filter_valid(parse_sensors(lines)).drop("value")
    return readings.filter(
        f"epoch_s BETWEEN 0 AND {MAX_EPOCH_SECONDS} AND abs(temperature) < double('Infinity')"
    )


def clean_readings(lines: DataFrame) -> DataFrame:
    """Deduplicate plausible readings by sensor and second, keeping the first to arrive."""
    first_temperature = min_by("temperature", "seq").alias("temperature")
    return plausible_readings(lines).groupBy("name", "epoch_s").agg(first_temperature)


def count_lines(parsed: DataFrame, *group_keys: str) -> DataFrame:
    """Count valid ``readings`` and ``rejected`` lines (batch or streaming)."""
    return parsed.groupBy(*group_keys).agg(
        expr("count_if(error IS NULL) AS readings"), count("error").alias("rejected")
    )


def number_readings(lines: DataFrame) -> DataFrame:
    """Number the valid readings in arrival order, both globally and per sensor."""
    readings = materialize(filter_valid(parse_sensors(lines)).select("seq", "name"))
    per_sensor = with_window_measures(
        readings, ["name"], ["seq"], sensor_count=row_number()
    )
    numbered = with_window_measures(
        per_sensor, [], ["seq"], basis=readings, total_count=row_number()
    )
    return numbered.select("seq", "name", "total_count", "sensor_count")


def rolling_stats(
    cleaned: DataFrame,
    lookback_s: int = 6 * clock.SECONDS_PER_HOUR,
    margin: float = 5.0,
) -> DataFrame:
    """Compute rolling statistics per sensor and flag readings more than ``margin`` outside the prior range.

    Time is bucketed into periods of ``lookback_s``, and each reading is copied one period later
    (``echo``). A reading's lookback window is then the originals before it plus the copies from its
    time onward, within its own period. Both frames are expanding, so the cost is linear rather than
    quadratic as with a sliding frame, and a window partition holds at most two rows per second.
    """
    expanded = cleaned.withColumn(
        "echo", expr("explode(array(false, true))")
    ).withColumn("time", expr(f"epoch_s + if(echo, {lookback_s:d}, 0)"))
    period_window = Window.partitionBy("name", "period").rowsBetween(
        Window.unboundedPreceding, -1
    )
    frames = {
        "own": (
            expr("if(echo, NULL, temperature)"),
            period_window.orderBy("time", "echo"),
        ),
        "echoed": (
            expr("if(echo, temperature, NULL)"),
            period_window.orderBy(desc("time"), desc("echo")),
        ),
    }
    partial_aggregates = {
        f"{prefix}_{aggregate.__name__}": aggregate(value).over(frame)
        for prefix, (value, frame) in frames.items()
        for aggregate in (count, F.sum, F.min, F.max)
    }
    stats = (
        expanded.withColumn("period", expr(f"time div {lookback_s:d}"))
        .withColumns(partial_aggregates)
        .filter("NOT echo")
        .selectExpr(
            "name",
            "epoch_s",
            "temperature",
            "own_count + echoed_count AS prior_count",
            "try_divide(coalesce(own_sum, 0) + coalesce(echoed_sum, 0), own_count + echoed_count) AS prior_mean",
            "least(own_min, echoed_min) AS prior_min",
            "greatest(own_max, echoed_max) AS prior_max",
        )
    )
    is_in_range = col("temperature").between(
        col("prior_min") - margin, col("prior_max") + margin
    )
    return stats.withColumn("is_spike", (col("prior_count") >= 3) & ~is_in_range)


def out_of_order_report(lines: DataFrame) -> DataFrame:
    """Count duplicate, conflicting and out-of-order readings for each sensor."""
    readings = plausible_readings(lines).select("name", "seq", "epoch_s", "temperature")
    per_value = (
        with_window_measures(
            readings, ["name"], ["seq"], reached=max_before(col("epoch_s"))
        )
        .groupBy("name", "epoch_s", "temperature")
        .agg(
            count("*").alias("readings"),
            F.min("seq").alias("first_seq"),
            expr("count_if(reached > epoch_s) AS out_of_order"),
            expr("max(greatest(reached - epoch_s, 0)) AS max_behind_s"),
        )
    )
    lateness_aggregates = [
        F.sum("out_of_order").alias("out_of_order"),
        F.max("max_behind_s").alias("max_behind_s"),
    ]
    per_second = per_value.groupBy("name", "epoch_s").agg(
        F.sum("readings").alias("arrivals"),
        min_by("readings", "first_seq").alias("agreeing"),
        *lateness_aggregates,
    )
    return per_second.groupBy("name").agg(
        F.sum("arrivals").alias("readings"),
        expr("sum(agreeing - 1) AS resent"),
        expr("sum(arrivals - agreeing) AS conflicting"),
        *lateness_aggregates,
    )


def site_daily_temperature(cleaned: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute daily temperature statistics per site, using the current snapshot of the device table.

    Readings are pre-aggregated to one row per sensor and day before the join with devices.
    """
    day = clock.from_epoch_seconds(col("epoch_s")).cast("date")
    daily = cleaned.groupBy("name", day.alias("day")).agg(
        count("*").alias("count"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("highest"),
        F.sum("temperature").alias("total"),
    )
    sites = devices.select(
        col("row_key").alias("name"), field_texts("image")["site"].alias("site")
    )
    return (
        daily.join(sites, "name", "left")
        .groupBy("site", "day")
        .agg(
            count("*").alias("sensors"),
            F.sum("count").alias("readings"),
            F.min("lowest").alias("min_temp"),
            F.max("highest").alias("max_temp"),
            (F.sum("total") / F.sum("count")).alias("mean_temp"),
        )
    )


def temperature_quantiles(
    cleaned: DataFrame, quantiles: Mapping[str, float] = DEFAULT_QUANTILES
) -> DataFrame:
    """Compute approximate temperature quantiles per sensor, with a relative rank error of at most 0.1%."""
    approx_quantiles = cleaned.groupBy("name").agg(
        count("*").alias("readings"),
        percentile_approx("temperature", list(quantiles.values()), 1000).alias(
            "quantiles"
        ),
    )
    columns = [col("quantiles")[i].alias(name) for i, name in enumerate(quantiles)]
    return approx_quantiles.select("name", "readings", *columns)
