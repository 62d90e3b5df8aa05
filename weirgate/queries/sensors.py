"""Queries over ``sensor_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirgate.operators import sensor_models, sensors
from weirgate.operators.replica import current_rows
from weirgate.queries.changelog import DEVICES, load_timeline
from weirgate.queries.terms import (
    CURRENT_FIELD_CTES,
    SENSOR_CTES,
    field_text_sql,
    fleet_rows_sql,
)
from weirgate.sources.tables import read_table
from weirgate.streaming import sensors as streams
from weirgate.streaming.replay import (
    ReplayFeed,
    compute_split_points,
    build_ordered_feed,
    replay_feeds,
    create_scratch_run,
    build_unordered_feed,
)

# 2024-03-10 00:00:00 UTC.
FORECAST_FROM = 1_710_028_800


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines")


def _load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.clean_readings(_read_lines(spark, data_dir))


def _sensor_feed(spark: SparkSession, data_dir: str, *columns: str) -> ReplayFeed:
    return build_ordered_feed(
        _read_lines(spark, data_dir).select("seq", "value", *columns), col("seq")
    )


def parse_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into a typed reading or a parse error.

    ``error`` is ``too_few_fields``, ``bad_time`` or ``bad_temperature``.
    """
    return sensors.parse_sensors(_read_lines(spark, data_dir)).drop(
        "value", "arrived_at"
    )


PARSE_SENSORS_SQL = f"WITH {SENSOR_CTES} SELECT seq, name, epoch_s, temperature, error FROM parsed_sensors"


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid readings and rejected lines."""
    return sensors.count_lines(sensors.parse_sensors(_read_lines(spark, data_dir)))


RECORD_COUNT_SQL = f"""WITH {SENSOR_CTES}
SELECT count(*) - count(error) AS readings, count(error) AS rejected FROM parsed_sensors"""


def running_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number readings in arrival order, both globally and per sensor.

    Unlike ``seq``, the numbers have no gaps. Malformed lines are excluded, but duplicates are counted.
    """
    return sensors.number_readings(_read_lines(spark, data_dir))


RUNNING_RECORD_COUNT_SQL = f"""WITH {SENSOR_CTES}
SELECT seq, name, row_number() OVER (ORDER BY seq) AS total_count,
       row_number() OVER (PARTITION BY name ORDER BY seq) AS sensor_count
FROM readings"""


def sensor_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the stream into eight lanes and return each reading with its lane's running count.

    ``lane`` is ``seq`` modulo eight, so the counts are deterministic and the final per-lane
    counts sum to the total number of readings. Malformed lines are quarantined.
    """
    return streams.read_lane_counts(
        replay_feeds(streams.start_lane_counts, _sensor_feed(spark, data_dir), lanes=8)
    )


SENSOR_COUNT_JOB_SQL = f"""WITH {SENSOR_CTES}
SELECT seq, name, (seq & 7)::INT AS lane, row_number() OVER (PARTITION BY lane ORDER BY seq) AS running_count
FROM readings"""


def record_count_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a stream partitioned into two lanes, restart it with five, and return the totals.

    This demonstrates that the counter can be rescaled without reprocessing earlier lines.
    """
    lines = _read_lines(spark, data_dir).select("seq", "value")
    order_col = col("seq")
    feed = build_ordered_feed(
        lines, order_col, compute_split_points(lines, order_col, deliveries=2)
    )
    run = create_scratch_run(feed)
    for delivery_index, num_lanes in enumerate((2, 5)):
        feed.deliver(delivery_index)
        streams.start_lane_totals(feed.stream, run, num_lanes).awaitTermination()
    return streams.read_line_totals(run)


RECORD_COUNT_RESTORE_SQL = RECORD_COUNT_SQL


def sensor_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor rolling statistics over the six hours before each reading, and flag spikes.

    A spike is more than five degrees outside the range of at least three earlier readings.
    """
    return sensors.rolling_stats(_load_clean_readings(spark, data_dir))


SENSOR_ROLLING_STATS_SQL = f"""WITH {SENSOR_CTES}
SELECT name, epoch_s, temperature, count(*) OVER history AS prior_count, avg(temperature) OVER history AS prior_mean,
       min(temperature) OVER history AS prior_min, max(temperature) OVER history AS prior_max,
       prior_count >= 3 AND (temperature > prior_max + 5 OR temperature < prior_min - 5) AS is_spike
FROM clean WINDOW history AS (PARTITION BY name ORDER BY epoch_s RANGE BETWEEN 21600 PRECEDING AND 1 PRECEDING)"""


def sensor_disorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, conflicting and out-of-order readings per sensor.

    ``max_behind_s`` is the watermark delay a stream would need to process the sensor's readings in order.
    """
    return sensors.out_of_order_report(_read_lines(spark, data_dir))


SENSOR_DISORDER_REPORT_SQL = f"""WITH {SENSOR_CTES},
marked AS (
    SELECT name, row_number() OVER same > 1 AS is_repeat, temperature = first(temperature) OVER same AS agrees,
           max(epoch_s) OVER (PARTITION BY name ORDER BY seq) - epoch_s AS behind
    FROM plausible WINDOW same AS (PARTITION BY name, epoch_s ORDER BY seq))
SELECT name, count(*) AS readings, count(*) FILTER (is_repeat AND agrees) AS resent,
       count(*) FILTER (NOT agrees) AS conflicting, count(*) FILTER (behind > 0) AS out_of_order,
       max(behind) AS max_behind_s
FROM marked GROUP BY name"""


def site_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily temperatures per site by joining readings to the replicated device table.

    Each sensor is assigned to its device's current site. Unmatched sensors are reported under a null
    site.
    """
    devices = current_rows(load_timeline(spark, data_dir, DEVICES))
    return sensors.site_daily_temperature(
        _load_clean_readings(spark, data_dir), devices
    )


SITE_DAILY_TEMPERATURE_SQL = f"""WITH {SENSOR_CTES}, {CURRENT_FIELD_CTES}
SELECT site, make_timestamp(epoch_s * 1000000)::DATE AS day, count(DISTINCT name) AS sensors, count(*) AS readings,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS mean_temp
FROM clean LEFT JOIN (SELECT row_key AS name, {field_text_sql("image", "site")} AS site FROM {fleet_rows_sql("devices")})
USING (name) GROUP BY ALL"""


def sensor_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into hourly windows per sensor, counting late readings separately.

    A reading that arrives ten minutes or more after its window ends is excluded from the statistics
    and written to a side output.
    """
    return streams.read_hourly_windows(
        replay_feeds(
            streams.start_hourly_windows, _sensor_feed(spark, data_dir, "arrived_at")
        )
    )


SENSOR_WINDOWS_STREAM_SQL = f"""WITH {SENSOR_CTES},
placed AS (
    SELECT name, make_timestamp(epoch_s // 3600 * 3600000000) AS window_start,
           if(arrived_at >= window_start + INTERVAL 70 MINUTE, NULL, temperature) AS punctual
    FROM clean)
SELECT name, window_start, count(punctual) AS readings, count(*) - count(punctual) AS late,
       min(punctual) AS min_temp, max(punctual) AS max_temp, avg(punctual) AS mean_temp
FROM placed GROUP BY ALL"""


def sensor_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sensor's count, min, max and latest reading in state that persists across restarts.

    The latest reading is chosen by event time, so a late arrival does not overwrite a newer one.
    """
    feed = build_unordered_feed(spark, data_dir, "sensor_lines", split_by=col("seq"))
    return streams.get_sensor_states_table(
        replay_feeds(streams.start_sensor_states, feed)
    ).read()


SENSOR_STATE_STREAM_SQL = f"""WITH {SENSOR_CTES}
SELECT name, count(*) AS readings, min(temperature) AS min_temp, max(temperature) AS max_temp,
       max(epoch_s) AS last_epoch_s, first(temperature ORDER BY epoch_s DESC, seq) AS last_temp
FROM plausible GROUP BY name"""


def sensor_jump_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a sensor's consecutive readings differ by more than ten degrees.

    Duplicate and out-of-order readings are skipped, since comparing against them would raise false alerts.
    """
    return streams.read_jump_alerts(
        replay_feeds(streams.start_jump_alerts, _sensor_feed(spark, data_dir))
    )


SENSOR_JUMP_ALERTS_STREAM_SQL = f"""WITH {SENSOR_CTES},
accepted AS (SELECT * FROM clean QUALIFY epoch_s = max(epoch_s) OVER (PARTITION BY name ORDER BY seq))
SELECT seq, name, epoch_s, temperature, lag(epoch_s) OVER own AS prev_epoch_s,
       lag(temperature) OVER own AS prev_temperature
FROM accepted WINDOW own AS (PARTITION BY name ORDER BY seq) QUALIFY abs(temperature - prev_temperature) > 10"""


def sensor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings, starting a new session after a gap of more than two hours.

    Gaps between sessions represent sensor outages. A late reading can still bridge a gap and merge two sessions.
    """
    return streams.get_sessions_table(
        replay_feeds(streams.start_sessions, _sensor_feed(spark, data_dir))
    ).read()


SENSOR_SESSIONS_STREAM_SQL = f"""WITH {SENSOR_CTES},
marked AS (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY name ORDER BY epoch_s) > 7200 AS starts FROM clean)
SELECT name, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS readings, max(temperature) AS max_temp
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY name ORDER BY epoch_s) AS spell FROM marked)
GROUP BY name, spell"""


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's median temperature and typical range.

    The range spans the 5th to the 95th percentile, making it robust to spikes.
    """
    return sensors.temperature_quantiles(_load_clean_readings(spark, data_dir))


def sensor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readings from 10 March 2024 onward with a forecast fitted to each sensor's earlier daily cycle.

    A residual of several times ``train_rmse`` indicates that the sensor has deviated from its usual pattern.
    """
    return sensor_models.forecast(_load_clean_readings(spark, data_dir), FORECAST_FROM)


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by their daily temperature profile.

    Sensors in the same cluster can share alert thresholds. Profiles are mean-centered,
    and a large ``distance`` indicates a sensor that fits no cluster well.
    """
    return sensor_models.cluster_profiles(
        sensor_models.build_daily_profiles(_load_clean_readings(spark, data_dir))
    )
