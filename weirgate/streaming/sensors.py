"""Streaming counters, windows, state and alerts over sensor lines.

The totals and state jobs accept lines in any order. The other jobs depend on arrival order, so they
expect batches ordered by ``seq``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
    try_divide,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from weirgate.functions import clock
from weirgate.operators.errors import filter_valid, filter_rejected
from weirgate.operators.sensors import count_lines, parse_sensors, plausible_readings
from weirgate.plans.combining import aggregate_by_key, latest_by_key
from weirgate.plans.joins import lookup_join
from weirgate.plans.ordered import max_before, row_number, with_window_measures
from weirgate.plans.workspace import cached, materialize
from weirgate.sinks.merge_table import MergeTable
from weirgate.streaming.counters import RunningCounts
from weirgate.streaming.deduplication import ReadingDeduplicator
from weirgate.streaming.runs import StreamRun

SESSION_GAP_S = 2 * clock.SECONDS_PER_HOUR

_SEQ_RANGE_PER_BATCH = 1 << 36
# The max of this struct is a sensor's latest reading, with ties broken by earliest arrival.
_READING_STRUCT_EXPR = "struct(epoch_s, ~seq AS earliness, temperature)"


def _with_lane(lines: DataFrame, lanes: int) -> DataFrame:
    return lines.withColumn("lane", expr(f"int(pmod(seq, {lanes:d}))"))


def start_lane_counts(
    lines: DataFrame, run: StreamRun, lanes: int = 8, strict: bool = False
) -> StreamingQuery:
    """Append each reading with its lane's running count to ``counts``, and invalid lines to ``quarantine``.

    Lines without a ``seq``, such as those from plain text files, are assigned one on ingestion.
    """
    running_counts = RunningCounts(run, "lane", "int")
    counts_log = run.log("counts")
    quarantine_log = run.log("quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_sensors(
            _with_lane(_with_seq(batch_df, batch_id).select("seq", "value"), lanes),
            strict,
        )
        with cached(parsed_df):
            quarantine_log.append(
                filter_rejected(parsed_df).select("seq", "value", "error"), batch_id
            )
            readings_df = filter_valid(parsed_df).select("seq", "name", "lane")
            prior_counts_df = running_counts.advance(readings_df, batch_id).drop(
                "added"
            )
            joined_df = lookup_join(
                readings_df, prior_counts_df, ["lane"], spread_by=["seq"]
            )
            numbered_df = with_window_measures(
                joined_df, ["lane"], ["seq"], place=row_number()
            )
            counts_log.append(
                numbered_df.selectExpr(
                    "seq", "name", "lane", "before + place AS running_count"
                ),
                batch_id,
            )

    return run.start(lines, process_batch)


def _with_seq(lines: DataFrame, batch_id: int) -> DataFrame:
    if "seq" in lines.columns:
        return lines
    numbered_df = with_window_measures(
        lines.withColumn("read_at", monotonically_increasing_id()),
        [],
        ["read_at"],
        seq=row_number(),
    )
    return numbered_df.withColumn("seq", col("seq") + batch_id * _SEQ_RANGE_PER_BATCH)


def read_lane_counts(run: StreamRun) -> DataFrame:
    return run.log("counts").read(
        "seq bigint, name string, lane int, running_count bigint"
    )


def get_lane_totals_table(run: StreamRun) -> MergeTable:
    combiner = aggregate_by_key(
        ["lane"], readings="max(readings)", rejected="max(rejected)"
    )
    return run.table("lanes", "lane int, readings bigint, rejected bigint", combiner)


def start_lane_totals(lines: DataFrame, run: StreamRun, lanes: int) -> StreamingQuery:
    """Count readings and rejected lines by lane into :func:`get_lane_totals_table`.

    The checkpoint stores the counts together with the source offsets. ``lanes`` may change between
    restarts: a lane that receives no more lines keeps its count, so the overall total stays correct.
    """
    return run.start_upserts(
        count_lines(parse_sensors(_with_lane(lines, lanes)), "lane"),
        get_lane_totals_table(run),
    )


def read_line_totals(run: StreamRun) -> DataFrame:
    totals_df = get_lane_totals_table(run).read()
    return totals_df.select(
        *[zeroifnull(F.sum(name)).alias(name) for name in ("readings", "rejected")]
    )


def get_sensor_states_table(run: StreamRun) -> MergeTable:
    """Return the table of per-batch state updates. Reading it yields each sensor's latest state."""
    schema = "name string, readings bigint, min_temp double, max_temp double, last_epoch_s bigint, last_temp double"
    return run.table("states", schema, latest_by_key(["name"], ["readings"]))


def start_sensor_states(lines: DataFrame, run: StreamRun) -> StreamingQuery:
    """Track each sensor's reading count, min/max temperature and latest reading in Spark's state store."""
    states_df = (
        plausible_readings(lines)
        .groupBy("name")
        .agg(
            count("*").alias("readings"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
            expr(f"max({_READING_STRUCT_EXPR}) AS last"),
        )
        .selectExpr(
            "*", "last.epoch_s AS last_epoch_s", "last.temperature AS last_temp"
        )
    )
    return run.start_upserts(states_df, get_sensor_states_table(run))


def _get_window_aggregates_table(run: StreamRun) -> MergeTable:
    schema = """name string, window_start timestamp_ntz, readings bigint, late bigint,
        min_temp double, max_temp double, total double"""
    sum_exprs = {name: f"sum({name})" for name in ("readings", "late")}
    min_max_exprs = {"min_temp": "min(min_temp)", "max_temp": "max(max_temp)"}
    return run.table(
        "windows",
        schema,
        aggregate_by_key(
            ["name", "window_start"], **sum_exprs, **min_max_exprs, total="sum(total)"
        ),
    )


def start_hourly_windows(
    lines: DataFrame, run: StreamRun, grace_s: int = 600
) -> StreamingQuery:
    """Maintain the aggregates returned by :func:`read_hourly_windows`.

    Readings that arrive ``grace_s`` or more after their window ends are appended to ``late``.
    """
    deduplicator = ReadingDeduplicator(run)
    windows_table = _get_window_aggregates_table(run)
    late_log = run.log("late")
    window_start = clock.from_epoch_seconds(
        clock.round_down(col("epoch_s"), clock.SECONDS_PER_HOUR)
    )
    is_late = col("arrived_at") >= window_start + clock.seconds_interval(
        clock.SECONDS_PER_HOUR + grace_s
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_df = materialize(deduplicator.unseen(batch_df, batch_id)).withColumns(
            {"window_start": window_start, "is_late": is_late}
        )
        late_log.append(readings_df.filter("is_late").drop("is_late"), batch_id)
        on_time_temp_exprs = [
            f"if(is_late, NULL, temperature) AS {name}"
            for name in ("min_temp", "max_temp", "total")
        ]
        count_exprs = ["bigint(NOT is_late) AS readings", "bigint(is_late) AS late"]
        windows_table.merge(
            readings_df.selectExpr(
                "name", "window_start", *count_exprs, *on_time_temp_exprs
            ),
            batch_id,
        )

    return run.start(plausible_readings(lines), process_batch, reused=True)


def read_hourly_windows(run: StreamRun) -> DataFrame:
    return (
        _get_window_aggregates_table(run)
        .read()
        .withColumn("mean_temp", try_divide("total", "readings"))
        .drop("total")
    )


def start_jump_alerts(
    lines: DataFrame, run: StreamRun, degrees: float = 10.0
) -> StreamingQuery:
    """Append readings to ``alerts`` when they differ from the sensor's previous one by more than ``degrees``.

    Only readings that advance the sensor's event time are considered. A single running maximum
    over earlier readings provides both that check and the previous reading to compare against.
    """
    schema = "name string, reading struct<epoch_s:bigint, earliness:bigint, temperature:double>"
    states_table = run.table(
        "states",
        schema,
        aggregate_by_key(["name"], reading="max(reading)"),
        index=["name"],
    )
    alerts_log = run.log("alerts")

    def process_batch(readings_df: DataFrame, batch_id: int) -> None:
        sensors_df = states_table.merge(readings_df, batch_id).select("name")
        # Readings restored from state have a null seq, so they sort first.
        seeded_df = readings_df.unionByName(
            states_table.rows_for(sensors_df, before=batch_id), allowMissingColumns=True
        )
        with_previous_df = with_window_measures(
            seeded_df, ["name"], ["seq"], prior=max_before(col("reading"))
        ).selectExpr(
            "seq",
            "name",
            "reading.epoch_s",
            "reading.temperature",
            "prior.epoch_s AS prev_epoch_s",
            "prior.temperature AS prev_temperature",
        )
        alerts_df = with_previous_df.filter("epoch_s > prev_epoch_s").filter(
            expr("abs(temperature - prev_temperature)") > degrees
        )
        alerts_log.append(alerts_df, batch_id)

    return run.start(
        plausible_readings(lines).selectExpr(
            "name", "seq", f"{_READING_STRUCT_EXPR} AS reading"
        ),
        process_batch,
        reused=True,
    )


def read_jump_alerts(run: StreamRun) -> DataFrame:
    return run.log("alerts").read(
        "seq bigint, name string, epoch_s bigint, temperature double, prev_epoch_s bigint, prev_temperature double"
    )


def get_sessions_table(run: StreamRun, gap_s: int = SESSION_GAP_S) -> MergeTable:
    """Return the table of session windows per sensor. Sessions within ``gap_s`` of each other are merged."""

    def merge_sessions(sessions_df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.min("start_s").alias("start_s"),
            F.max("end_s").alias("end_s"),
            F.sum("readings").alias("readings"),
            F.max("max_temp").alias("max_temp"),
        ]
        # Sessions that start in the same gap-sized time bucket always merge. Pre-aggregating them limits
        # the window input to one row per bucket, however many readings a sensor has.
        buckets_df = sessions_df.groupBy("name", expr(f"start_s div {gap_s:d}")).agg(
            *agg_exprs
        )
        window_spec = Window.partitionBy("name").orderBy("start_s")
        prev_max_end = F.max("end_s").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = buckets_df.withColumn(
            "after_gap", col("start_s") - prev_max_end > gap_s
        )
        sessionized_df = flagged_df.withColumn(
            "session", count_if("after_gap").over(window_spec)
        )
        return sessionized_df.groupBy("name", "session").agg(*agg_exprs).drop("session")

    return run.table(
        "sessions",
        "name string, start_s bigint, end_s bigint, readings bigint, max_temp double",
        merge_sessions,
    )


def start_sessions(
    lines: DataFrame, run: StreamRun, gap_s: int = SESSION_GAP_S
) -> StreamingQuery:
    """Maintain :func:`get_sessions_table`. Arbitrarily late readings can still extend or merge sessions."""
    deduplicator = ReadingDeduplicator(run)
    sessions_table = get_sessions_table(run, gap_s)
    session_exprs = [
        "name",
        "epoch_s AS start_s",
        "epoch_s AS end_s",
        "1L AS readings",
        "temperature AS max_temp",
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions_table.merge(
            deduplicator.unseen(batch_df, batch_id).selectExpr(*session_exprs), batch_id
        )

    return run.start(
        plausible_readings(lines.select("seq", "value")), process_batch, reused=True
    )
