"""Queries over ``record_messages`` that do not depend on rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirgate.jobs import records as jobs
from weirgate.operators import offsets, records
from weirgate.plans.workspace import scratch_path
from weirgate.queries.changelog import DEVICES, load_timeline
from weirgate.queries.terms import (
    PEOPLE_CTES,
    RECORD_CTES,
    SENSOR_CTES,
    TIMELINE_CTES,
    field_text_sql,
    json_ctes,
)
from weirgate.sources.tables import read_table
from weirgate.streaming import messages as streams
from weirgate.streaming.replay import build_ordered_feed, replay_feeds


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_messages")


def parse_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's top-level fields with their JSON types and text values.

    Rules compare these text values, so ``1.50`` keeps its trailing zero. Messages that are not valid
    records are quarantined.
    """
    return jobs.unpack_records(
        _read_messages(spark, data_dir), scratch_path(spark, "fields")
    )


PARSE_JSON_RECORDS_SQL = (
    f"WITH {RECORD_CTES} SELECT seq, field, json_type, field_text FROM record_fields"
)


def dead_letter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect malformed records, person messages and sensor lines into a dead-letter table.

    Each rejected message keeps its full text and a ``ref`` into its feed, so it can be fixed and
    resent.
    """
    feeds = [
        read_table(spark, data_dir, table)
        for table in ("record_messages", "person_messages", "sensor_lines")
    ]
    return jobs.collect_dead_letters(*feeds, scratch_path(spark, "dead-letters"))


DEAD_LETTER_TABLE_SQL = f"""WITH {RECORD_CTES}, {PEOPLE_CTES}, {SENSOR_CTES}
SELECT 'records' AS feed, seq::VARCHAR AS ref,
       CASE WHEN value IS NULL THEN 'null_value' WHEN is_record THEN 'no_source' ELSE 'not_object' END AS reason,
       value AS raw_text, arrived_at AS seen_at
FROM messages WHERE source IS NULL
UNION ALL
SELECT 'people', concat_ws('/', topic, partition_no, msg_offset), error, value_text, sent_at
FROM parsed_people WHERE error IS NOT NULL
UNION ALL
SELECT 'sensors', seq::VARCHAR, error, value, arrived_at FROM parsed_sensors WHERE error IS NOT NULL"""


def record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields each source sends, for rule authors to choose from.

    For each field, report how many of the source's records contain it, its JSON types, and the exact
    distinct count, minimum and maximum of its text values.
    """
    return records.profile_fields(_read_messages(spark, data_dir))


RECORD_FIELD_PROFILE_SQL = f"""WITH {RECORD_CTES}
SELECT source, field, records, count(*) AS present, count(*) FILTER (json_type = 'null') AS "nulls",
       count(*) FILTER (json_type = 'string') AS strings, count(*) FILTER (json_type = 'number') AS numbers,
       count(*) FILTER (json_type = 'boolean') AS booleans,
       count(*) FILTER (json_type IN ('array', 'object')) AS nested,
       count(DISTINCT field_text) AS distinct_texts, min(field_text) AS min_text, max(field_text) AS max_text
FROM record_fields JOIN (SELECT source, count(*) AS records FROM messages GROUP BY source) USING (source)
GROUP BY ALL"""


def record_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields that are added, removed or change type from day to day.

    A rule is skipped when its field is absent, so a removed field silently disables its rules.
    Each day is compared with the source's previous day that had records.
    """
    return records.detect_schema_drift(_read_messages(spark, data_dir))


RECORD_SCHEMA_DRIFT_SQL = f"""WITH {RECORD_CTES},
daily AS (SELECT source, arrived_at::DATE AS day, field, string_agg(DISTINCT json_type, ',' ORDER BY json_type) AS types
          FROM record_fields WHERE json_type <> 'null' GROUP BY ALL),
steps AS (SELECT *, lag(day) OVER (PARTITION BY source ORDER BY day) AS prev_day
          FROM (SELECT DISTINCT source, day FROM daily) QUALIFY prev_day IS NOT NULL)
SELECT source, day, field, prev_day,
       CASE WHEN old_types IS NULL THEN 'appeared' WHEN types IS NULL THEN 'vanished' ELSE 'retyped' END AS drift,
       old_types, types AS new_types
FROM steps JOIN (SELECT DISTINCT source, field FROM daily) USING (source)
LEFT JOIN daily USING (source, day, field)
LEFT JOIN daily AS earlier(source, prev_day, field, old_types) USING (source, prev_day, field)
WHERE old_types IS DISTINCT FROM types"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition for missing, redelivered and out-of-order messages.

    A gap is a range of offsets that never arrived. A rewind is a delivery at or below the highest offset
    previously seen in the partition.
    """
    return offsets.audit_offsets(_read_messages(spark, data_dir))


TOPIC_OFFSET_AUDIT_SQL = """
WITH marked AS (
    SELECT *, msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS gap,
           msg_offset <= max(msg_offset) OVER (
               PARTITION BY partition_no ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rewinds
    FROM record_messages)
SELECT partition_no, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
       deliveries - messages AS redeliveries, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps,
       sum(greatest(gap, 0))::BIGINT AS missing, max(greatest(gap, 0)) AS longest_gap,
       count(*) FILTER (marked.rewinds) AS rewinds
FROM marked GROUP BY partition_no"""


def record_device_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record with its device's attributes as of the record's arrival time.

    If a device moves to another site, its earlier records keep the old site. ``found`` is
    false if the device was unknown or deleted at arrival time.
    """
    devices = load_timeline(spark, data_dir, DEVICES)
    return records.enrich_as_of(
        _read_messages(spark, data_dir),
        devices,
        "device",
        ["site", "status", "firmware"],
    )


RECORD_DEVICE_LOOKUP_SQL = f"""WITH {TIMELINE_CTES},
{json_ctes("SELECT value FROM record_messages UNION ALL SELECT image FROM timeline")},
named AS (SELECT seq, arrived_at, {field_text_sql("value", "device")} AS device
          FROM record_messages WHERE value IN (FROM objects)),
devices AS (
    SELECT row_key AS device, coalesce(committed_at, TIMESTAMP '0001-01-01') AS arrived_at,
           last(image ORDER BY place) AS image
    FROM timeline WHERE db_name = 'fleet' AND table_name = 'devices' GROUP BY ALL)
SELECT seq, device, image IS NOT NULL AS found, {field_text_sql("image", "site")} AS site,
       {field_text_sql("image", "status")} AS status, {field_text_sql("image", "firmware")} AS firmware
FROM named ASOF LEFT JOIN devices USING (device, arrived_at)"""


def record_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the record topic exactly once, keeping the first delivery of each message.

    Messages are deduplicated by partition and offset, so redeliveries are dropped regardless of their
    delay or payload.
    """
    feed = build_ordered_feed(_read_messages(spark, data_dir), col("seq"))
    deduplicated = streams.read_landed_records(
        replay_feeds(streams.start_record_landing, feed)
    )
    return deduplicated.select(
        "partition_no", "msg_offset", "seq", "msg_key", "value", "arrived_at"
    )


RECORD_DEDUP_STREAM_SQL = """
SELECT partition_no, msg_offset, seq, msg_key, value, arrived_at
FROM record_messages QUALIFY seq = min(seq) OVER (PARTITION BY partition_no, msg_offset)"""


def rule_bound_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest bounds for each source's numeric fields, as candidates for new rules.

    The bounds lie three interquartile ranges beyond the exact quartiles, and ``outside`` is the number
    of values that they would reject. A field needs at least 30 numeric values.
    """
    return records.suggest_bounds(_read_messages(spark, data_dir))


RULE_BOUND_SUGGESTIONS_SQL = rf"""WITH {RECORD_CTES},
numbers AS (SELECT source, field, field_text::DECIMAL(32,9) AS number FROM record_fields
            WHERE field <> 'source' AND regexp_full_match(field_text, '-?\d{{1,18}}(\.\d{{1,9}})?')),
quartiles AS (
    SELECT source, field, list(number ORDER BY number)[(count(*) + 3) // 4] AS q1,
           list(number ORDER BY number)[(3 * count(*) + 3) // 4] AS q3
    FROM numbers GROUP BY source, field HAVING count(*) >= 30)
SELECT source, field, count(*) AS value_count, (4 * q1 - 3 * q3)::DOUBLE AS lower_bound,
       (4 * q3 - 3 * q1)::DOUBLE AS upper_bound,
       count(*) FILTER (number < 4 * q1 - 3 * q3 OR number > 4 * q3 - 3 * q1) AS outside
FROM numbers JOIN quartiles USING (source, field) GROUP BY ALL"""
