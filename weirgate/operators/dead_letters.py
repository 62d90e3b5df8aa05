"""Collect malformed input from the message feeds into a common dead-letter schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weirgate.functions.text import decode_utf8
from weirgate.operators.errors import filter_rejected
from weirgate.operators.people import parse_people
from weirgate.operators.records import parse_records
from weirgate.operators.sensors import parse_sensors

DEAD_LETTER_SCHEMA = (
    "feed string, ref string, reason string, raw_text string, seen_at timestamp_ntz"
)


def build_dead_letters(
    records: DataFrame, people: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Return every rejected message with its reason, full raw text and a ``ref`` that locates it in its feed."""
    rejected_records = (
        parse_records(records.select("seq", "value", "arrived_at"))
        .filter("source IS NULL")
        .selectExpr(
            "'records' AS feed",
            "string(seq) AS ref",
            """CASE WHEN value IS NULL THEN 'null_value'
                    WHEN fields IS NULL THEN 'not_object' ELSE 'no_source' END AS reason""",
            "value AS raw_text",
            "arrived_at AS seen_at",
        )
    )
    rejected_people = (
        filter_rejected(parse_people(people))
        .withColumn("text", decode_utf8(col("value")))
        .selectExpr(
            "'people'",
            "concat(topic, '/', partition_no, '/', msg_offset)",
            "error",
            "text",
            "sent_at",
        )
        .distinct()
    )
    rejected_sensors = filter_rejected(parse_sensors(sensors)).selectExpr(
        "'sensors'", "string(seq)", "error", "value", "arrived_at"
    )
    return rejected_records.union(rejected_people).union(rejected_sensors)
