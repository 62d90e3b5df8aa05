"""Test the late-data and quarantine side outputs of streaming jobs. All person and sensor data is synthetic."""

from datetime import datetime

from tests.support import LandingZone, assert_same_rows
from weirgate.streaming import people, sensors


def test_late_reading_is_written_to_side_output_once(spark, run, tmp_path):
    lines = LandingZone(spark, tmp_path, "sensor_lines")
    on_time_ts = datetime(1970, 1, 1, 1, 9, 59)
    late_ts = datetime(1970, 1, 1, 1, 10)
    first_batch = [
        (1, "s,0,1.0", on_time_ts),
        (2, "s,3599,50.0", late_ts),
        (3, "s,3599,60.0", late_ts),
    ]
    for batch in (first_batch, [(4, "s,0,2.0", late_ts), (5, "s,3599,70.0", late_ts)]):
        lines.add(batch)
        sensors.start_hourly_windows(lines.stream, run).awaitTermination()
    assert_same_rows(run.log("late").read().select("seq", "temperature"), [(2, 50.0)])
    assert_same_rows(
        sensors.read_hourly_windows(run),
        [("s", datetime(1970, 1, 1), 1, 1, 1.0, 1.0, 1.0)],
    )


def test_invalid_message_is_quarantined_once_and_not_upserted(spark, run, tmp_path):
    topic = LandingZone(spark, tmp_path, "person_messages")
    valid = (0, "people", 0, None, b"ann,a,1", datetime(2024, 3, 4))
    invalid = (1, "people", 0, None, b"bob,b,1 ", datetime(2024, 3, 5))
    for batch in ([valid, invalid], [invalid]):
        topic.add(batch)
        people.start_upserts(topic.stream, run).awaitTermination()
    assert_same_rows(
        people.get_latest_people_table(run).read().select("id", "name"), [(1, "ann")]
    )
    assert_same_rows(
        people.get_quarantine_table(run).read().select("msg_offset", "error"),
        [(1, "bad_id")],
    )
