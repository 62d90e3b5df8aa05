"""Jobs that separate valid messages from malformed ones."""

from pyspark.sql import DataFrame

from weirgate.operators.dead_letters import DEAD_LETTER_SCHEMA, build_dead_letters
from weirgate.operators.records import unpack_fields
from weirgate.sinks.batch_log import BatchLog
from weirgate.sinks.files import write_with_quarantine


def unpack_records(
    messages_df: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Write and return the fields of all valid records, quarantining the other messages."""
    return write_with_quarantine(unpack_fields(messages_df, strict), output_path).drop(
        "value"
    )


def collect_dead_letters(
    records_df: DataFrame, people_df: DataFrame, sensors_df: DataFrame, output_path: str
) -> DataFrame:
    """Append rejected records that are not yet in the dead-letter table, and return the full table."""
    table = BatchLog(records_df.sparkSession, output_path)
    new_df = build_dead_letters(records_df, people_df, sensors_df).join(
        table.read(DEAD_LETTER_SCHEMA), ["feed", "ref"], "left_anti"
    )
    # Rebalance to avoid small files: rejected records are few and spread across all input splits.
    table.append(new_df.hint("rebalance"), table.next_batch())
    return table.read(DEAD_LETTER_SCHEMA)
