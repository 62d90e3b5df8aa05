"""Print any stream to text files, with an optional tag to identify it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit
from pyspark.sql.streaming import StreamingQuery

from weirgate.functions.text import to_json_line
from weirgate.streaming.runs import StreamRun


def start_printing(
    rows: DataFrame,
    run: StreamRun,
    tag: str | None = None,
    columns: Sequence[str] = ("*",),
) -> StreamingQuery:
    """Append each row exactly once to the ``lines`` text output as JSON, prefixed with ``tag> `` if a tag is given."""
    line = concat(lit(f"{tag}> " if tag else ""), to_json_line(*columns))
    return run.start(rows.select(line.alias("value")), run.log("lines", "text").append)


def read_printed_lines(run: StreamRun) -> DataFrame:
    return run.log("lines", "text").read("value string").toDF("line")
