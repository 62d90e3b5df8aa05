"""Error handling for malformed input. Parsers flag it in an ``error`` column, which is null for valid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, concat, lit

from weirgate.functions.text import to_json_line


def fail_on_error(parsed: DataFrame, *context_cols: str) -> DataFrame:
    """Fail the job on the first invalid row, reporting its ``error`` and the values of ``context_cols``.

    The assertion runs in a filter because Spark would prune it if it were an unused column.
    """
    message = concat(lit("bad input: "), to_json_line("error", *context_cols))
    return parsed.filter(assert_true(col("error").isNull(), message).isNull())


def filter_valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter("error IS NULL").drop("error")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter("error IS NOT NULL")
