"""Test helpers for building small tables and comparing results."""

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirgate.sources.tables import SCHEMAS, stream_path


def arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. ``schema`` is a DDL string or a raw table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(spark, rows, schema):
    return spark.createDataFrame(
        arrow_table(rows, schema), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def run_duckdb(data_dir, sql):
    """Run a DuckDB query against the raw tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6g}" for value in row if isinstance(value, float)
    ]


def to_sorted_tuples(result):
    """Return the rows of a DataFrame, Arrow table or iterable as tuples in a deterministic order."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(tuple, result), key=_sort_key)


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(actual, expected):
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} instead of {expected_row}, among {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(expected)


def assert_same_table(actual, expected):
    """Assert that a DataFrame and an Arrow table have the same column names, types and rows."""
    actual = actual.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def physical_plan(df):
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().simpleString()


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings. A value of None unsets the key."""

    def apply_settings(values):
        for key, value in values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    original_settings = {key: spark.conf.get(key, None) for key in settings}
    apply_settings(settings)
    try:
        yield
    finally:
        apply_settings(original_settings)


def run_concurrently(request, func):
    """Run ``func(name)`` concurrently for each selected test that uses the requesting fixture.

    Return the completed futures, keyed by each test's ``name`` parameter. Queries on a few rows are
    dominated by single-threaded planning, so running several at once takes little longer than one.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            test.callspec.params["name"]: pool.submit(
                func, test.callspec.params["name"]
            )
            for test in tests
        }


class LandingZone:
    """A landing directory for a raw table, to which tests add Parquet files."""

    def __init__(self, spark, base_dir, name):
        self.folder = Path(base_dir, name)
        self.name = name
        self.folder.mkdir(parents=True)
        self.stream = stream_path(spark, str(self.folder), name)

    def add(self, rows):
        staging_path = self.folder / "_draft"
        pq.write_table(arrow_table(rows, self.name), staging_path)
        staging_path.rename(self.folder / f"{uuid.uuid4().hex}.parquet")
