import os
from contextlib import ExitStack

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import configured
from weirgate.plans.sizing import BROADCAST_SETTING, SMALL_INPUT_SETTING
from weirgate.session import LOCAL_CHECKPOINT_SETTINGS, build_session
from weirgate.sources.tables import SCHEMAS
from weirgate.streaming.runs import StreamRun

# Test inputs are tiny, so the JVM is tuned for fast startup rather than throughput.
FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseTransparentHugePages"

PLAN_CONFIGS = {
    "small": {},
    "broadcast": {SMALL_INPUT_SETTING: "0"},
    "salted": {SMALL_INPUT_SETTING: "0", BROADCAST_SETTING: "0"},
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run all queries on this folder under TEST_DATA_DIR, not on odd rows",
    )
    parser.addoption(
        "--plans",
        default="small",
        choices=PLAN_CONFIGS,
        help="force the plans that large inputs get",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone. This zone has a DST transition on 10 March 2024.
        "spark.sql.session.timeZone": "America/St_Johns",
        **LOCAL_CHECKPOINT_SETTINGS,
    }
    session = build_session(
        "weirgate-tests", settings | PLAN_CONFIGS[request.config.getoption("--plans")]
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{request.config.getoption('--tables') or 'sf0.01'}"


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if request.config.getoption("--tables"):
        return request.getfixturevalue("sample_dir")
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def split_dir(data_dir, tmp_path_factory):
    """Return a directory with each table shuffled and split into three files."""
    output_dir = tmp_path_factory.mktemp("split")
    for table_name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        (output_dir / f"{table_name}.parquet").mkdir()
        for file_index, row_indices in enumerate(
            np.array_split(np.random.default_rng(6).permutation(table.num_rows), 3)
        ):
            pq.write_table(
                table.take(row_indices),
                output_dir / f"{table_name}.parquet" / f"{file_index}.parquet",
            )
    return str(output_dir)


@pytest.fixture(params=["data_dir", "split_dir"])
def one_or_several_files(request):
    """Provide single-file tables (streamed in batches with restarts in between) and multi-file tables (read in place)."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["data_dir", "sample_dir"])
def either_dir(request):
    """Provide the edge-case tables with large-input plans, then the sample tables with their default plans."""
    if request.param == "data_dir":
        request.getfixturevalue("large_plans")
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override session settings for one test. A value of None unsets the key."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def large_plans(configure):
    """Give a test's few rows the sliced windows and salted joins that large inputs get."""
    configure(PLAN_CONFIGS["salted"])


@pytest.fixture
def run(spark, tmp_path):
    return StreamRun(spark, str(tmp_path / "output"), str(tmp_path / "checkpoint"))
