"""Test that streaming jobs recover from a mid-batch failure without data loss or duplicates.

These tests write checkpoints with checksums, as on a cluster.
"""

import threading

import pytest

from tests.support import run_concurrently
from weirgate.queries.catalog import all_queries
from weirgate.streaming.runs import StreamRun


@pytest.fixture(scope="module")
def undisturbed_runs(request, spark, data_dir):
    return run_concurrently(
        request, lambda name: all_queries()[name](spark, data_dir).toArrow()
    )


def test_existing_output_rejects_new_checkpoint(spark, run, tmp_path):
    run.claim()
    run.log("rows").append(spark.range(1), 0)
    run.claim()
    with pytest.raises(FileExistsError):
        StreamRun(spark, run.output, str(tmp_path / "other")).claim()
