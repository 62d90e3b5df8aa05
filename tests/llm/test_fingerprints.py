import random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    get_executed_plan,
    records,
    with_conflicting_columns,
)
from tests.support import table
from weirgate.llm.fingerprints import WIDTH, compare_versions, diff_fingerprints

SCHEMA = "doc_id bigint, text string, new string"


def expected_digests(text):
    return {
        (xxh64_intdigest(line.encode(), 42) + 2**63) % 2**64 - 2**63
        for line in (text or "").split("\n")
        if line
    }


def numbered_paragraphs(*numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(6)
    sizes = [(rng.randrange(40), rng.randrange(40)) for _ in range(40)]
    rows = [
        (0, *[numbered_paragraphs(*rng.choices(range(50), k=size)) for size in pair])
        for pair in sizes
    ]
    rows += [
        (1, numbered_paragraphs(*range(10_000)), numbered_paragraphs(*range(3, 10_002)))
    ]
    rows += [
        (2, numbered_paragraphs(*range(900)), numbered_paragraphs(*range(500, 999)))
    ]
    rows += [
        (None, None, None),
        (3, "", "\n\n"),
        (4, None, "é😀"),
        (5, "a\nb", "b\na\nb"),
        (5, "a\nb", "b\na\nb"),
    ]
    return compare_versions(
        with_conflicting_columns(table(spark, rows, SCHEMA)), new=col("new")
    )


@pytest.fixture(scope="module")
def rows(compared):
    return records(compared)


def test_diff_recovers_exactly_the_added_and_removed_paragraphs(rows):
    assert len(rows) == 47
    for row in rows:
        old = expected_digests(row["text"])
        new = expected_digests(row["new"])
        diff = row["new_difference"]
        assert (sorted(diff["removed"]), sorted(diff["added"])) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert diff["likeness"] == (len(old & new) / len(old | new) if old | new else 1)
        assert (row["fingerprint"] == row["new_fingerprint"]) == (old == new)
        assert len(row["fingerprint"]) < 2500
    assert_conflicting_columns_preserved(rows)


def test_table_width_scales_with_diff_size_not_text_length(spark, rows):
    small_edit, rewrite = (
        next(row for row in rows if row["doc_id"] == doc_id) for doc_id in (1, 2)
    )
    assert (
        small_edit["new_difference"]["width"]
        == WIDTH
        < rewrite["new_difference"]["width"]
    )
    fingerprints = [
        (row["fingerprint"], row["new_fingerprint"]) for row in (small_edit, rewrite)
    ]
    fingerprints_df = table(spark, fingerprints, "old string, new string")
    diffs = records(
        fingerprints_df.select(diff_fingerprints(col("old"), col("new")).alias("found"))
    )
    assert [row["found"]["complete"] for row in diffs] == [True, False]
    assert set(diffs[0]["found"]["removed"]) == expected_digests(
        numbered_paragraphs(0, 1, 2)
    )


def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(compared):
    assert_no_python_udfs(compared)
    assert "Exchange" not in get_executed_plan(compared)
    assert compare_versions(table(compared.sparkSession, [], SCHEMA)).isEmpty()
