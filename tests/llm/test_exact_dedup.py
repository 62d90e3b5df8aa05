import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from weirgate.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from weirgate.llm.radix_trie import RadixTrie

KEYS = st.text("ab", max_size=6).map(str.encode)
LONG_TEXT = "long " * 200_000
EDGE_CASE_ROWS = [
    *[
        (-(2**63), None),
        (2**63 - 1, ""),
        (None, ""),
        (None, "nameless"),
        (None, "nameless"),
    ],
    *[
        (1, "twice"),
        (1, "twice"),
        (1, "same id"),
        (2, LONG_TEXT + "a"),
        (3, LONG_TEXT + "b"),
        (4, LONG_TEXT + "a"),
    ],
    *[(5, "é"), (6, "é"), (7, "Twice"), (8, "twice "), (9, "\0")],
]


def brute_force_dedup(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(
                keep_id
            ), hashlib.sha256(text.encode()).hexdigest()


@settings(database=None, deadline=None)
@given(st.lists(KEYS), KEYS)
def test_trie_matches_dict_and_spills_keys_outside_prefix(keys, keep_prefix):
    trie, expected = RadixTrie(), {}
    for value, key in enumerate(keys):
        assert trie.setdefault(key, value) == expected.setdefault(key, value)
    assert trie.label_bytes == len(
        {key[: end + 1] for key in keys for end in range(len(key))}
    )
    assert sorted(trie.spill(keep_prefix)) == [
        value for key, value in expected.items() if not key.startswith(keep_prefix)
    ]
    retained = {
        key: value for key, value in expected.items() if key.startswith(keep_prefix)
    }
    assert {key: trie.setdefault(key, -1) for key in retained} == retained
    assert (sorted(trie.spill()), trie.label_bytes) == (list(retained.values()), 0)


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_edge_case_rows(spark, keep, choose):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    assert_same_rows(
        find_exact_duplicates(docs, keep), brute_force_dedup(EDGE_CASE_ROWS, choose)
    )


def test_handles_hash_collisions_frequent_spills_and_skew(
    spark, configure, large_plans
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "999"})
    rng = random.Random(1)
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else str(rng.randrange(300)))
        for doc_id in rng.sample(range(900), 900)
    ]
    actual = find_exact_duplicates(
        make_documents(spark, rows, partitions=5), hash_bits=1, trie_bytes=0
    )
    assert_same_rows(actual, brute_force_dedup(rows, min))


def test_drop_duplicates_keeps_one_unchanged_row_per_text(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    rows = records(deduplicated)
    expected = set(EDGE_CASE_ROWS) - {(2**63 - 1, ""), (None, ""), (4, LONG_TEXT + "a")}
    assert_same_rows([(row["doc_id"], row["text"]) for row in rows], expected)
    assert_conflicting_columns_preserved(rows)


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
