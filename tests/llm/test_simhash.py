import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    random_text,
    records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table, to_sorted_tuples
from weirgate.llm.hamming import choose_segments, split_segments, find_spanning_edges
from weirgate.llm.simhash import drop_near_duplicates, find_near_duplicates


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                components[src] | components[dst], components[src] | components[dst]
            )
    return components


def brute_force_edges(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def flip_random_bits(rng, value, count):
    return to_signed_int64(
        value % 2**64 ^ sum(1 << bit for bit in rng.sample(range(64), count))
    )


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(2), []
    for _ in range(8):
        words = random_text(rng, 250).split()
        for _ in range(8):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "ONE",
        "É",
        "é",
        "a\x0bb c",
        "A b c",
        "ha " * 70_000 + "ho",
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, "the same id"),
        (None, texts[9]),
        (None, "nameless"),
    ]


def test_components_match_brute_force_and_deduplicate_to_one_row_each(spark, rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = groups(fingerprints, brute_force_edges(set(fingerprints), 4))
    assert max(map(len, components.values())) > 2
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in components[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                fingerprint,
                min(set(member_ids) - {None}, default=None),
                len(member_ids),
            )
        )
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    assert_same_rows(find_near_duplicates(docs_df), expected)

    deduplicated_rows = records(drop_near_duplicates(docs_df))
    canonical_rows = {
        row
        for row, (doc_id, _, component_id, _) in zip(rows, expected)
        if doc_id == component_id
    }
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in deduplicated_rows], canonical_rows
    )
    assert_conflicting_columns_preserved(deduplicated_rows)


@pytest.mark.parametrize("n_segments, distance", [(2, 4), (3, 4), (3, 1)])
def test_splitting_skewed_bucket_preserves_components(
    spark, large_plans, n_segments, distance
):
    rng = random.Random(3)
    fingerprints = {flip_random_bits(rng, -77, rng.randrange(5)) for _ in range(150)}
    for _ in range(150):
        value = to_signed_int64(rng.getrandbits(64))
        fingerprints |= {
            value,
            flip_random_bits(rng, value, rng.choice([distance, distance + 1])),
        }
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = to_sorted_tuples(
        find_spanning_edges(
            fingerprints_df,
            distance,
            split_segments(n_segments, distance),
            block_size=4,
        )
    )
    assert groups(fingerprints, edges) == groups(
        fingerprints, brute_force_edges(fingerprints, distance)
    )
    assert len(edges) < 2 * len(fingerprints)


def test_larger_corpus_uses_fewer_segments():
    assert [len(choose_segments(count, 4)) for count in (10**6, 10**10)] == [3, 2]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
