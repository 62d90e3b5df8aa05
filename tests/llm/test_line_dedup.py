import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import lit, split

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents,
    random_paragraphs,
    random_text,
    records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from weirgate.llm import line_dedup
from weirgate.llm.line_dedup import chunk_spans, remove_repeated_chunks

PASSAGE = random_paragraphs(random.Random(4), 30)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    shared_passage_docs = [
        random_paragraphs(rng, offset) + PASSAGE + random_paragraphs(rng, offset % 3)
        for offset in range(9)
    ]
    shared_line_docs = [
        [*random_paragraphs(rng, 4), "All rights reserved.", *random_paragraphs(rng, 4)]
        for _ in range(4)
    ]
    return [
        "\n".join(lines)
        for lines in [
            *shared_passage_docs,
            *shared_line_docs,
            3 * random_paragraphs(rng, 12),
        ]
    ]


def collect_spans(spark, texts):
    rows = collect_by_id(
        make_documents(spark, texts).select(
            "doc_id", chunk_spans(split("text", "\n")).alias("spans")
        )
    )
    return [
        [(span["start"], span["end"]) for span in rows[doc_id]["spans"]]
        for doc_id in range(len(texts))
    ]


def collect_chunks(spark, texts):
    lines_by_doc = [tuple(text.split("\n")) for text in texts]
    return [
        [lines[start:end] for start, end in spans]
        for lines, spans in zip(lines_by_doc, collect_spans(spark, texts))
    ]


def reference_chunk_spans(spark, texts):
    lines_by_doc = [text.split("\n") for text in texts]
    doc_ids_by_pair = defaultdict(list)
    runs = []
    for doc_id, lines in enumerate(lines_by_doc):
        for pair in pairwise(lines):
            doc_ids_by_pair[pair].append(doc_id)
    for doc_id, lines in enumerate(lines_by_doc):
        for _, run in groupby(
            enumerate(pairwise(lines)),
            lambda indexed_pair: doc_ids_by_pair[indexed_pair[1]],
        ):
            starts = [start for start, _ in run]
            runs.append(
                (doc_id, starts[0], "\n".join(lines[starts[0] : starts[-1] + 2]))
            )
    spans_by_doc = [[] for _ in texts]
    for (doc_id, offset, _), spans in zip(
        runs, collect_spans(spark, [run for _, _, run in runs])
    ):
        spans_by_doc[doc_id] += [(offset + start, offset + end) for start, end in spans]
    return spans_by_doc


def brute_force_dedup(texts, spans_by_doc, keep_first):
    lines_by_doc = [tuple(text.split("\n")) for text in texts]
    seen = set()
    counts = Counter(
        lines[start:end]
        for lines, spans in zip(lines_by_doc, spans_by_doc)
        for start, end in spans
    )
    for doc_id, (lines, spans) in enumerate(zip(lines_by_doc, spans_by_doc)):
        removed = set()
        for start, end in spans:
            chunk = lines[start:end]
            if (
                len(chunk) > 1
                and counts[chunk] > 1
                and (chunk in seen or not keep_first)
            ):
                removed.update(range(start, end))
            seen.add(chunk)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ), len(removed)


def test_chunk_boundaries_are_stable_across_passage_offsets(spark, texts):
    chunks_by_doc = collect_chunks(spark, texts)
    assert ["\n".join(sum(chunks, ())) for chunks in chunks_by_doc] == texts
    assert min(len(chunk) for chunks in chunks_by_doc for chunk in chunks) >= 2
    assert sum(map(len, set.intersection(*map(set, chunks_by_doc[:9])))) >= 22


@pytest.mark.parametrize("keep_first", [True, False])
def test_removal_matches_brute_force(spark, texts, keep_first):
    result = remove_repeated_chunks(make_documents(spark, texts), keep_first).drop(
        "removed_lines"
    )
    assert_same_rows(
        result,
        brute_force_dedup(texts, reference_chunk_spans(spark, texts), keep_first),
    )


@pytest.mark.parametrize("separator", ["\n", "\n\n", "\n \n\n"])
def test_fully_removes_duplicate_passages_of_any_length(spark, separator):
    rng = random.Random(7)
    texts, expected = [], []
    for passage in [
        [random_text(rng, 51)],
        *[random_paragraphs(rng, count) for count in range(2, 12)],
    ]:
        for occurrence in range(3):
            before = random_paragraphs(rng, rng.randrange(4))
            after = random_paragraphs(rng, rng.randrange(1, 4))
            texts.append(separator.join(before + passage + after))
            expected.append(separator.join(before + after) if occurrence else texts[-1])
    assert_same_rows(
        remove_repeated_chunks(make_documents(spark, texts)).select("doc_id", "text"),
        enumerate(expected),
    )


def test_fully_removes_passage_when_documents_are_duplicated(spark):
    rng = random.Random(9)
    texts, expected = [], []
    for passage in [
        [random_text(rng, 51)],
        *[random_paragraphs(rng, count) for count in range(2, 12)],
    ]:
        for doc_index in range(3):
            before = random_paragraphs(rng, rng.randrange(1, 4))
            after = random_paragraphs(rng, rng.randrange(4))
            n_copies = (1, 0, 2)[doc_index]
            texts += ["\n".join(before + passage + after)] * (1 + n_copies)
            expected += [
                "\n".join(before + after) if doc_index else texts[-1],
                *[""] * n_copies,
            ]
    assert_same_rows(
        remove_repeated_chunks(make_documents(spark, texts)).select("doc_id", "text"),
        enumerate(expected),
    )


@pytest.mark.parametrize("n_words, passage_words", [(50, 50), (500, None)])
def test_preserves_single_line_unless_it_exceeds_passage_threshold(
    spark, n_words, passage_words
):
    texts = [random_text(random.Random(8), n_words)] * 2
    result = remove_repeated_chunks(
        make_documents(spark, texts), passage_words=passage_words
    )
    assert_same_rows(result.select("doc_id", "text"), enumerate(texts))


def test_resolves_hash_collisions_by_comparing_bytes(
    spark, texts, monkeypatch, large_plans
):
    original_seeds = line_dedup._seeds
    monkeypatch.setattr(
        line_dedup,
        "_seeds",
        lambda *args: original_seeds(*args).withColumn("hash", lit(0)),
    )
    result = remove_repeated_chunks(make_documents(spark, texts)).drop("removed_lines")
    assert_same_rows(
        result, brute_force_dedup(texts, collect_spans(spark, texts), keep_first=True)
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(50_000)))
    unchanged = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, "\n\n"),
        (5, "one"),
        (6, "one"),
        *[(7, "a\nb")] * 2,
        (8, long_text),
    ]
    duplicates = [(None, "a\nb"), (9, long_text), (10, "\n".join(["same"] * 1000))]
    rows = records(
        remove_repeated_chunks(
            with_conflicting_columns(make_documents(spark, unchanged + duplicates))
        )
    )
    actual = [(row["doc_id"], row["text"]) for row in rows]
    assert 32 <= dict(actual)[10].count("same") < 70
    assert_same_rows(
        [row for row in actual if row[0] != 10], [*unchanged, (None, ""), (9, "")]
    )
    assert_conflicting_columns_preserved(rows)


def test_empty_input(spark):
    assert remove_repeated_chunks(make_documents(spark, [])).isEmpty()
