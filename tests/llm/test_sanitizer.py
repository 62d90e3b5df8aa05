"""Tests for PII sanitization. All names, addresses and numbers are synthetic."""

import math
import random
import re

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    collect_by_id,
    make_documents,
    records,
    with_conflicting_columns,
)
from tests.support import table, to_sorted_tuples
from weirgate.llm.sanitizer import Policy, compute_disclosure_scores, sanitize


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

CORPUS = [
    "Write to Quellmann at q@example.org about the garden.",
    "Ask q@example.org, the Quellmann and Zyx desk.",
    "Our Zyx mail is Q@example.org today.",
    "The garden of quellmann😀 and ZYX is open.",
    *["Call Bartholomew on +1 (555) 010-0000."] * 5,
    *[f"The queen opens garden number {number} today." for number in range(1991)],
]
BACKGROUND_TEXTS = [
    f"Write to us or call the queen at the bar, room {number}." for number in range(200)
]


def reference_spans(text):
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def span_tuples(row):
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


@pytest.fixture(scope="module")
def no_terms(spark):
    return table(spark, [], "term string, substitute string")


def test_identifier_spans_match_reference_regexes(spark, no_terms):
    rng = random.Random(7)
    fragments = [
        *"a_.@+- (é😀\n019",
        "a@b.c",
        "1.2.3.4",
        "255.",
        "256",
        "00000000000",
        "4111 1111 1111 1111",
        "+44 20 7946",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    sanitized_df = sanitize(make_documents(spark, texts), terms=no_terms)
    rows = records(sanitized_df)
    assert {kind for row in rows for kind, _, _ in span_tuples(row)} == set(
        REFERENCE_DETECTORS
    )
    for row in rows:
        assert span_tuples(row) == reference_spans(row["text"])
        redacted_indices = {
            index for _, start, end in span_tuples(row) for index in range(start, end)
        }
        remaining_text = "".join(
            char
            for index, char in enumerate(row["text"])
            if index not in redacted_indices
        )
        assert re.sub(r"\[\w+\]", "", row["sanitized"]) == remaining_text
    assert_no_python_udfs(sanitized_df)


def test_disclosure_is_mutual_information_over_information_content(spark):
    scores = dict(
        to_sorted_tuples(compute_disclosure_scores(make_documents(spark, CORPUS)))
    )
    information_content = math.log(2000 / 3)
    assert scores["quellmann"] == pytest.approx(
        math.log(2000 * 2 / (3 * 3)) / information_content
    )
    assert scores["the"] == pytest.approx(
        math.log(2000 * 2 / (3 * 1994)) / information_content
    )
    assert scores["garden"] == pytest.approx(
        math.log(2000 * 1 / (3 * 1993)) / information_content
    )
    assert scores["bartholomew"] == pytest.approx(1)
    assert "queen" not in scores


def test_generalizes_or_removes_sensitive_terms_across_corpus(spark, large_plans):
    rows = collect_by_id(
        sanitize(make_documents(spark, CORPUS), Policy(max_disclosure=0.9))
    )
    assert rows[1]["sanitized"] == " [email], the que* and  ."
    assert rows[3]["sanitized"] == "The garden of que*😀 and  is open."
    assert span_tuples(rows[3]) == [("generalized", 14, 23), ("removed", 29, 32)]
    assert rows[4]["sanitized"] == "   [phone]."
    assert all(rows[doc_id]["sanitized"] == CORPUS[doc_id] for doc_id in range(9, 2000))


def test_masks_name_near_email_that_occurs_once(spark):
    texts = [
        "Write to Quellmann at q@example.org.",
        *["Call Bartholomew at +1 (555) 010-0000."] * 3,
        *BACKGROUND_TEXTS,
    ]
    rows = collect_by_id(sanitize(make_documents(spark, texts)))
    expected = [
        "Write to que* at [email].",
        *["Call bar* at [phone]."] * 3,
        *BACKGROUND_TEXTS,
    ]
    assert [rows[doc_id]["sanitized"] for doc_id in range(len(texts))] == expected


def test_name_far_from_email_counts_as_cooccurrence(spark):
    distant_name_texts = [
        f"Quellmann {'to ' * length}q@example.org" for length in (9, 20, 30)
    ]
    scores = dict(
        to_sorted_tuples(
            compute_disclosure_scores(
                make_documents(
                    spark,
                    [
                        "Quellmann at q@example.org",
                        *distant_name_texts,
                        *BACKGROUND_TEXTS,
                    ],
                )
            )
        )
    )
    assert scores["quellmann"] == pytest.approx(1)


def test_non_identifier_numbers_do_not_truncate_context_window(spark):
    text = "Early Quellmann a b c d e 12 f 4111 1111 1111 1111 g 34 h i j k l Bartholomew late"
    scores = dict(
        to_sorted_tuples(
            compute_disclosure_scores(make_documents(spark, [text, *BACKGROUND_TEXTS]))
        )
    )
    assert {term for term in scores if "*" not in term} == {
        "quellmann",
        *"abcdefghijkl",
        "12",
        "34",
        "bartholomew",
    }


def test_handles_edge_case_rows(spark):
    long_texts = {
        3: "7" * 300_000,
        4: "a" * 300_000 + "@",
        5: "x@y" + ".z" * 100_000,
        6: "1 " * 100_000,
    }
    long_texts[7] = "é 1.2.3.4," * 20_000
    edge_cases = [(None, "1.2.3.4"), (1, None), (2, ""), (2, ""), *long_texts.items()]
    rows = records(
        sanitize(with_conflicting_columns(make_documents(spark, edge_cases)))
    )
    expected = {
        None: "[ip]",
        1: "",
        2: "",
        **long_texts,
        5: "[email]",
        7: " [ip]," * 20_000,
    }
    assert len(rows) == len(edge_cases) and all(
        row["sanitized"] == expected[row["doc_id"]] for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert sanitize(make_documents(spark, [])).isEmpty()
