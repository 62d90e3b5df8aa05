"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"

# Names the operators use for internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "origin",
    "payload",
    "owner",
    "ticket",
    "count",
    "removed",
    "pieces",
    "a.b",
]

_SYLLABLES = "ba co de fi gu ha jo ke li mo nu pa qui re so tu ve wi xo zé".split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate one line of synthetic words, biased toward short words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    ]
    return " ".join(words).capitalize() + "."


def random_paragraphs(rng: random.Random, count: int, n_words: int = 12) -> list[str]:
    return [random_text(rng, n_words) for _ in range(count)]


def make_documents(spark, texts, partitions: int = 3):
    """Build a documents DataFrame from texts (assigned ids from 0) or ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCS_SCHEMA).repartition(partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in records(df)}


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df) -> None:
    assert not [
        marker
        for marker in ("Python", "InArrow", "InPandas")
        if marker in get_executed_plan(df)
    ]
