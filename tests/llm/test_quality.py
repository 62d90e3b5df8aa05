import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents,
    random_text,
    records,
    with_conflicting_columns,
)
from tests.support import table, to_sorted_tuples
from weirgate.llm import quality
from weirgate.llm.learning import (
    bounded_sample,
    fit_logistic,
    get_consistent_labels,
    sigmoid,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def corrupt_text(text, variant):
    """Return a synthetic low-quality version of the text."""
    words = text.split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return variants[variant % len(variants)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    clean_texts = [random_text(rng, rng.randrange(20, 200)) for _ in range(400)]
    return [
        corrupt_text(text, doc_id) if doc_id % 5 == 0 else text
        for doc_id, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def measured(spark, texts):
    return quality.compute_corpus_statistics(
        make_documents(
            spark, [*texts, (None, texts[1]), (1, texts[1]), (2, None), (3, "")]
        )
    )


@pytest.fixture(scope="module")
def model(spark, measured):
    return quality.fit_quality(
        measured,
        table(
            spark,
            [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(100)],
            LABELS_SCHEMA,
        ),
    )


def test_fit_logistic_recovers_weights_from_preferences():
    differences = np.random.default_rng(9).normal(size=(500, 3))
    weights = np.array([2.0, -1.0, 0.0])
    assert fit_logistic(
        differences, sigmoid(differences @ weights), 1e-6
    ) == pytest.approx(weights, abs=1e-3)


def test_classifies_held_out_documents(spark, texts, model):
    rows = collect_by_id(quality.score_quality(make_documents(spark, texts), model))
    assert [rows[doc_id]["predicted"] for doc_id in range(400)] == [
        int(doc_id % 5 > 0) for doc_id in range(400)
    ]
    filtered_df = quality.drop_low_quality(make_documents(spark, texts), model)
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        row for row in enumerate(texts) if row[0] % 5
    )


def test_fits_with_custom_preferences_and_reject_share(spark, texts, measured):
    ids_by_length = sorted(range(4, 400), key=lambda doc_id: len(texts[doc_id]))
    prefer_longer_df = table(
        spark,
        list(zip(ids_by_length[100:], ids_by_length)),
        "better_id bigint, worse_id bigint",
    )
    model = quality.fit_quality(
        measured,
        table(spark, [], LABELS_SCHEMA),
        prefer_longer_df,
        reject_share=0.75,
        max_pairs=200,
    )
    accepted_ids = set(
        collect_by_id(
            quality.score_quality(measured, model, col("statistics")).filter(
                "predicted = 1"
            )
        )
    )
    assert len(accepted_ids) == pytest.approx(101, abs=2)
    assert not accepted_ids & set(ids_by_length[:200])


def test_handles_edge_case_rows(spark, texts, model):
    text_with_trailing_spam = texts[1] + " " + "$$$ buy " * 200_000
    edge_cases = [
        (None, texts[1]),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, texts[1]),
        (4, texts[1]),
        (5, text_with_trailing_spam),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, edge_cases)).withColumn(
        "score", lit("replaced")
    )
    rows = records(quality.score_quality(docs_df, model))
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert len(rows) == len(edge_cases) and scores[1] == scores[2] == scores[3] == 0
    assert 0 <= scores[5] < quality.SCORE_THRESHOLD <= scores[4] == scores[None] <= 1
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("some_texts", [[], ["Some words.", "$$$ $$$"]])
def test_rejects_nothing_without_labels(spark, some_texts):
    docs_df = make_documents(spark, some_texts)
    model = quality.fit_quality(
        quality.compute_corpus_statistics(docs_df), table(spark, [], LABELS_SCHEMA)
    )
    assert quality.drop_low_quality(docs_df, model).count() == len(some_texts)


def test_ignores_invalid_labels_and_caps_sample_size(spark):
    labels_df = table(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (2, 1),
            (3, None),
            (None, 1),
            (4, 7),
            (5, 0),
            (5, None),
        ],
        LABELS_SCHEMA,
    )
    assert to_sorted_tuples(get_consistent_labels(labels_df)) == [(1, 1), (5, 0)]
    assert [
        bounded_sample(spark.range(count), ["id"], 50).count() for count in (20, 5000)
    ] == [20, 50]
