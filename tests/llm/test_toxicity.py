"""Tests for toxicity classification. All abusive texts are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents,
    random_text,
    records,
    with_conflicting_columns,
)
from tests.support import table
from weirgate.llm.label_model import fit_label_model
from weirgate.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, label int"
LISTED = ["idiot", "scum", "Pathetic!"]
INVENTED = ["grakk", "snurl", "blörch", "zwanth"]


def make_corpus(get_toxic_words):
    """Generate random texts, inserting a few toxic words into every eighth one."""
    rng, texts = random.Random(10), []
    for doc_id in range(640):
        words = random_text(rng, rng.randrange(20, 120)).split()
        for word in get_toxic_words(rng, doc_id) if doc_id % 8 == 0 else []:
            words.insert(rng.randrange(len(words)), word)
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def texts():
    return make_corpus(
        lambda rng, doc_id: rng.choices(LISTED if doc_id % 16 else INVENTED, k=3)
    )


@pytest.fixture(scope="module")
def model(spark, texts):
    docs_df = with_conflicting_columns(
        make_documents(spark, [*texts, (None, None), (1, ""), (0, texts[0])])
    )
    return fit_toxicity(
        docs_df,
        table(
            spark,
            [(None, 1), *[(n, int(n % 8 == 0)) for n in range(320)]],
            LABELS_SCHEMA,
        ),
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(11)
    is_toxic = rng.random(50_000) < 0.25
    firing_rates = np.where(
        is_toxic[:, None], [0.8, 0.6, 0.7, 0.5, 0.1], [0.02, 0.05, 0.1, 0.2, 0.5]
    )
    fired = rng.random(firing_rates.shape) < firing_rates
    noisy_copies = fired[:, [3, 3]] ^ (rng.random((len(is_toxic), 2)) < 0.01)
    fired, polarities = np.hstack([fired, noisy_copies]), np.array(
        [1, 1, 1, 1, 0, 1, 1], bool
    )
    patterns, counts = np.unique(fired, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan), polarities)

    assert model.prior == pytest.approx(0.25, abs=0.02)
    accuracies = [
        np.mean(is_toxic[mask] == polarity)
        for mask, polarity in zip(fired.T, polarities)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.04)
    assert model.correlations[3, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    # Three correlated copies of a weak labeling function carry less weight than two accurate, independent ones.
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 1, 0, 1, 1], [1, 1, 0, 0, 0, 0, 0]], bool)
    )
    assert correlated_posterior < 0.2 and independent_posterior > 0.8


def test_flags_held_out_documents_with_listed_and_unlisted_words(spark, texts, model):
    rows = collect_by_id(score_toxicity(make_documents(spark, texts), model))
    assert [doc_id for doc_id in range(320, 640) if rows[doc_id]["predicted"]] == list(
        range(320, 640, 8)
    )


def test_learns_out_of_lexicon_words_without_labels(spark):
    texts = make_corpus(lambda rng, _: [*rng.sample(LISTED, 2), "grakk"])
    model = fit_toxicity(
        make_documents(spark, texts), table(spark, [], LABELS_SCHEMA), sample_size=200
    )
    rows = collect_by_id(
        score_toxicity(
            make_documents(spark, [*texts, "Ba grakk co grakk de grakk."]), model
        )
    )
    assert [doc_id for doc_id in sorted(rows) if rows[doc_id]["predicted"]] == list(
        range(0, 641, 8)
    )


def test_handles_edge_case_rows(spark, texts, model):
    long_text = " ".join([texts[1]] * 3000)
    edge_cases = [
        (None, texts[8]),
        (1, None),
        (2, ""),
        (3, "😀 …"),
        (4, texts[8]),
        (4, texts[8]),
    ]
    edge_cases += [(5, long_text), (6, long_text + " idiot" * 3000)]
    rows = records(
        score_toxicity(
            with_conflicting_columns(make_documents(spark, edge_cases)), model
        )
    )
    assert len(rows) == len(edge_cases) and all(0 <= row["score"] <= 1 for row in rows)
    assert {row["doc_id"] for row in rows if row["predicted"]} == {None, 4, 6}
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("wordless", [[], [None, ""]])
def test_handles_corpus_without_words(spark, wordless):
    docs_df = make_documents(spark, wordless)
    rows = records(
        score_toxicity(docs_df, fit_toxicity(docs_df, table(spark, [], LABELS_SCHEMA)))
    )
    assert [row["predicted"] for row in rows] == [0] * len(wordless)
