"""A weakly supervised toxicity classifier, based on Ratner et al., "Data Programming" (2016).

Lexicon and pattern voters (labeling functions) run over the full corpus, a generative model combines
their votes into soft labels, and a linear bag-of-words classifier is trained on those. Optional manual
labels supply an extra lexicon and anchor the generative model; the classifier never uses them directly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, make_valid_utf8, xxhash64

from weirgate.llm.corpus import (
    pack_columns,
    split_batches_by_bytes,
    unpack_columns,
    text_or_empty,
)
from weirgate.llm.label_model import LabelModel, fit_label_model
from weirgate.llm.learning import (
    SparseMatrix,
    bounded_sample,
    fit_logistic,
    get_consistent_labels,
    sigmoid,
)
from weirgate.llm.lexicons import TokenizedTexts, distinct_pairs, mine_lexicon
from weirgate.llm.toxicity_voters import (
    ABUSE,
    HANDWRITTEN_VOTERS,
    Voter,
    build_lexicon_voters,
)
from weirgate.plans.workspace import materialize

SAMPLE_SIZE = 10_000
"""Maximum number of documents per class used to mine a lexicon and to fit the classifier."""
MAX_VOTERS = 18
"""Limits the number of distinct vote patterns, which bounds the label model's input regardless of corpus size."""

# Ridge (L2) penalties for the per-term weights, and for the intercept and the two features pooled over all terms.
_TERM_PENALTY = 1.0
_POOLED_PENALTIES = (0.01, 0.1, 0.1)


@dataclass(frozen=True)
class ToxicityModel:
    voters: Sequence[Voter]
    label_model: LabelModel
    vocabulary: Sequence[str]
    weights: np.ndarray


def _vote_bitmask(text: Column, voters: Sequence[Voter]) -> Column:
    """Return a bitmask of the voters that fire on the text."""

    @arrow_udf("bigint")
    def vote_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in map(TokenizedTexts, split_batches_by_bytes(batches)):
            yield pa.array(
                sum(
                    voter.fires(tokens).astype(np.int64) << bit
                    for bit, voter in enumerate(voters)
                )
            )

    return vote_udf(text)


def _term_usage(tokens: TokenizedTexts, vocabulary: Sequence[str]) -> pa.StructArray:
    rows, terms = tokens.hits(vocabulary)
    distinct_rows, distinct_terms = distinct_pairs(rows, terms)
    offsets = np.searchsorted(distinct_rows, np.arange(len(tokens.counts) + 1)).astype(
        np.int32
    )
    n_hits = np.bincount(rows, minlength=len(tokens.counts))
    columns = [pa.ListArray.from_arrays(offsets, distinct_terms), n_hits, tokens.counts]
    return pa.StructArray.from_arrays(columns, ["terms", "n_hits", "n_words"])


def _build_features(usage: pa.StructArray, n_terms: int) -> SparseMatrix:
    """Build the feature matrix: one binary indicator per term, then the intercept, hit count and hit density."""
    terms = usage.field("terms")
    n_hits = usage.field("n_hits").to_numpy()
    n_words = usage.field("n_words").to_numpy()
    pooled = np.stack(
        [np.ones(len(usage)), np.log1p(n_hits), np.sqrt(100 * n_hits / (n_words + 50))]
    )
    columns, rows = np.indices(pooled.shape).reshape(2, -1)
    return SparseMatrix(
        np.append(pc.list_parent_indices(terms).to_numpy(), rows),
        np.append(terms.flatten().to_numpy(), n_terms + columns),
        np.append(np.ones(len(terms.flatten())), pooled),
        (len(usage), n_terms + len(pooled)),
    )


def _stratified_sample(
    texts: DataFrame, targets: DataFrame, join_key: str, size: int
) -> DataFrame:
    """Sample up to ``size`` keys per class (threshold 0.5) and return each distinct ``text`` with its ``target``."""
    strata = [
        bounded_sample(targets.filter(condition), [join_key], size)
        for condition in ("target >= 0.5", "target < 0.5")
    ]
    sampled = texts.join(broadcast(strata[0].union(strata[1])), join_key)
    return materialize(sampled.groupBy("text").agg(F.max("target").alias("target")))


def _mine_sample_lexicon(sample: DataFrame) -> list[str]:
    return mine_lexicon(sample.filter("target >= 0.5"), sample.filter("target < 0.5"))


def _infer_soft_labels(
    texts: DataFrame, labels: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model on all votes, and return it with the posterior of each ``text_hash`` as ``target``."""
    votes = materialize(
        texts.select(
            "doc_id", "text_hash", _vote_bitmask(col("text"), voters).alias("votes")
        )
    )
    vote_counts = (
        votes.join(labels, "doc_id", "left")
        .groupBy("votes", "target")
        .count()
        .toArrow()
    )
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("target", "ascending")])

    def unpack_votes(bitmasks: np.ndarray) -> np.ndarray:
        return (bitmasks[:, None] >> np.arange(len(voters)) & 1).astype(bool)

    bitmasks, known_labels, counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    model = fit_label_model(
        unpack_votes(bitmasks),
        counts,
        known_labels,
        np.array([voter.toxic for voter in voters]),
    )
    bitmasks = np.unique(bitmasks)
    targets = pa.table(
        {"votes": bitmasks, "target": model.posterior(unpack_votes(bitmasks))}
    )
    posteriors = texts.sparkSession.createDataFrame(targets)
    distinct_votes = votes.select("text_hash", "votes").distinct()
    return model, materialize(
        distinct_votes.join(broadcast(posteriors), "votes").drop("votes")
    )


def _fit_classifier(sample: DataFrame, vocabulary: Sequence[str]) -> np.ndarray:
    @arrow_udf("struct<terms: array<bigint>, n_hits: bigint, n_words: bigint>")
    def term_usage_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in map(TokenizedTexts, split_batches_by_bytes(batches)):
            yield _term_usage(tokens, vocabulary)

    rows = sample.select(
        xxhash64("text").alias("order"), term_usage_udf("text").alias("usage"), "target"
    )
    rows = rows.toArrow().sort_by("order")
    penalty = np.append(np.full(len(vocabulary), _TERM_PENALTY), _POOLED_PENALTIES)
    return fit_logistic(
        _build_features(rows["usage"].combine_chunks(), len(vocabulary)),
        rows["target"].to_numpy(),
        penalty,
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = HANDWRITTEN_VOTERS,
    sample_size: int = SAMPLE_SIZE,
) -> ToxicityModel:
    """Train a model from a corpus and a possibly empty set of ``(doc_id, label)`` rows, where 1 means toxic.

    The label model is fitted on the votes for all documents. Null and conflicting labels are ignored,
    and the samples are deduplicated by text.
    """
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    labels = materialize(
        get_consistent_labels(labels).select(
            "doc_id", col("label").cast("double").alias("target")
        )
    )
    if len(voters) + len(build_lexicon_voters([])) > MAX_VOTERS:
        raise ValueError(
            f"there may be {MAX_VOTERS} voters at most, the mined ones included"
        )
    lexicon = _mine_sample_lexicon(
        _stratified_sample(texts, labels, "doc_id", sample_size)
    )
    voters = [*voters, *build_lexicon_voters(lexicon)]
    label_model, posteriors = _infer_soft_labels(texts, labels, voters)
    sample = _stratified_sample(texts, posteriors, "text_hash", sample_size)
    vocabulary = list(dict.fromkeys([*_mine_sample_lexicon(sample), *ABUSE]))
    return ToxicityModel(
        voters, label_model, vocabulary, _fit_classifier(sample, vocabulary)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the document is toxic, and ``predicted``, which is 1 if ``score >= 0.5``.

    Both depend only on the text, so duplicate rows get the same result. Null and empty texts get
    the same score as any text with no vocabulary terms.
    """
    vocabulary = model.vocabulary
    weights = model.weights

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in map(TokenizedTexts, split_batches_by_bytes(batches)):
            yield pa.array(
                sigmoid(
                    _build_features(_term_usage(tokens, vocabulary), len(vocabulary))
                    @ weights
                )
            )

    scored = pack_columns(docs, score=score_udf(make_valid_utf8(text_or_empty())))
    return unpack_columns(
        scored, score=col("score"), predicted=(col("score") >= 0.5).cast("int")
    )
