"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's raw score is linear in its text statistics, and the probability that one document is
preferred to another is the sigmoid of the difference in their raw scores. Raw scores only define a
ranking, so the rejection threshold is set at a quantile of the raw scores across the whole corpus.
"""

from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    zip_with,
)

from weirgate.functions.binding import once
from weirgate.llm.corpus import pack_columns, unpack_columns
from weirgate.llm.learning import bounded_sample, fit_logistic, get_consistent_labels
from weirgate.llm.text_statistics import STATISTIC_NAMES, text_statistics
from weirgate.plans.workspace import materialize

MAX_PAIRS = 60_000
"""Maximum number of preference pairs used to fit the weights."""
SCORE_THRESHOLD = 0.7
"""Score of a document whose raw score is exactly at the rejection threshold."""

_NEGATIVES_PER_POSITIVE = 4
_L2_PENALTY = 1.0
_BINS_PER_UNIT = 256
_RAW_SCORE_RANGE = 128


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    threshold: float

    def score(self, statistics: Column) -> Column:
        """Return a score in [0, 1] that increases with the raw score. A text without words scores 0."""
        logit = (
            _raw_score(statistics, self.weights)
            - self.threshold
            + log(SCORE_THRESHOLD / (1 - SCORE_THRESHOLD))
        )
        return coalesce(1 / (1 + exp(-logit)), lit(0.0))


def _raw_score(statistics: Column, weights: tuple[float, ...]) -> Column:
    terms = zip_with(
        statistics, lit(list(weights)), lambda value, weight: value * weight
    )
    return aggregate(terms, lit(0.0), lambda total, term: total + term)


def preferences_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Build up to ``max_pairs`` ``(better_id, worse_id)`` rows, pairing each sampled positive with a few negatives."""

    def sample_with_index(label: int, id_col: str) -> DataFrame:
        sample = bounded_sample(
            labels.filter(col("label") == label),
            ["doc_id"],
            max_pairs // _NEGATIVES_PER_POSITIVE,
        )
        row_index = (
            row_number().over(
                Window.partitionBy("label").orderBy(F.hash("doc_id"), "doc_id")
            )
            - 1
        )
        return sample.select(col("doc_id").alias(id_col), row_index.alias("number"))

    negatives = sample_with_index(0, "worse_id")
    neg_indices = sequence(
        col("number") * _NEGATIVES_PER_POSITIVE,
        (col("number") + 1) * _NEGATIVES_PER_POSITIVE - 1,
    )
    positives = sample_with_index(1, "better_id").withColumn(
        "number", explode(neg_indices)
    )
    return (
        positives.withColumn("number", col("number") % max(negatives.count(), 1))
        .join(negatives, "number")
        .drop("number")
    )


def fit_weights(
    stats_df: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> tuple[float, ...]:
    """Fit weights by minimising logistic loss on the ``statistics`` differences of up to ``max_pairs`` pairs.

    Pairs referencing a document that is unknown or has no words are ignored. With no pairs, all weights are 0.
    """
    id_cols = ["better_id", "worse_id"]
    pairs = materialize(
        bounded_sample(
            materialize(preferences.select(*id_cols).distinct()), id_cols, max_pairs
        )
    )
    paired_ids = broadcast(pairs.select(explode(array(*id_cols)).alias("doc_id")))
    features_df = stats_df.filter("statistics IS NOT NULL").join(
        paired_ids, "doc_id", "semi"
    )
    features_df = features_df.groupBy("doc_id").agg(
        F.min("statistics").alias("statistics")
    )
    joined_df = pairs.join(features_df.toDF("better_id", "better"), "better_id")
    joined_df = joined_df.join(features_df.toDF("worse_id", "worse"), "worse_id")
    arrow_diffs = joined_df.select(
        zip_with("better", "worse", lambda better, worse: better - worse)
    ).toArrow()[0]

    differences = (
        arrow_diffs.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTIC_NAMES))
    )
    differences = differences[np.lexsort(differences.T)]
    # Clip the scale so that a feature with little variance in the training pairs cannot dominate on other documents.
    scale = np.sqrt((differences**2).sum(axis=0) / max(len(differences), 1)).clip(
        min=0.1
    )
    return tuple(
        (
            fit_logistic(differences / scale, np.ones(len(differences)), _L2_PENALTY)
            / scale
        ).tolist()
    )


class RawScoreHistogram:
    """Exact total, positive and negative document counts in up to 65,537 raw score bins."""

    def __init__(
        self, stats_df: DataFrame, weights: tuple[float, ...], labels: DataFrame
    ):
        raw_score = least(
            greatest(_raw_score(col("statistics"), weights), lit(-_RAW_SCORE_RANGE)),
            lit(_RAW_SCORE_RANGE),
        )
        bin_index = F.round(raw_score * _BINS_PER_UNIT).alias("step")
        binned_df = stats_df.filter("statistics IS NOT NULL").select(
            "doc_id", bin_index
        )
        count_exprs = [
            count("*"),
            count_if(col("label") == 1),
            count_if(col("label") == 0),
        ]
        table = (
            binned_df.join(labels, "doc_id", "left")
            .groupBy("step")
            .agg(*count_exprs)
            .toArrow()
            .sort_by("step")
        )
        bin_scores = (
            table["step"].to_numpy() / _BINS_PER_UNIT if len(table) else np.zeros(0)
        )
        padded = (
            np.concatenate([bin_scores[:1] - 1, bin_scores, bin_scores[-1:] + 1])
            if len(table)
            else np.array([-1.0, 0.0])
        )
        # Candidate thresholds: one below all bins, one between each pair of adjacent non-empty bins, and one above all.
        self._cuts = (padded[:-1] + padded[1:]) / 2
        self._gaps = np.diff(padded)
        total_below, self._good_below, self._bad_below = (
            np.append(0, np.cumsum(counts)) for counts in table.columns[1:]
        )
        self._levels = total_below / max(total_below[-1], 1)

    def quantile(self, level: float) -> float:
        """Return the highest threshold with at most a ``level`` fraction of the corpus below it. Ties are not split."""
        return float(self._cuts[np.searchsorted(self._levels, level, side="right") - 1])

    def best_level(self) -> float:
        """Return the quantile level with the fewest misclassifications, breaking ties by the widest margin."""
        if not self._bad_below[-1]:
            return 0.0
        return float(
            self._levels[
                np.lexsort([-self._gaps, self._good_below - self._bad_below])[0]
            ]
        )


def compute_corpus_statistics(docs: DataFrame) -> DataFrame:
    """Materialise each row's ``doc_id`` and ``statistics`` so that fitting scans the texts only once."""
    return materialize(
        docs.select("doc_id", text_statistics(col("text")).alias("statistics"))
    )


def fit_quality(
    stats_df: DataFrame,
    labels: DataFrame,
    preferences: DataFrame | None = None,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> QualityModel:
    """Fit a model from :func:`compute_corpus_statistics` output and ``(doc_id, label)`` rows, where 1 is high quality.

    ``preferences`` holds ``(better_id, worse_id)`` pairs and is sampled from the labels by default.
    ``reject_share`` is the threshold's quantile level and defaults to the one that best fits the labels;
    with no negative labels, no text with words is rejected. Null and conflicting labels are ignored.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be from 0 to 1")
    labels = materialize(get_consistent_labels(labels))
    pairs = (
        preferences_from_labels(labels, max_pairs)
        if preferences is None
        else preferences
    )
    weights = fit_weights(stats_df, pairs, max_pairs)
    histogram = RawScoreHistogram(stats_df, weights, labels)
    return QualityModel(
        weights,
        histogram.quantile(
            histogram.best_level() if reject_share is None else reject_share
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, statistics: Column | None = None
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 when the score is at least ``SCORE_THRESHOLD``.

    Both depend only on the text, so ties and duplicate rows get the same prediction. Null and blank
    texts score 0. Pass ``statistics`` to reuse precomputed text statistics.
    """
    score = model.score(
        text_statistics(col("text")) if statistics is None else statistics
    )
    packed_df = pack_columns(docs, score=once(score))
    return unpack_columns(
        packed_df,
        score=col("score"),
        predicted=(col("score") >= SCORE_THRESHOLD).cast("int"),
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that :func:`score_quality` predicts to be high quality, unchanged and without a shuffle."""
    return docs.filter(model.score(text_statistics(col("text"))) >= SCORE_THRESHOLD)
