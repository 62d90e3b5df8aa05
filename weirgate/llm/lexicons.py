"""Lexicon matching over batches of texts, and lexicon mining from labelled texts.

A lexicon term is either a lowercase word or a stem: a word prefix followed by ``*``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, zeroifnull

from weirgate.llm.corpus import split_batches_by_bytes

STEM_LENGTHS = (4, 6)
MAX_TERMS = 20_000

_MIN_LIKELIHOOD_RATIO = 15.1
_MIN_RATE_RATIO = 10
_CANDIDATES_PER_TEXT = 5


def distinct_pairs(
    rows: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``(row, item)`` pairs, sorted by row and then by item."""
    pairs = np.sort(rows.astype(np.int64) << 32 | items)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


class TokenizedTexts:
    """A batch of texts split into alphanumeric tokens, each stored as a row index and a vocabulary index."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.lowered = pc.utf8_lower(texts)
        tokens = pc.split_pattern(
            pc.replace_substring_regex(self.lowered, r"[^\pL\pM\pN ]+", " "), " "
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self._rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self._words = encoded.indices.to_numpy()
        stems = [
            pc.utf8_replace_slice(encoded.dictionary, length, 1 << 30, "*")
            for length in STEM_LENGTHS
        ]
        self._forms = [encoded.dictionary, *stems]
        self.counts = np.bincount(self._rows, minlength=len(texts))

    def hits(self, lexicon: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and first matching term index for each token that matches the lexicon."""
        terms = pa.array(lexicon, self._forms[0].type)
        forms = (
            self._forms
            if any(term.endswith("*") for term in lexicon)
            else self._forms[:1]
        )
        first_match = np.minimum.reduce(
            [
                pc.index_in(form, terms).fill_null(len(terms)).to_numpy()
                for form in forms
            ]
        )
        matched_indices = np.flatnonzero((first_match < len(terms))[self._words])
        return self._rows[matched_indices], first_match[self._words[matched_indices]]

    def frequencies(self) -> tuple[pa.Array, np.ndarray]:
        """Return all word and stem terms with their match counts, counting each distinct word once per text."""
        terms = pa.concat_arrays(self._forms).dictionary_encode()
        doc_frequencies = np.bincount(distinct_pairs(self._rows, self._words)[1])
        term_counts = np.bincount(
            terms.indices.to_numpy(), np.tile(doc_frequencies, len(self._forms))
        )
        return terms.dictionary, term_counts.astype(np.int64)


def _count_terms(texts: DataFrame, count_col: str) -> DataFrame:
    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for text_batch in split_batches_by_bytes(batch["text"] for batch in batches):
            yield pa.record_batch(
                list(TokenizedTexts(text_batch).frequencies()), ["term", count_col]
            )

    return texts.select("text").mapInArrow(
        count_partition_terms, f"term string, {count_col} bigint"
    )


def _find_discriminative_terms(
    positives: DataFrame, negatives: DataFrame, max_terms: int
) -> list[str]:
    """Return terms that are strongly and significantly overrepresented in positive texts, most significant first."""
    n_positives = positives.count()
    n_negatives = negatives.count()
    if not n_positives or not n_negatives:
        return []
    partial_counts = _count_terms(positives, "inside").unionByName(
        _count_terms(negatives, "outside"), allowMissingColumns=True
    )
    counts = partial_counts.groupBy("term").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in ("inside", "outside")]
    )
    pos_count = col("inside")
    neg_count = col("outside")

    def log_likelihood_term(count: Column, total: int) -> Column:
        return zeroifnull(
            2
            * count
            * log(count / (pos_count + neg_count) * (n_positives + n_negatives) / total)
        )

    # Dunning's log-likelihood ratio test at a significance level of 0.0001.
    llr = log_likelihood_term(pos_count, n_positives) + log_likelihood_term(
        neg_count, n_negatives
    )
    is_discriminative = (llr >= _MIN_LIKELIHOOD_RATIO) & (
        pos_count / n_positives >= _MIN_RATE_RATIO * neg_count / n_negatives
    )
    ranked = counts.filter(is_discriminative).orderBy(
        -llr, F.length("term").desc(), "term"
    )
    return [row.term for row in ranked.take(max_terms)]


def mine_lexicon(
    positives: DataFrame, negatives: DataFrame, max_terms: int = MAX_TERMS
) -> list[str]:
    """Return up to ``max_terms`` terms that distinguish positive from negative texts. ``text`` must not be null.

    Each positive text votes for its few most significant terms, and a term needs at least two votes.
    This filters out terms that only look discriminative because one positive text is long or has near-duplicates.
    """
    candidates = _find_discriminative_terms(positives, negatives, max_terms)

    def select_top_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_batch in split_batches_by_bytes(batch["text"] for batch in batches):
            rows, term_indices = distinct_pairs(
                *TokenizedTexts(text_batch).hits(candidates)
            )
            rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
            yield pa.record_batch(
                [term_indices[rank < _CANDIDATES_PER_TEXT]], ["number"]
            )

    vote_counts = (
        positives.select("text")
        .mapInArrow(select_top_terms, "number bigint")
        .groupBy("number")
        .count()
    )
    return [
        candidates[row.number]
        for row in sorted(vote_counts.filter("count > 1").collect())
    ]
