"""Document-level statistics that distinguish prose from low-quality text in any space-delimited language."""

import string
from collections import Counter
from collections.abc import Iterator
from math import log, sqrt
from operator import eq

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from weirgate.llm.corpus import split_batches_by_bytes, to_utf8_bytes

# ASCII character classes, each measured as a fraction of the text.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "prose_marks": b".,;:'\"-()",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_`~",
    "layout_marks": b"|/\\<>[]{}",
}
_PUNCTUATION = string.punctuation.encode()
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')

STATISTIC_NAMES = (
    *_CHARACTER_CLASSES,
    "bare_marks",
    "short_words",
    "top_word",
    "stutters",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    "unfinished_lines",
    "word_length",
    "line_length",
    "length",
)


def measure(text: bytes) -> list[float] | None:
    """Compute the statistics in ``STATISTIC_NAMES`` order: square roots of ratios, then log lengths."""
    words = text.split()
    if not words:
        return None
    counts = Counter(words)
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    short_tokens = [
        (word.isalpha(), not word.strip(_PUNCTUATION), n)
        for word, n in counts.items()
        if len(word) <= 3
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    ratios = [
        *[
            1 - len(text.translate(None, chars)) / len(text)
            for chars in _CHARACTER_CLASSES.values()
        ],
        sum(n for _, is_punctuation, n in short_tokens if is_punctuation) / len(words),
        sum(n for is_alpha, _, n in short_tokens if is_alpha) / len(words),
        (max(counts.values()) - 1) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        1 - len(counts) / len(words),
        (len(trigrams) - len(set(trigrams))) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(not line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    ]
    return [
        *map(sqrt, ratios),
        log(len(text) / len(words)),
        log(len(words) / len(lines)),
        log(len(words)),
    ]


def text_statistics(text: Column) -> Column:
    """Return an array of text statistics, or null if the text is null or has no words."""

    @arrow_udf("array<double>")
    def statistics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches_by_bytes(batches):
            yield pa.array(map(measure, to_utf8_bytes(texts)), pa.list_(pa.float64()))

    return statistics_udf(coalesce(text, lit("")))
