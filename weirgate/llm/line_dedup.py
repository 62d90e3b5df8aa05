"""Passage deduplication using content-defined chunking over lines.

A rolling hash is computed over a text's line hashes, and a chunk ends at each local minimum.
Boundaries therefore depend only on a few nearby lines, so a passage is split the same way wherever
it appears. Chunks average three lines.

On its own, this would group a passage's first and last lines with the surrounding text and miss
short passages entirely. So a chunk also ends where the set of documents containing its rolling hashes
changes. This marks the passage boundary in every text containing it, even one that is itself a duplicate.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from weirgate.functions.binding import let, once
from weirgate.llm.arrays import indices, prefix_scan
from weirgate.llm.corpus import (
    document_key,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from weirgate.plans.joins import lookup_join
from weirgate.plans.workspace import materialize

WINDOW = 2
LONGEST_CHUNK = 32
PASSAGE_WORDS = 50
"""A line with more words than this is considered an unwrapped paragraph and treated as a multi-line passage."""


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _rolling_hashes(line_hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the ``window`` lines ending at each line."""

    def hash_window(_: Column, index: Column) -> Column:
        terms = [
            _rotate_left(zeroifnull(get(line_hashes, index - lag)), 13 * lag % 64)
            for lag in range(window)
        ]
        return xxhash64(reduce(lambda acc, term: acc.bitwiseXOR(term), terms))

    return transform(line_hashes, hash_window)


def chunk_spans(
    lines: Column, window: int = WINDOW, max_lines: int = LONGEST_CHUNK
) -> Column:
    """Split an array of lines into chunks, returned as zero-based, half-open ``(start, end)`` spans.

    A run of identical lines has no content-defined boundary, so it is split every ``max_lines`` lines.
    """
    if window < 1 or max_lines < 2:
        raise ValueError(
            "the window needs one line and the longest chunk two, at least"
        )

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            before, current, after = (
                get(rolling_hashes, i + offset) for offset in (-2, -1, 0)
            )
            return (
                (i == 0)
                | (i == size(lines))
                | ((i < size(lines) - 1) & (current < before) & (current < after))
            )

        return F.filter(indices(size(lines) + 1), is_boundary)

    def split_range(start: Column, end: Column) -> Column:
        chunk_starts = sequence(start, end - 1, lit(max_lines))
        return transform(
            chunk_starts,
            lambda chunk_start: _span(chunk_start, least(chunk_start + max_lines, end)),
        )

    rolling_hashes = let(
        transform(lines, lambda line: xxhash64(line)),
        lambda hashes: _rolling_hashes(hashes, window),
    )
    return let(
        let(rolling_hashes, find_boundaries),
        lambda bounds: flatten(
            transform(
                indices(size(bounds) - 1),
                lambda i: split_range(bounds[i], bounds[i + 1]),
            )
        ),
    )


def _slice_lines(lines: Column, start: Column, end: Column) -> Column:
    return F.slice(lines, start + 1, end - start)


def _non_blank_lines(text: Column) -> Column:
    """Return each non-blank ``line`` with a span covering it and any blank lines that follow it."""

    def index_lines(lines: Column) -> Column:
        def build_spans(starts: Column) -> Column:
            def build_line_span(start: Column, i: Column) -> Column:
                return _span(
                    start, coalesce(get(starts, i + 1), size(lines))
                ).withField("line", lines[start])

            return transform(starts, build_line_span)

        return let(
            F.filter(indices(size(lines)), lambda index: lines[index].rlike(r"\S")),
            build_spans,
        )

    return let(split(text, "\n"), index_lines)


def _is_long(line: Column, passage_words: int | None) -> Column:
    return (
        lit(False)
        if passage_words is None
        else line.rlike(rf"\A\s*+(?:\S++\s++){{{passage_words}}}+\S")
    )


def _seeds(texts: DataFrame, passage_words: int | None) -> DataFrame:
    """Return the ``span`` and ``hash`` of each seed (minimal chunk): two adjacent lines or one long line."""
    lines = col("lines")

    def build_seeds(hashes: Column) -> Column:
        pair_seeds = transform(
            _rolling_hashes(hashes, 2),
            lambda h, i: _span(i - 1, i + 1).withField("hash", h),
        )
        line_seeds = transform(
            hashes, lambda h, i: _span(i, i + 1).withField("hash", h)
        )
        long_line_seeds = F.filter(
            line_seeds, lambda _, i: _is_long(lines[i], passage_words)
        )
        return concat(F.filter(pair_seeds, lambda _, i: i > 0), long_line_seeds)

    return (
        texts.select("doc", once(_non_blank_lines(col("text"))["line"]).alias("lines"))
        .select(
            "doc",
            inline(let(transform(lines, lambda line: xxhash64(line)), build_seeds)),
        )
        .select("doc", struct("start", "end").alias("span"), "hash")
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Sort the spans and merge those that overlap."""

    def merge(starts: Column, max_ends: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return coalesce(get(starts, i) >= get(max_ends, i - 1), lit(True))

        def build_spans(bounds: Column) -> Column:
            groups = indices(size(bounds) - 1)
            return transform(
                groups,
                lambda group: _span(
                    starts[bounds[group]], max_ends[bounds[group + 1] - 1]
                ),
            )

        return let(F.filter(indices(size(starts) + 1), is_boundary), build_spans)

    def merge_sorted(ordered: Column) -> Column:
        return let(
            array(ordered["start"], prefix_scan(ordered["end"], greatest)),
            lambda pair: merge(pair[0], pair[1]),
        )

    return let(sort_array(spans), merge_sorted)


def _find_repeated_ranges(seeds: DataFrame) -> DataFrame:
    """Return each ``doc`` that has duplicate seeds, with the non-blank line ranges they cover in ``stretches``.

    All seeds in a range occur in the same documents. Ranges with different document sets can overlap by a line.
    """
    occurrences = seeds.groupBy("hash").agg(
        count("*").alias("count"), bit_xor(xxhash64("doc")).alias("docs")
    )
    duplicate_hashes = occurrences.filter("count > 1").select(
        "hash", xxhash64("count", "docs").alias("holders")
    )
    return (
        lookup_join(
            seeds, duplicate_hashes, ["hash"], spread_by=["doc", "span"], how="inner"
        )
        .groupBy("doc", "holders")
        .agg(collect_set("span").alias("spans"))
        .select("doc", explode(_merge_overlapping_spans(col("spans"))).alias("stretch"))
        .groupBy("doc")
        .agg(collect_list("stretch").alias("stretches"))
    )


def _split_into_chunks(
    candidates: DataFrame, window: int, max_lines: int, passage_words: int | None
) -> DataFrame:
    """Split the repeated ranges into chunks, returning each one's location (``place``) and text (``chunk``)."""
    line_spans = col("filled")
    lines = col("lines")

    def build_chunk(start: Column, end: Column) -> Column:
        is_passage = (end - start > 1) | _is_long(lines[start], passage_words)
        text = when(is_passage, array_join(_slice_lines(lines, start, end), "\n"))
        return struct(
            _span(line_spans[start]["start"], line_spans[end - 1]["end"]).alias("span"),
            text.alias("chunk"),
        )

    def split_range(line_range: Column) -> Column:
        offset = line_range["start"]
        spans = let(
            _slice_lines(lines, offset, line_range["end"]),
            lambda sliced: chunk_spans(sliced, window, max_lines),
        )
        return transform(
            spans,
            lambda span: build_chunk(offset + span["start"], offset + span["end"]),
        )

    return (
        candidates.select(
            "doc", "stretches", once(_non_blank_lines(col("text"))).alias("filled")
        )
        .withColumn("lines", once(line_spans["line"]))
        .select("doc", inline(flatten(transform("stretches", split_range))))
        .filter("chunk IS NOT NULL")
        .select(struct("doc", "span").alias("place"), "chunk")
    )


def remove_repeated_chunks(
    docs: DataFrame,
    keep_first: bool = True,
    window: int = WINDOW,
    max_lines: int = LONGEST_CHUNK,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Remove multi-line chunks from ``text`` that have an exact duplicate anywhere in the corpus.

    With ``keep_first``, the earliest occurrence in the document with the smallest id is kept; null ids
    sort last. Every row is returned, even if its text ends up empty, with ``removed_lines`` (the
    removed ``(start, end)`` line ranges) and ``n_removed_lines`` added.

    Lines are split on line feeds. Blank lines are not compared and are kept or removed with the preceding
    line. A single line is removed only if it has over ``passage_words`` words, and never if that is ``None``.
    Null and empty texts are unchanged. Duplicate rows count as one document and get the same result.
    """
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    # Hashes only select candidates. Both aggregations combine a hot passage's occurrences map-side, before the shuffle.
    ranges = _find_repeated_ranges(materialize(_seeds(texts, passage_words)))
    chunks = materialize(
        _split_into_chunks(
            lookup_join(texts, ranges, ["doc"], how="inner"),
            window,
            max_lines,
            passage_words,
        )
    )
    distinct_chunks = chunks.groupBy("chunk").agg(
        F.min("place").alias("place"), F.max("place").alias("last")
    )
    retained_locations = distinct_chunks.filter(
        lit(keep_first) | (col("place") == col("last"))
    ).select("place")
    removals = (
        chunks.select("place")
        .join(retained_locations, "place", "anti")
        .groupBy("place.doc")
        .agg(collect_set("place.span").alias("spans"))
        .select("doc", _merge_overlapping_spans(col("spans")).alias("removed"))
    )

    joined_df = lookup_join(pack_columns(docs, doc=document_key()), removals, ["doc"])
    text = col("row.text")
    removed_spans = coalesce("removed", array())

    def drop_removed_lines(lines: Column) -> Column:
        starts = array_prepend(removed_spans["end"], 0)
        ends = array_append(removed_spans["start"], size(lines))
        return array_join(
            flatten(
                zip_with(
                    starts, ends, lambda start, end: _slice_lines(lines, start, end)
                )
            ),
            "\n",
        )

    return unpack_columns(
        joined_df,
        text=when(
            size(removed_spans) > 0, let(split(text, "\n"), drop_removed_lines)
        ).otherwise(text),
        removed_lines=removed_spans,
        n_removed_lines=aggregate(
            removed_spans,
            lit(0),
            lambda total, span: total + span["end"] - span["start"],
        ),
    )
