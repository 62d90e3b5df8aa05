"""Removing personal data and the words that give it away, in built-in functions only.

After Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016). The protected entities are the identifiers found in the corpus. A term discloses the share
PMI(entity; term) / IC(entity) of an entity's information content, as estimated from how often the
two occur together and apart. A surname that is only ever written beside one address discloses all
of it, also in the documents that leave the address out. One meeting is enough, as most addresses are
written only once. Counts cannot tell such a name from a chance neighbour that occurs nowhere else,
so both are hidden.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    array_union,
    bit_xor,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    map_contains_key,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from weirgate.functions.binding import let, once
from weirgate.llm.arrays import count_below, prefix_scan
from weirgate.llm.corpus import pack_columns, unpack_columns, text_or_empty
from weirgate.llm.identifiers import ENTITY_TYPES, EntityType, find_matches, mentions
from weirgate.plans.joins import lookup_join, lookup_join_stored
from weirgate.plans.sizing import fits_broadcast
from weirgate.plans.workspace import materialize, materialize_if_needed

_WORD = r"[\p{L}\p{M}\p{N}]+"
_STEM_LENGTH = 3


@dataclass(frozen=True)
class Policy:
    kinds: Sequence[EntityType] = ENTITY_TYPES
    max_disclosure: float = 0.95
    """The share of any entity's information content from which a term may not stay."""
    context_words: int = 8
    """How near to some mention of an entity, on either side, a word must stand to be judged against it."""


def _words(text: Column) -> Column:
    return transform(regexp_extract_all(text, lit(_WORD), 0), lambda word: lower(word))


def _generalize(word: Column) -> Column:
    return concat(substring(word, 1, _STEM_LENGTH), lit("*"))


def _expand_terms(words: Column) -> Column:
    """The distinct words and their generalisations, whose disclosure must be known too."""
    return let(
        array_distinct(words),
        lambda own: concat(own, array_distinct(transform(own, _generalize))),
    )


def _extract_contexts(text: Column, policy: Policy) -> Column:
    """Each mention's ``entity`` and the ``words`` around it, by their places in the whole text."""

    def describe(_: int, kind: EntityType, match: Column) -> Column:
        return match.withField(
            "entity", xxhash64(lit(kind.name), kind.canonical(match["value"]))
        )

    def columns(words: Column) -> Column:
        return struct(*[words[name].alias(name) for name in ("value", "start", "end")])

    def context(mention: Column, words: Column) -> Column:
        def last_of(count: Column) -> Column:
            length = least(count, lit(policy.context_words))
            return F.slice(words["value"], count - length + 1, length)

        before = let(count_below(words["start"], mention["start"]), last_of)
        after = F.slice(
            words["value"],
            count_below(words["end"], mention["end"] + 1) + 1,
            policy.context_words,
        )
        around = transform(concat(before, after), lambda word: lower(word))
        return struct(mention["entity"].alias("entity"), around.alias("words"))

    def of_mentions(found: Column) -> Column:
        words = when(size(found) > 0, let(find_matches(text, _WORD), columns))
        return let(
            words,
            lambda bound: transform(found, lambda mention: context(mention, bound)),
        )

    return let(mentions(text, policy.kinds, describe), of_mentions)


def _distinct_texts_with_mentions(docs: DataFrame, policy: Policy) -> DataFrame:
    """Each different text with an identifier: its ``text_hash``, number of ``rows``, ``contexts`` and ``terms``."""
    rows = docs.select(text_or_empty().alias("text")).withColumn(
        "contexts", once(_extract_contexts(col("text"), policy))
    )
    rows = rows.filter(size("contexts") > 0).select(
        xxhash64("text").alias("text_hash"),
        "contexts",
        _expand_terms(_words(col("text"))).alias("terms"),
    )
    shared = [first(name).alias(name) for name in ("contexts", "terms")]
    return materialize(
        rows.groupBy("text_hash").agg(F.count("*").alias("rows"), *shared)
    )


def _cooccurrence_counts(texts: DataFrame) -> DataFrame:
    """For each ``term`` in a context of a ``circle``, the ``rows`` and different ``texts`` that have both anywhere.

    A circle is the entities that stand in just the same texts, ``circle_texts`` in number. They have
    the same counts, so the words of a long list of addresses are not counted again for each address.
    """
    contexts = texts.select("text_hash", inline("contexts"))
    holders = contexts.select("entity", "text_hash").distinct()
    circles = holders.groupBy("entity").agg(
        bit_xor("text_hash").alias("circle"), F.count("*").alias("circle_texts")
    )
    near = (
        lookup_join(contexts, circles, ["entity"], spread_by=["text_hash"])
        .groupBy("circle", "circle_texts", "text_hash")
        .agg(_expand_terms(flatten(collect_list("words"))).alias("near"))
    )
    near = lookup_join_stored(
        materialize_if_needed(near),
        texts.drop("contexts"),
        ["text_hash"],
        spread_by=["circle"],
    )
    near_first = posexplode(array_union("near", "terms")).alias("place", "term")
    terms = near.withColumn("n_near", size("near")).select(
        "circle", "circle_texts", "rows", "n_near", near_first
    )
    pairs = terms.groupBy("circle", "circle_texts", "term").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("texts"),
        expr("bool_or(place < n_near)").alias("is_near"),
    )
    return materialize(pairs.filter("is_near").drop("is_near"))


def _document_frequencies(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    occurrences = docs.select(
        explode(_expand_terms(_words(text_or_empty()))).alias("term")
    )
    if fits_broadcast(wanted):
        occurrences = occurrences.join(broadcast(wanted), "term", "semi")
    return occurrences.groupBy("term").agg(F.count("*").alias("frequency"))


def compute_disclosure_scores(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Each ``term`` that meets an entity, with the greatest ``disclosure`` of any entity by it.

    Joint and single occurrences are both counted by whole documents, and over all of them. Copies of
    one text are a single observation of a term with an entity.
    """
    pairs = _cooccurrence_counts(_distinct_texts_with_mentions(docs, policy))
    frequencies = _document_frequencies(
        docs, materialize(pairs.select("term").distinct())
    )

    known = lookup_join(pairs, frequencies, ["term"], spread_by=["circle"])
    information = log(docs.count() / col("circle_texts"))
    entity_given_term = col("texts") / (
        col("texts") + greatest(col("frequency") - col("rows"), lit(0))
    )
    # PMI = log p(entity | term) + IC(entity). An entity that is in every document has nothing to disclose.
    disclosure = zeroifnull(1 + try_divide(log(entity_given_term), information))
    return known.groupBy("term").agg(F.max(disclosure).alias("disclosure"))


def find_revealing_terms(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Each word that discloses too much as ``term``, with a ``substitute`` that does not.

    That is its first three letters and a star if those are safe and hide something, and else nothing.
    """
    risky = materialize(
        compute_disclosure_scores(docs, policy).filter(
            col("disclosure") >= policy.max_disclosure
        )
    )
    term = col("term")
    risky_stems = risky.filter(term.endswith("*")).select(
        term.alias("stem"), lit(True).alias("stem_is_risky")
    )
    words = risky.filter(~term.endswith("*")).withColumn("stem", _generalize(term))
    is_safe = col("stem_is_risky").isNull() & (F.length(term) > _STEM_LENGTH)
    judged = lookup_join(words, risky_stems, ["stem"], spread_by=["term"])
    substitute = when(is_safe, col("stem")).otherwise("")
    return materialize(
        judged.select(term, "disclosure", substitute.alias("substitute"))
    )


def _span(match: Column, order: int, kind: Column, substitute: Column) -> Column:
    fields = {"start": match["start"], "order": lit(order), "end": match["end"]}
    fields |= {"kind": kind, "substitute": substitute}
    return struct(*[value.alias(name) for name, value in fields.items()])


def _covered(spans: Column) -> Column:
    """For each of the sorted spans, and once more for the end, how far the earlier ones reach."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def _find_pii_spans(
    text: Column, substitutes: Column, kinds: Sequence[EntityType]
) -> Column:
    def of_identifier(order: int, kind: EntityType, match: Column) -> Column:
        return _span(match, order, lit(kind.name), lit(f"[{kind.name}]"))

    def of_word(match: Column) -> Column:
        substitute = try_element_at(substitutes, lower(match["value"]))
        return _span(
            match,
            len(kinds),
            when(substitute == "", "removed").otherwise("generalized"),
            substitute,
        )

    def outside_identifiers(spans: Column) -> Column:
        return let(
            _covered(spans),
            lambda covered: F.filter(
                spans,
                lambda span, i: (span["order"] < len(kinds))
                | (span["end"] > covered[i]),
            ),
        )

    revealing = F.filter(
        find_matches(text, _WORD),
        lambda word: map_contains_key(substitutes, lower(word["value"])),
    )
    words = when(substitutes.isNotNull(), transform(revealing, of_word)).otherwise(
        array()
    )
    spans = let(
        sort_array(concat(mentions(text, kinds, of_identifier), words)),
        outside_identifiers,
    )
    return transform(spans, lambda span: span.dropFields("order"))


def _replace_spans(text: Column, spans: Column) -> Column:
    def spliced(characters: Column, covered: Column) -> Column:
        def clear_text(i: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, covered[i] + 1, greatest(end - covered[i], lit(0))),
                "",
            )

        pieces = transform(
            spans,
            lambda span, i: concat(clear_text(i, span["start"]), span["substitute"]),
        )
        return concat(array_join(pieces, ""), clear_text(size(spans), size(characters)))

    result = let(
        split(text, ""),
        lambda chars: let(_covered(spans), lambda covered: spliced(chars, covered)),
    )
    return when(size(spans) > 0, result).otherwise(text)


def sanitize(
    docs: DataFrame, policy: Policy = Policy(), terms: DataFrame | None = None
) -> DataFrame:
    """Add the ``spans`` of personal data in ``text``, and the ``sanitized`` text with their substitutes.

    A span has a ``start`` and an excluded ``end`` in code points, a ``kind`` and a ``substitute``. Every
    identifier is one, even if it overlaps another. So is each revealing word outside them, of kind
    ``generalized`` or ``removed``. Spans are in order of start, then of kind. ``terms`` may be the
    :func:`revealing_terms` of a larger corpus. A null text has no spans and becomes empty. Ids play
    no part, and repeated rows get the same result.
    """
    terms = find_revealing_terms(docs, policy) if terms is None else terms
    text_hash = xxhash64(text_or_empty())
    words = docs.select("doc_id", text_hash.alias("text_hash"), "text").select(
        "doc_id",
        "text_hash",
        explode(array_distinct(_words(text_or_empty()))).alias("term"),
    )
    found = (
        lookup_join_stored(
            words, terms, ["term"], spread_by=["doc_id", "text_hash"], how="inner"
        )
        .groupBy("text_hash")
        .agg(
            map_from_entries(collect_set(struct("term", "substitute"))).alias(
                "substitutes"
            )
        )
    )
    rows = lookup_join(
        pack_columns(docs, text_hash=text_hash, doc_id=col("doc_id")),
        found,
        ["text_hash"],
        spread_by=["doc_id"],
    )
    text = text_or_empty("row.text")
    rows = rows.withColumn(
        "spans", once(_find_pii_spans(text, col("substitutes"), policy.kinds))
    )
    return unpack_columns(
        rows, spans=col("spans"), sanitized=_replace_spans(text, col("spans"))
    )
