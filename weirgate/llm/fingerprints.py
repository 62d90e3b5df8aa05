"""Document fingerprints that tell in which paragraphs two versions differ, in built-in functions only.

A fingerprint is an invertible Bloom lookup table of paragraph digests (Eppstein, Goodrich, Uyeda and
Varghese, "What's the Difference?", 2011). Each digest is added to three cells, which keep a count
and the XOR of their digests and of the digests' checksums. Subtracting two tables cancels what the
versions share. A cell that is left with one digest gives it away, and taking that out frees others.

A table is an array of its cells that are not empty. All of this is expressions within a row, so
nothing is shuffled, and the work on ``n`` paragraphs grows as ``n log n``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    raise_error,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from weirgate.functions.binding import let, once
from weirgate.llm.arrays import indices
from weirgate.llm.corpus import pack_columns, unpack_columns

WIDTH = 16
"""Cells for each hash function. Fingerprints alone usually resolve differences of up to some 30 paragraphs."""

_NUM_HASHES = 3
_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 13
_PEELING_PASSES = 32


def paragraph_digests(text: Column) -> Column:
    """The XXH64 of each distinct paragraph, which is a line that is not empty. A null text has none."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def _cell(place: Column, count: Column, digest: Column, check: Column) -> Column:
    return struct(
        place.alias("place"),
        count.alias("count"),
        digest.alias("digest"),
        check.alias("check"),
    )


def _cell_updates(digests: Column, count: int, width: Column) -> Column:
    """What adding each digest ``count`` times puts into cells."""

    def cells_of(digest: Column) -> Column:
        places = [
            part * width + pmod(xxhash64(digest, lit(part), width), width)
            for part in range(_NUM_HASHES)
        ]
        return array(
            *[
                _cell(place.cast("int"), lit(count), digest, F.hash(digest))
                for place in places
            ]
        )

    return flatten(transform(digests, cells_of))


def _sum_cells(*entries: Column) -> Column:
    """The table in which entries of one place are added up."""

    def add(one: Column, other: Column) -> Column:
        digest, check = (
            one[field].bitwiseXOR(other[field]) for field in ("digest", "check")
        )
        return _cell(one["place"], one["count"] + other["count"], digest, check)

    def by_place(cells: Column) -> Column:
        def is_edge(i: Column) -> Column:
            return ~get(cells, i)["place"].eqNullSafe(get(cells, i - 1)["place"])

        def run_total(start: Column, end: Column) -> Column:
            return aggregate(
                F.slice(cells, start + 2, end - start - 1), cells[start], add
            )

        return let(
            F.filter(indices(size(cells) + 1), is_edge),
            lambda edges: transform(
                indices(size(edges) - 1),
                lambda run: run_total(edges[run], edges[run + 1]),
            ),
        )

    table = let(sort_array(concat(*entries)), by_place)
    return F.filter(
        table,
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["check"] != 0),
    )


def _serialize_table(table: Column) -> Column:
    fields = ("place", "count", "digest", "check")
    cells = transform(
        table,
        lambda cell: concat_ws(":", *[cell[field].cast("string") for field in fields]),
    )
    return concat_ws(" ", lit(f"{_NUM_HASHES}x{WIDTH}"), cells)


def _parse_fingerprint(fingerprint: Column, sign: int) -> Column:
    def cell(fields: Column) -> Column:
        place, count, check = (fields[index].cast("int") for index in (0, 1, 3))
        return _cell(place, count * sign, fields[2].cast("bigint"), check)

    cells = F.slice(split(fingerprint, " "), 2, _NUM_HASHES * WIDTH)
    return transform(transform(cells, lambda written: split(written, ":")), cell)


def _peel_table(table: Column, width: Column) -> Column:
    def state(cells: Column, removed: Column, added: Column, stuck: Column) -> Column:
        return struct(
            cells.alias("cells"),
            removed.alias("removed"),
            added.alias("added"),
            stuck.alias("stuck"),
        )

    def peel(last: Column, _: Column) -> Column:
        def alone(count: int) -> Column:
            single = F.filter(last["cells"], lambda cell: cell["count"] == count)
            pure = F.filter(
                single, lambda cell: cell["check"] == F.hash(cell["digest"])
            )
            return array_distinct(pure["digest"])

        def without(found: Column) -> Column:
            removed, added = found[0], found[1]
            return state(
                _sum_cells(
                    last["cells"],
                    _cell_updates(removed, -1, width),
                    _cell_updates(added, 1, width),
                ),
                concat(last["removed"], removed),
                concat(last["added"], added),
                size(removed) + size(added) == 0,
            )

        is_over = last["stuck"] | (size(last["cells"]) == 0)
        return when(is_over, last).otherwise(let(array(alone(1), alone(-1)), without))

    def outcome(last: Column) -> Column:
        return _diff_result(
            last["removed"], last["added"], size(last["cells"]) == 0, width
        )

    start = state(table, _empty_digests(), _empty_digests(), lit(False))
    return aggregate(indices(lit(_PEELING_PASSES)), start, peel, outcome)


def _empty_digests() -> Column:
    return array().cast("array<bigint>")


def _diff_result(
    removed: Column, added: Column, complete: Column, width: Column
) -> Column:
    return struct(
        removed.alias("removed"),
        added.alias("added"),
        complete.alias("complete"),
        width.alias("width"),
    )


def version(text: Column) -> Column:
    """A text's ``fingerprint``, a string of bounded length, and the ``digests`` from which larger tables are built."""

    def sketched(digests: Column) -> Column:
        fingerprint = _serialize_table(
            _sum_cells(_cell_updates(digests, 1, lit(WIDTH)))
        )
        return struct(fingerprint.alias("fingerprint"), digests.alias("digests"))

    return let(paragraph_digests(text), sketched)


def diff_fingerprints(old: Column, new: Column) -> Column:
    """The digests ``removed`` and ``added`` that two fingerprints reveal, and whether that is ``complete``."""
    return _peel_table(
        _sum_cells(_parse_fingerprint(old, 1), _parse_fingerprint(new, -1)), lit(WIDTH)
    )


def diff_versions(old: Column, new: Column) -> Column:
    """All digests ``removed`` and ``added`` between two :func:`version` structs, and their ``likeness``.

    Where the fingerprints do not peel completely, tables four times as wide are tried until one does;
    ``width`` is that of the last. The likeness is the Jaccard index of the paragraphs, 1 if neither has any.
    """

    def attempt(last: Column, width: Column) -> Column:
        stored = concat(
            _parse_fingerprint(old["fingerprint"], 1),
            _parse_fingerprint(new["fingerprint"], -1),
        )
        rebuilt = concat(
            _cell_updates(old["digests"], 1, width),
            _cell_updates(new["digests"], -1, width),
        )
        subtracted = _sum_cells(when(width == WIDTH, stored).otherwise(rebuilt))
        return when(last["complete"], last).otherwise(_peel_table(subtracted, width))

    def rated(found: Column) -> Column:
        shared = size(old["digests"]) - size(found["removed"])
        either = size(old["digests"]) + size(found["added"])
        likeness = coalesce(try_divide(shared, either), lit(1.0))
        result = found.dropFields("complete").withField("likeness", likeness)
        return when(found["complete"], result).otherwise(
            raise_error("the widest table did not peel")
        )

    widths = lit([WIDTH * _GROWTH_FACTOR**number for number in range(_MAX_ATTEMPTS)])
    return aggregate(
        widths,
        _diff_result(_empty_digests(), _empty_digests(), lit(False), lit(0)),
        attempt,
        rated,
    )


def compare_versions(docs: DataFrame, **others: Column) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, and compare it with each of the other texts of the row.

    For another text called ``x``, ``x_fingerprint`` and its :func:`difference` ``x_difference`` are
    added. The order and repetition of paragraphs do not count, and null texts are empty. Each row
    is handled by itself, so null ids and repeated rows need no care.
    """
    versions = col("versions")
    differences = transform(
        F.slice(versions, 2, len(others)),
        lambda other: diff_versions(versions[0], other),
    )
    rows = pack_columns(
        docs, versions=once(transform(array("text", *others.values()), version))
    )
    results = {"fingerprint": versions[0]["fingerprint"]}
    for number, name in enumerate(others):
        results[f"{name}_fingerprint"] = versions[number + 1]["fingerprint"]
        results[f"{name}_difference"] = col("differences")[number]
    return unpack_columns(rows.withColumn("differences", once(differences)), **results)
