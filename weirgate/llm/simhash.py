"""Near-duplicate detection using Charikar's SimHash over word shingles."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, expr, lit
from xxhash import xxh64_intdigest

from weirgate.llm.corpus import (
    document_key,
    pack_columns,
    split_batches_by_bytes,
    unpack_columns,
    to_utf8_bytes,
    text_or_empty,
)
from weirgate.llm.hamming import find_spanning_edges
from weirgate.plans.graphs import connected_components
from weirgate.plans.joins import lookup_join, lookup_join_stored
from weirgate.plans.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as the strict bitwise majority of the XXH64 shingle hashes, including duplicates.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Text shorter than ``shingle_words``
    words forms a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def fingerprint_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches_by_bytes(batches):
            yield pa.array(
                [
                    _compute_fingerprint(data, shingle_words)
                    for data in to_utf8_bytes(texts)
                ],
                pa.int64(),
            )

    return fingerprint_udf(coalesce(text, lit("")))


def _assign_canonical_docs(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc`` key and ``fingerprint``, with its group's smallest ``doc`` key as ``leader``."""
    fingerprint = simhash(text_or_empty(), shingle_words)
    df = materialize(
        docs.select(document_key().alias("doc"), fingerprint.alias("fingerprint"))
    )
    # Exact duplicates share a fingerprint, so any number of them adds only one row to the search.
    vertices = materialize(df.select("fingerprint").distinct())
    roots = connected_components(
        materialize(find_spanning_edges(vertices, max_distance))
    ).toDF("fingerprint", "root")
    clustered = lookup_join_stored(df, roots, ["fingerprint"], spread_by=["doc"])
    clustered = clustered.withColumn("root", coalesce("root", "fingerprint"))
    canonical_docs = clustered.groupBy("root").agg(
        F.min("doc").alias("leader"), count("*").alias("group_size")
    )
    return lookup_join(
        clustered, canonical_docs.filter("group_size > 1"), ["root"], spread_by=["doc"]
    ).selectExpr(
        "doc",
        "fingerprint",
        "coalesce(leader, doc) AS leader",
        "coalesce(group_size, 1) AS group_size",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the :func:`simhash` ``fingerprint``, ``component_id`` and ``group_size`` per input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, including that of empty text.
    ``component_id`` is the smallest id in the row's connected component, or null if all of its ids
    are null. Duplicate rows get the same result and each counts toward ``group_size``.
    """
    return _assign_canonical_docs(docs, shingle_words, max_distance).selectExpr(
        "doc.doc_id", "fingerprint", "leader.doc_id AS component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per :func:`find_near_duplicates` group: that with the smallest id, even if duplicated."""
    duplicate_flags = materialize(
        _assign_canonical_docs(docs, shingle_words, max_distance)
        .filter("group_size > 1")
        .groupBy("doc", expr("doc = leader AS leads"))
        .count()
        .filter("NOT leads OR count > 1")
        .drop("count")
    )
    df = lookup_join_stored(
        pack_columns(docs, doc=document_key()), duplicate_flags, ["doc"]
    )
    deduplicated = df.filter("leads IS NULL")
    if not duplicate_flags.filter("leads").isEmpty():
        deduplicated = deduplicated.unionByName(
            df.filter("leads").dropDuplicates(["doc"])
        )
    return unpack_columns(deduplicated)
