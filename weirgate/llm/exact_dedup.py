"""Exact deduplication using Patricia tries, which compare full byte strings and are safe from hash collisions.

A trie key concatenates a text's length, content hash and bytes, so each (length, hash) pair forms one
subtree, and the terminal node holds the smallest identifier among the duplicates. Deduplication runs
in two stages. The first is a map-side combine, so each task emits a text only once, however many
duplicates it has. The second runs after a shuffle by length and hash, and picks the canonical rows.

Rows are inserted in subtree order, using Spark's external sort. A trie that exceeds its memory
budget can therefore spill every subtree except the current one: their canonical rows are final
and are emitted downstream. Sorting also makes the output deterministic across task retries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from weirgate.llm.corpus import to_utf8_bytes, text_or_empty
from weirgate.llm.radix_trie import RadixTrie
from weirgate.plans.joins import lookup_join
from weirgate.plans.workspace import materialize

KeepStrategy = Literal["smallest", "largest"]

TRIE_BYTES = 32 << 20
_TERMINAL_BYTES = 600


@dataclass(slots=True)
class _Terminal:
    """A trie value: the smallest ``identifier`` seen, as (id is null, rank, ticket), and its buffer index ``row``."""

    identifier: tuple[bool, int, int]
    row: int
    copies: int = 0


def _replace(rows: pa.Table, **columns: pa.Array) -> pa.Table:
    for name, values in columns.items():
        rows = rows.set_column(
            rows.schema.get_field_index(name), rows.field(name), values
        )
    return rows


class _DedupBuffer:
    """A trie of the distinct texts seen so far, with the canonical row buffered for each."""

    def __init__(self) -> None:
        self.trie = RadixTrie()
        self.held = []
        self.open_subtree = None

    def size(self) -> int:
        return self.trie.label_bytes + sum(
            rows.nbytes + _TERMINAL_BYTES * len(rows) for rows in self.held
        )

    def insert(self, rows: pa.Table) -> pa.Table:
        """Buffer rows with unseen texts. Return the duplicates with their text cleared and ``owner`` set."""
        n_buffered = sum(map(len, self.held))
        canonical_indices = []
        duplicate_indices = []
        owners = []
        columns = [
            rows[name].to_pylist() for name in ("subtree", "rank", "ticket", "copies")
        ]
        for index, (text, subtree, rank, ticket, count) in enumerate(
            zip(to_utf8_bytes(rows["text"]), *columns)
        ):
            candidate = _Terminal(
                (rank is None, rank or 0, ticket), n_buffered + len(canonical_indices)
            )
            terminal = self.trie.setdefault(subtree + (text or b""), candidate)
            terminal.copies += count
            if terminal is candidate:
                canonical_indices.append(index)
            elif terminal.identifier < candidate.identifier:
                duplicate_indices.append(index)
                owners.append(terminal.identifier[-1])
            else:
                raise ValueError(
                    "equal texts must reach the trie in the order of their identifiers"
                )
            self.open_subtree = subtree
        self.held.append(rows.take(pa.array(canonical_indices, pa.int64())))
        empty_texts = pa.array([""] * len(rows), rows["text"].type)
        duplicates = _replace(rows, text=empty_texts).take(
            pa.array(duplicate_indices, pa.int64())
        )
        return _replace(duplicates, owner=pa.array(owners, pa.int64()))

    def spill(self, keep: bytes | None) -> pa.Table:
        """Evict all subtrees except ``keep`` and return their canonical rows with updated ``copies`` counts."""
        buffered = pa.concat_tables(self.held)
        spilled = sorted(self.trie.spill(keep), key=lambda terminal: terminal.row)
        # The retained subtree is the most recent one, so its rows are at the end of the buffer.
        retained = buffered.take(
            pa.array(range(len(spilled), len(buffered)), pa.int64())
        )
        for row_index, text in enumerate(to_utf8_bytes(retained["text"])):
            self.trie.setdefault(keep + (text or b""), None).row = row_index
        self.held = [retained]
        copies = pa.array([terminal.copies for terminal in spilled], pa.int64())
        return _replace(buffered.slice(0, len(spilled)), copies=copies)


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    buffer = _DedupBuffer()
    for batch in batches:
        is_duplicate = batch["owner"].is_valid()
        yield batch.filter(is_duplicate)
        yield from buffer.insert(
            pa.table(batch.filter(batch["owner"].is_null()))
        ).to_batches()
        if buffer.size() > budget:
            yield from buffer.spill(keep=buffer.open_subtree).to_batches()
    if buffer.held:
        yield from buffer.spill(keep=None).to_batches()


def _deduplicate_with_tries(
    docs: DataFrame,
    payload: Column,
    keep: KeepStrategy,
    hash_bits: int,
    trie_bytes: int,
) -> DataFrame:
    """Mark duplicates, returning every row with a unique row id (``ticket``) and its ``payload``.

    A canonical row has its ``text``, its ``copies`` count and a null ``owner``. A duplicate's
    ``owner`` is the ticket of the canonical row, or of an intermediate row that points to it.
    """
    if keep not in ("smallest", "largest") or not 1 <= hash_bits <= 64:
        raise ValueError(
            "keep must be 'smallest' or 'largest', and hash_bits from 1 to 64"
        )
    doc_id = col("doc_id").cast("bigint")
    content_hash = shiftrightunsigned(xxhash64(text_or_empty()), 64 - hash_bits)
    rows = docs.select(
        unhex(
            format_string("%08x%016x", octet_length(text_or_empty()), content_hash)
        ).alias("subtree"),
        (doc_id if keep == "smallest" else bitwise_not(doc_id)).alias("rank"),
        "text",
        payload.alias("payload"),
        lit(1).cast("bigint").alias("copies"),
        lit(None).cast("bigint").alias("owner"),
    )
    sort_keys = ["subtree", asc_nulls_last("rank")]
    deduplicate = partial(_deduplicate_partition, budget=trie_bytes)
    rows = rows.sortWithinPartitions(*sort_keys, "text").withColumn(
        "ticket", monotonically_increasing_id()
    )
    combined = rows.mapInArrow(deduplicate, rows.schema)
    # Known duplicates need no further comparison, so salt them by ticket to avoid skew from hot texts.
    shuffled = combined.repartition(
        "subtree", when(col("owner").isNotNull(), col("ticket"))
    )
    return shuffled.sortWithinPartitions(*sort_keys, "ticket").mapInArrow(
        deduplicate, rows.schema
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    hash_bits: int = 64,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per group is kept,
    even among identical rows: the one with the smallest or largest id, or a null id if the group has
    no other. Neither ``hash_bits`` nor the memory budget ``trie_bytes`` affects the result.
    """
    payload = struct("doc_id", sha2(text_or_empty(), 256).alias("text_sha256"))
    marked = _deduplicate_with_tries(docs, payload, keep, hash_bits, trie_bytes)
    rows = materialize(marked.select("payload.*", "ticket", "owner", "copies"))
    canonical = rows.filter("owner IS NULL")
    duplicates = rows.filter("owner IS NOT NULL")

    # A row is referenced by duplicates from its own task and at most one per other task, so no join key is hot.
    intermediates = duplicates.filter("copies > 1").selectExpr(
        "ticket AS owner", "owner AS final_owner"
    )
    groups = canonical.filter("copies > 1").selectExpr(
        "ticket AS owner", "doc_id AS keep_id", "copies AS group_size"
    )
    resolved = intermediates.join(
        groups.withColumnRenamed("owner", "final_owner"), "final_owner"
    ).drop("final_owner")
    dropped = lookup_join(duplicates, groups.unionByName(resolved), ["owner"])
    return canonical.selectExpr(
        "doc_id",
        "doc_id AS keep_id",
        "copies AS group_size",
        "true AS kept",
        "text_sha256",
    ).unionByName(
        dropped.selectExpr(
            "doc_id", "keep_id", "group_size", "false AS kept", "text_sha256"
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    hash_bits: int = 64,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, unchanged, using one scan and one shuffle."""
    payload = struct("*").dropFields("text")
    canonical = _deduplicate_with_tries(
        docs, payload, keep, hash_bits, trie_bytes
    ).filter("owner IS NULL")
    return canonical.select(
        *[
            (col("text") if name.lower() == "text" else col("payload")[name]).alias(
                name
            )
            for name in docs.columns
        ]
    )
