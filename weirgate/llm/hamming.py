"""Hamming distance search over 64-bit fingerprints, using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
Fingerprints are split into segments, each with a hash table and a small search radius. If two
fingerprints exceed the radius in every segment, they also exceed the overall distance threshold,
so probing each segment's Hamming ball in its table produces no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    from_json,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
)

from weirgate.llm.arrays import indices
from weirgate.plans.joins import lookup_join_stored
from weirgate.plans.sizing import shuffle_partitions
from weirgate.plans.workspace import materialize

BLOCK_SIZE = 256

_COMPARISONS_PER_PROBE = 20
_MAX_EDGES_IN_MEMORY = 1 << 20


class Segment(NamedTuple):
    shift: int
    bits: int
    radius: int

    def key(self, fingerprint: Column) -> Column:
        return shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            (1 << self.bits) - 1
        )

    def ball(self) -> list[int]:
        """Return the XOR masks that flip at most ``radius`` of the segment's bits."""
        flips = (
            flipped
            for count in range(self.radius + 1)
            for flipped in combinations(range(self.bits), count)
        )
        return [sum(1 << bit for bit in flipped) for flipped in flips]

    def ball_size(self) -> int:
        return sum(comb(self.bits, count) for count in range(self.radius + 1))


def split_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Split 64 bits into near-equal segments whose ``radius + 1`` values sum to ``max_distance + 1``."""
    bounds = [64 * i // n_segments for i in range(n_segments + 1)]
    radii = [(max_distance + 1 + i) // n_segments - 1 for i in range(n_segments)]
    return [
        Segment(low, high - low, radius)
        for low, high, radius in zip(bounds, bounds[1:], radii)
        if radius >= 0
    ]


def choose_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose three segments, or two when collisions on the shorter keys cost more than probing larger Hamming balls."""

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            seg.ball_size() * (_COMPARISONS_PER_PROBE + n_fingerprints / 2**seg.bits)
            for seg in segments
        )

    return min(
        (split_segments(n_segments, max_distance) for n_segments in (2, 3)),
        key=estimate_cost,
    )


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star per connected component, with one edge from each other node to the smallest node."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    is_leaf = nodes != nodes[root]
    return nodes[is_leaf], nodes[root][is_leaf]


def _verify_candidates(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compute full Hamming distances for each pair of blocks and yield a spanning forest of the matches."""

    def build_forest(edges: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(_to_star_edges(*np.concatenate(edges, axis=1))), ["high", "low"]
        )

    edges, n_edges = [], 0
    for batch in tiles:
        for probe_block, index_block in zip(batch["probing"], batch["members"]):
            left = probe_block.values.to_numpy()
            right = index_block.values.to_numpy()
            rows, columns = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            edges.append(np.stack([left[rows], right[columns]]))
            n_edges += len(rows) + 16
            if n_edges > _MAX_EDGES_IN_MEMORY:
                yield build_forest(edges)
                edges, n_edges = [], 0
    if edges:
        yield build_forest(edges)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: list[Segment] | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``(high, low)`` edges spanning the connected components formed by pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialized table with distinct values in its ``fingerprint`` column.
    Skewed buckets are split into blocks of about ``block_size``, each joined with its probes in its
    own task. Every candidate is compared, but the pairs within a component are never all emitted.
    Neither ``segments`` nor ``block_size`` affects the resulting components.
    """
    if not 0 <= max_distance <= 10:
        raise ValueError("Hamming balls are small only for distances from 0 to 10")
    segments = segments or choose_segments(fingerprints.count(), max_distance)
    keys = array(*[segment.key(col("fingerprint")) for segment in segments])
    entries = fingerprints.select(
        "fingerprint", posexplode(keys).alias("segment", "key")
    )
    block_counts = entries.groupBy("segment", "key").agg(
        ceil(F.count("*") / block_size).cast("int").alias("blocks")
    )
    hot_keys = materialize(block_counts.filter("blocks > 1"))
    n_blocks = coalesce("blocks", lit(1))

    join_keys = ["segment", "key", "block"]
    hash_index = (
        lookup_join_stored(
            entries, hot_keys, ["segment", "key"], spread_by=["fingerprint"]
        )
        .withColumn("block", pmod(F.hash("fingerprint"), n_blocks))
        .repartition(shuffle_partitions(fingerprints.sparkSession), *join_keys)
        .groupBy(*join_keys)
        .agg(collect_list("fingerprint").alias("members"))
    )

    # Distance is symmetric, so each bucket only probes itself and the higher keys in its Hamming ball.
    flip_masks = from_json(
        lit(str([segment.ball() for segment in segments])), "array<array<bigint>>"
    )
    probe_key = col("key").bitwiseXOR(col("flip"))
    probes = (
        hash_index.withColumn("flip", explode(flip_masks[col("segment")]))
        .filter(probe_key >= col("key"))
        .select("segment", probe_key.alias("key"), col("members").alias("probing"))
    )
    probes = lookup_join_stored(
        probes.withColumn("first", array_min("probing")),
        hot_keys,
        ["segment", "key"],
        ["first"],
    )
    probes = probes.select(
        "segment", "key", explode(indices(n_blocks)).alias("block"), "probing"
    )

    def is_neighbor(left: Column, right: Column) -> Column:
        return bit_count(left.bitwiseXOR(right)).between(1, max_distance)

    has_match = exists(
        "probing",
        lambda left: exists("members", lambda right: is_neighbor(left, right)),
    )
    tiles = (
        probes.join(hash_index, join_keys)
        .filter(has_match)
        .select("probing", "members")
    )
    return tiles.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance),
        "high bigint, low bigint",
    ).distinct()
