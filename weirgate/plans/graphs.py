"""Graph reachability over paths of any length, in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so plans stay short and losing an executor costs one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from weirgate.plans.joins import lookup_join
from weirgate.plans.workspace import materialize, materialize_if_needed


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges ``(high, low)`` with ``high > low`` to one edge from each node to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Both aggregate a minimum per node and never build an adjacency list.
    """
    while True:
        min_neighbours = edges.groupBy(col("high").alias("low")).agg(
            F.min("low").alias("lower")
        )
        joined = lookup_join(edges, min_neighbours, ["low"], spread_by=["high"])
        large_star = materialize_if_needed(
            joined.selectExpr(
                "high", "coalesce(lower, low) AS low", "lower IS NOT NULL AS moved"
            )
        )
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        small_star = lookup_join(
            large_star, min_neighbours, ["high"], spread_by=["low"]
        ).selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        deduplicated = materialize(
            small_star.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        edges = deduplicated.drop("moved")
        if deduplicated.filter("moved").isEmpty():
            return edges


def group_by_shared_items(
    member_items: DataFrame, member_column: str, item_columns: Sequence[str]
) -> DataFrame:
    """Group members that are connected through shared items.

    ``member_items`` has one row per member and item; an item with a null column creates no edges. The
    result lists each member with ``group_id`` (its group's minimum member) and ``group_size``. Members
    are linked only to each item's minimum member, so the edge count never exceeds the input row count.
    """
    non_null_items = member_items.dropna(subset=list(item_columns)).select(
        col(member_column).alias("high"), *item_columns
    )
    min_members = non_null_items.groupBy(*item_columns).agg(F.min("high").alias("low"))
    edges = (
        lookup_join(non_null_items, min_members, item_columns, spread_by=["high"])
        .select("high", "low")
        .filter("high > low")
    )
    components = connected_components(materialize(edges)).toDF(
        member_column, "group_id"
    )

    self_edges = member_items.select(
        member_column, col(member_column).alias("group_id")
    )
    members = (
        components.unionByName(self_edges)
        .groupBy(member_column)
        .agg(F.min("group_id").alias("group_id"))
    )
    non_root_counts = components.groupBy("group_id").agg(count("*").alias("others"))
    return lookup_join(
        members, non_root_counts, ["group_id"], spread_by=[member_column]
    ).select(member_column, "group_id", expr("coalesce(others, 0) + 1 AS group_size"))


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each node, given one ``(node, parent)`` edge per node.

    Returns each ``node`` with ``top`` (its root), ``depth`` (the number of hops to the root) and
    ``beyond`` (the root's dangling parent reference, if any). ``ended`` is false for nodes that are
    in or lead into a cycle, and their other columns are undefined.

    Pointer jumping doubles the distance covered in each iteration. Every iteration resolves the
    unresolved node nearest to a root, so once an iteration resolves none, only cycles remain.
    """
    paths = edges.selectExpr(
        "node",
        "node AS top",
        "0L AS depth",
        "parent AS beyond",
        "parent IS NULL AS ended",
    )
    previous_unresolved_count = None
    while True:
        paths = materialize(paths)
        unresolved_count = paths.filter("NOT ended").count()
        if unresolved_count in (0, previous_unresolved_count):
            return paths
        previous_unresolved_count = unresolved_count
        ancestor_paths = paths.selectExpr(
            "node AS beyond", "struct(top, depth, beyond, ended) AS onward"
        )
        extended_paths = lookup_join(
            paths.filter("NOT ended"), ancestor_paths, ["beyond"], spread_by=["node"]
        ).selectExpr(
            "node",
            "coalesce(onward.top, top) AS top",
            "coalesce(depth + 1 + onward.depth, depth) AS depth",
            "if(onward IS NULL, beyond, onward.beyond) AS beyond",
            "coalesce(onward.ended, true) AS ended",
        )
        paths = paths.filter("ended").unionByName(extended_paths)
