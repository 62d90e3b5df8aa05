"""k-means with multiple initializations (starts) that share each pass over the data.

A single start often converges to a poor local optimum, and MLlib would rescan the data for each
additional one. Only the centroids, a few hundred numbers per start, are collected to the driver.
"""

import json
import math
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    expr,
    from_json,
    lit,
    ln,
    min_by,
    posexplode,
    sqrt,
)

from weirgate.functions.numbers import deterministic_uniform

Centroids = list[list[float]]

_TRIAL_ITERATIONS = 4


def kmeans(
    points: DataFrame,
    num_clusters: int,
    starts: int = 24,
    tolerance: float = 1e-4,
    most_passes: int = 1000,
) -> DataFrame:
    """Cluster a materialized DataFrame by its ``point`` array, adding ``cluster_no`` and the centroid ``distance``.

    Every start runs a few Lloyd iterations. The best one then continues until no centroid moves by
    more than ``tolerance``, raising ``RuntimeError`` if that takes over ``most_passes`` iterations.
    The result has fewer than ``num_clusters`` clusters only if there are fewer distinct points.
    """
    centroid_sets = _init_centroids(points, num_clusters, starts)
    if not centroid_sets:
        return points.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})
    for _ in range(_TRIAL_ITERATIONS):
        results = _run_lloyd_iteration(points, centroid_sets)
        centroid_sets = [centroids for _, centroids in results]
    _, centroids = min(results, key=lambda result: (-len(result[1]), result[0]))
    for _ in range(most_passes):
        [(_, new_centroids)] = _run_lloyd_iteration(points, [centroids])
        if (
            len(new_centroids) == len(centroids)
            and not max(map(math.dist, new_centroids, centroids)) > tolerance
        ):
            break
        centroids = (
            new_centroids
            if len(new_centroids) == len(centroids)
            else _add_centroid(points, [new_centroids])[0]
        )
    else:
        raise RuntimeError(f"k-means has not converged after {most_passes} passes")
    return _assign_clusters(points, [centroids]).select(
        *points.columns, "cluster_no", sqrt("squared").alias("distance")
    )


def _init_centroids(
    points: DataFrame, num_clusters: int, starts: int
) -> list[Centroids]:
    """Initialize each start with k-means++ (Arthur and Vassilvitskii, 2007). Return an empty list for empty input."""
    points_by_start = points.withColumn(
        "start", expr(f"explode(sequence(1, {starts:d}))")
    ).groupBy("start")
    first_centroids = points_by_start.agg(
        min_by("point", _exponential_variate(0))
    ).collect()
    centroid_sets = [[point] for _, point in sorted(first_centroids)]
    for _ in range(num_clusters - 1 if centroid_sets else 0):
        centroid_sets = _add_centroid(points, centroid_sets)
    return centroid_sets


def _add_centroid(points: DataFrame, centroid_sets: list[Centroids]) -> list[Centroids]:
    """Sample one more centroid per start, weighted by squared distance, using the minimum scaled exponential variate."""
    sampling_key = _exponential_variate(max(map(len, centroid_sets))) / col("squared")
    sampled = dict(
        _assign_clusters(points, centroid_sets)
        .filter("squared > 0")
        .groupBy("start")
        .agg(min_by("point", sampling_key))
        .collect()
    )
    return [
        [*centroids, sampled[start]] if start in sampled else centroids
        for start, centroids in enumerate(centroid_sets)
    ]


def _exponential_variate(seed: int) -> Column:
    """Return an exponential variate that depends only on the point, the start and the seed."""
    return -ln(deterministic_uniform("point", "start", lit(seed)))


def _assign_clusters(points: DataFrame, centroid_sets: list[Centroids]) -> DataFrame:
    """Return one row per point and ``start``, with the nearest ``cluster_no`` and its ``squared`` distance."""
    num_clusters = max(map(len, centroid_sets))
    num_dimensions = len(centroid_sets[0][0])
    all_centroids = from_json(
        lit(json.dumps(centroid_sets)), "array<array<array<double>>>"
    )
    squared_distances = [
        " + ".join(
            f"pow(point[{i}] - get(centres, {cluster})[{i}], 2)"
            for i in range(num_dimensions)
        )
        for cluster in range(num_clusters)
    ]
    return (
        points.select("*", posexplode(all_centroids).alias("start", "centres"))
        .withColumn("squares", expr(f"array({', '.join(squared_distances)})"))
        .withColumn("squared", array_min("squares"))
        .withColumn("cluster_no", expr("int(array_position(squares, squared) - 1)"))
    )


def _run_lloyd_iteration(
    points: DataFrame, centroid_sets: list[Centroids]
) -> list[tuple[float, Centroids]]:
    """Return, for each start, the cost of its current centroids and the means of its non-empty clusters."""
    mean = array(
        *[expr(f"avg(point[{i}])") for i in range(len(centroid_sets[0][0]))]
    ).alias("mean")
    cluster_stats = (
        _assign_clusters(points, centroid_sets)
        .groupBy("start", "cluster_no")
        .agg(F.sum("squared").alias("cost"), mean)
    )
    stats_by_start = [
        list(rows)
        for _, rows in groupby(
            sorted(cluster_stats.collect()), key=lambda row: row.start
        )
    ]
    return [
        (sum(row.cost for row in rows), [row.mean for row in rows])
        for rows in stats_by_start
    ]
