"""K-means initialized from existing cluster assignments, which MLlib's estimator can't accept."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    transform_values,
)

from eventferry.sources.folders import materialize

Centroids = Mapping[int, Sequence[float]]


def refine_clusters(
    points: DataFrame, features: Sequence[str], initial_labels: Column, tolerance: float
) -> DataFrame:
    """Add each point's ``cluster_id`` and its ``squared_distance`` from the cluster centroid.

    Runs Lloyd's algorithm from the integer ``initial_labels``; the total distance never increases.
    Converges when no point is closer to another centroid by more than ``tolerance``. Each
    iteration is a single scan that collects one row per cluster.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    points = materialize(points, "points")
    means = array(*map(avg, features))
    labels = initial_labels
    centroids = dict(points.groupBy(labels).agg(means).collect())
    while True:
        assigned = points.withColumns(
            {
                "cluster_id": labels,
                "_distances": _squared_distances(features, centroids),
            }
        ).withColumn("squared_distance", col("_distances")[col("cluster_id")])
        gain = col("squared_distance") - array_min(map_values("_distances"))
        stats = (
            assigned.groupBy(_nearest_cluster(col("_distances")))
            .agg(means, F.max(gain))
            .collect()
        )
        if all(max_gain <= tolerance for _, _, max_gain in stats):
            return assigned.drop("_distances")
        labels = _nearest_cluster(_squared_distances(features, centroids))
        centroids = {label: centroid for label, centroid, _ in stats}


def _squared_distances(features: Sequence[str], centroids: Centroids) -> Column:
    """Map each cluster label to the point's squared distance from that cluster's centroid."""

    def squared_distance(_: Column, centroid: Column) -> Column:
        return sum(
            (col(name) - centroid[axis]) ** 2 for axis, name in enumerate(features)
        )

    centroid_map = from_json(lit(json.dumps(centroids)), "map<string, array<double>>")
    return transform_values(
        centroid_map.cast("map<int, array<double>>"), squared_distance
    )


def _nearest_cluster(distances: Column) -> Column:
    values = map_values(distances)
    return get(map_keys(distances), array_position(values, array_min(values)) - 1)
