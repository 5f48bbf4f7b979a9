"""Cluster cities with similar weather using k-means.

Centroids are initialised from equal-sized temperature buckets, which MLlib's ``KMeans`` does not
support. This makes the result deterministic, and never worse than the initial buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import valid_or_null
from skyledger.operators.ordered import with_running_total
from skyledger.schemas import HUMIDITY, TEMPERATURE, WIND
from skyledger.storage.scratch import materialize

FEATURES = {
    "avg_temperature": TEMPERATURE,
    "avg_humidity": HUMIDITY,
    "avg_wind_speed": WIND,
}

_SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)
# Means of equal readings can differ by rounding error, so treat a stddev this small as zero.
_MIN_STDDEV = 1e-9


def compute_city_climates(facts: DataFrame) -> DataFrame:
    """Average each city's valid readings, dropping cities that lack any of the ``FEATURES``."""
    means = (
        F.avg(valid_or_null(metric)).alias(name) for name, metric in FEATURES.items()
    )
    return facts.groupBy("city_id").agg(*means).dropna()


def cluster_cities(
    facts: DataFrame, num_clusters: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Return ``compute_city_climates`` with a zero-based ``cluster``, fit on standardised features.

    Iteration stops once the fraction of cities with a nearer centroid is at most ``tolerance``.
    Every iteration lowers the sum of squared distances, so convergence is guaranteed.
    """
    cities = materialize(compute_city_climates(facts))
    city_count, *stddevs = cities.agg(
        F.count("*"), *map(F.stddev_pop, FEATURES)
    ).first()
    if not city_count:
        return cities.withColumn("cluster", F.lit(0))
    scaled = cities.withColumns(
        {
            scaled_name: F.col(name) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
            for scaled_name, name, stddev in zip(_SCALED_FEATURES, FEATURES, stddevs)
        }
    )
    ordered = with_running_total(
        scaled, [], ["avg_temperature", "city_id"], F.lit(1), "position"
    )
    bucket = _ntile_index(F.col("position") - 1, city_count, num_clusters)
    centroids, _ = _update_centroids(ordered, bucket, bucket)
    cluster = _nearest_cluster(centroids)
    centroids, _ = _update_centroids(scaled, cluster, cluster)
    while True:
        nearest = _nearest_cluster(centroids)
        centroids, reassigned_count = _update_centroids(scaled, nearest, cluster)
        if reassigned_count <= tolerance * city_count:
            break
        cluster = nearest
    return scaled.select(*cities.columns, cluster.alias("cluster"))


def _ntile_index(index: Column, row_count: int, num_buckets: int) -> Column:
    """Return the zero-based ntile bucket of a row index; larger buckets come first."""
    size, remainder = divmod(row_count, num_buckets)
    return F.floor(F.greatest(index / (size + 1), (index - remainder) / max(size, 1)))


def _update_centroids(
    points: DataFrame, cluster: Column, previous: Column
) -> tuple[dict[int, Sequence[float]], int]:
    """Return the centroid of each cluster and the number of points that changed cluster."""
    assigned = points.select(
        *_SCALED_FEATURES, cluster.alias("cluster"), previous.alias("previous")
    )
    reassigned_count = F.count_if(F.col("cluster") != F.col("previous"))
    rows = (
        assigned.groupBy("cluster")
        .agg(reassigned_count, *map(F.avg, _SCALED_FEATURES))
        .collect()
    )
    return {row[0]: row[2:] for row in rows}, sum(row[1] for row in rows)


def _nearest_cluster(centroids: Mapping[int, Sequence[float]]) -> Column:
    def distance_sql(cluster: int) -> str:
        squares = (
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(_SCALED_FEATURES, centroids[cluster])
        )
        return f"struct({' + '.join(squares)} AS distance, {cluster} AS cluster)"

    return F.expr(
        f"array_min(array({', '.join(map(distance_sql, centroids))})).cluster"
    )
