"""K-means over the monitors' speed-class profiles."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, avg, col, lit, sqrt

from roadpulse.session import materialize
from roadpulse.settings import N_CLASSES

N_CLUSTERS = 8
_PROFILES_PER_TASK = 500_000
_MIN_TASKS = 4
_ATTEMPTS = 6


def cluster_profiles(
    profiles: DataFrame, k: int = N_CLUSTERS, seed: int = 11
) -> DataFrame:
    """Add a ``cluster_no`` and the ``distance`` from each ``profile`` to its cluster centroid.

    Produces ``k`` non-empty clusters, or one per distinct profile if there are at most ``k``.
    """
    profiles = materialize(profiles)
    profile_counts = profiles.groupBy("profile").count()
    n_distinct = profile_counts.count()
    if n_distinct <= k:
        centroids = sorted(row.profile for row in profile_counts.collect())
        cluster_no = array_position(_centroids_literal(centroids), col("profile")) - 1
        return _with_distance(
            profiles.withColumn("cluster_no", cluster_no.cast("int")), centroids
        )
    # Initialization samples each partition in order, so partition and sort deterministically.
    n_tasks = max(_MIN_TASKS, math.ceil(n_distinct / _PROFILES_PER_TASK))
    points = _with_feature_vector(
        profile_counts.repartition(n_tasks, "profile").sortWithinPartitions("profile")
    )
    for attempt in range(_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            seed=seed + attempt,
            # Each step adds at least one candidate centroid; the fit fails with fewer than k.
            initSteps=k,
            maxIter=300,
            tol=1e-6,
            weightCol="count",
            predictionCol="cluster_no",
        )
        assignments = (
            kmeans.fit(points)
            .transform(_with_feature_vector(profiles))
            .drop("features")
        )
        centroids = _compute_centroids(assignments)
        if len(centroids) == k:
            return _with_distance(assignments, centroids)
    raise RuntimeError(f"k-means left a cluster empty in each of {_ATTEMPTS} attempts")


def _with_feature_vector(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector("profile"))


def _compute_centroids(assignments: DataFrame) -> list[list[float]]:
    mean_profile = array(*(avg(col("profile")[i]) for i in range(N_CLASSES)))
    return [
        centroid
        for _, centroid in sorted(
            assignments.groupBy("cluster_no").agg(mean_profile).collect()
        )
    ]


def _centroids_literal(centroids: list[list[float]]) -> Column:
    return lit(centroids).cast("array<array<double>>")


def _with_distance(assignments: DataFrame, centroids: list[list[float]]) -> DataFrame:
    centroid = _centroids_literal(centroids)[col("cluster_no")]
    squared_diffs = ((col("profile")[i] - centroid[i]) ** 2 for i in range(N_CLASSES))
    return assignments.withColumn("distance", sqrt(sum(squared_diffs)))
