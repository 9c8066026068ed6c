"""Cluster routes by the time of day at which they run late, regardless of their overall delay rate."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansSummary
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lateline.operators.observations import filter_dated_observations
from lateline.session import run_concurrently
from lateline.sources.scratch import materialize
from lateline.sources.versioned import VersionedTable

CLUSTER_PROFILES = "route_cluster_profiles"

_HOURS = range(24)
_MIN_INITIALIZATIONS = 3
_MAX_INITIALIZATIONS = 30
_MAX_ITERATIONS = 200


def build_hourly_profiles(observations_df: DataFrame) -> DataFrame:
    """Build a 24-element ``profile`` per route: each hour's delay rate minus the route's, or 0 for empty hours."""
    hourly_df = observations_df.groupBy(
        "route_id", F.hour("ingested_at").alias("hour")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if("is_delayed").cast("double").alias("delayed"),
    )
    routes_df = hourly_df.groupBy("route_id").agg(
        F.sum("rows").alias("observations"),
        F.sum("delayed").alias("delayed"),
        F.map_from_entries(
            F.collect_list(F.struct("hour", F.struct("rows", "delayed")))
        ).alias("hours"),
    )

    def compute_rate_deviation(hour):
        # Divide only once so that profiles that are equal as fractions are also equal as doubles.
        hour_counts = F.try_element_at("hours", hour)
        observations = F.col("observations").cast("double")
        numerator = (
            hour_counts["delayed"] * observations
            - F.col("delayed") * hour_counts["rows"]
        )
        return F.coalesce(numerator / (hour_counts["rows"] * observations), F.lit(0.0))

    return routes_df.select(
        "route_id",
        "observations",
        F.transform(F.lit(list(_HOURS)), compute_rate_deviation).alias("profile"),
    )


def cluster_routes(
    silver: DataFrame, centroids_table: VersionedTable, clusters: int = 4
) -> DataFrame:
    """Return each route's ``cluster_id`` and ``distance`` to its centroid, saving centroids to ``centroids_table``.

    If there are at most ``clusters`` distinct profiles, each becomes its own cluster.
    """
    assignments_df = materialize(
        _assign_clusters(
            materialize(build_hourly_profiles(filter_dated_observations(silver))),
            clusters,
        )
    )
    mean_profile = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias(
        "mean_profile"
    )
    centroids_table.replace(
        assignments_df.groupBy("cluster_id").agg(
            F.count("*").alias("routes"), mean_profile
        )
    )
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Broadcast the centroids (one row per cluster). Shuffling on so few keys would use only one task per cluster.
    return assignments_df.join(
        F.broadcast(centroids_table.read()), "cluster_id"
    ).select("route_id", "observations", "cluster_id", distance.alias("distance"))


def _assign_clusters(profiles_df: DataFrame, clusters: int) -> DataFrame:
    distinct_df = profiles_df.select("profile").distinct().limit(clusters + 1)
    if distinct_df.count() <= clusters:
        cluster_ids_df = distinct_df.withColumn(
            "cluster_id", F.row_number().over(Window.orderBy("profile")) - 1
        )
        return profiles_df.join(F.broadcast(cluster_ids_df), "profile")

    # K-means converges to a local optimum and may leave a cluster empty, so take the best of several initializations.
    points = profiles_df.withColumn("features", array_to_vector("profile"))
    for first_seed in range(0, _MAX_INITIALIZATIONS, _MIN_INITIALIZATIONS):
        fit_tasks = [
            partial(_fit_kmeans, points, clusters, seed)
            for seed in range(first_seed, first_seed + _MIN_INITIALIZATIONS)
        ]
        if valid_fits := [
            fit
            for fit in run_concurrently(profiles_df.sparkSession, *fit_tasks)
            if all(fit.clusterSizes)
        ]:
            return min(valid_fits, key=lambda fit: fit.trainingCost).predictions.drop(
                "features"
            )
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_INITIALIZATIONS} starts"
    )


def _fit_kmeans(points: DataFrame, clusters: int, seed: int) -> KMeansSummary:
    return (
        KMeans(
            k=clusters, seed=seed, predictionCol="cluster_id", maxIter=_MAX_ITERATIONS
        )
        .fit(points)
        .summary
    )
