"""K-means clustering of player profiles into play styles."""

from functools import partial
from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.models.profiles import PROFILE_COLUMNS
from scoutline.session import run_together

NUM_STYLES = 4
NUM_RESTARTS = 4
PROFILES_PER_TASK = 200_000


def _centroid_distances(centroids: list[list[float]]) -> Column:
    """Return an array of Euclidean distances from a row's profile to each centroid."""
    squared_distances = (
        " + ".join(
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(PROFILE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return F.array(*(F.sqrt(F.expr(sql)) for sql in squared_distances)).cast(
        "array<double>"
    )


def _fit_centroids(
    profiles: DataFrame, num_styles: int, seed: int
) -> list[list[float]]:
    """Return the centroids from the best of several k-means restarts."""
    # Collapse identical profiles into one weighted point so duplicates cannot dominate initialization.
    points = profiles.groupBy(PROFILE_COLUMNS).agg(F.count("*").alias("weight"))
    num_points = points.count()
    if num_points <= num_styles:
        return sorted(map(list, points.select(PROFILE_COLUMNS).collect()))
    # Initialization samples by partition and row position, so both must be deterministic for reproducible results.
    points = points.repartition(
        ceil(num_points / PROFILES_PER_TASK), *PROFILE_COLUMNS
    ).sortWithinPartitions(PROFILE_COLUMNS)
    points = points.select(
        array_to_vector(F.array(*PROFILE_COLUMNS)).alias("features"), "weight"
    ).persist()

    def fit_kmeans(restart: int) -> tuple[int, float, KMeansModel]:
        kmeans = KMeans(
            k=num_styles,
            weightCol="weight",
            seed=seed + restart,
            initSteps=num_styles,
            maxIter=200,
            tol=2e-3,
        )
        model = kmeans.fit(points)
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
            model,
        )

    try:
        runs = run_together(
            profiles.sparkSession,
            *(partial(fit_kmeans, restart) for restart in range(NUM_RESTARTS)),
        )
    finally:
        points.unpersist()
    best_model = min(runs, key=lambda run: run[:2])[-1]
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def cluster_play_styles(
    profiles: DataFrame, num_styles: int = NUM_STYLES, seed: int = 0
) -> DataFrame:
    """Return each player's cluster, numbered by ascending attack kills, and their distance to the cluster mean."""
    centroid_distances = _centroid_distances(_fit_centroids(profiles, num_styles, seed))
    nearest_cluster = (
        F.array_position(centroid_distances, F.array_min(centroid_distances)) - 1
    )
    assignments = profiles.withColumn("cluster_id", nearest_cluster.cast("int"))
    cluster_means = dict(
        assignments.groupBy("cluster_id")
        .agg(F.array(*map(F.avg, PROFILE_COLUMNS)))
        .collect()
    )
    distance_by_cluster = F.map_from_arrays(
        F.lit(list(cluster_means)).cast("array<int>"),
        _centroid_distances(list(cluster_means.values())),
    )
    return assignments.select(
        "player_id",
        "games",
        "cluster_id",
        distance_by_cluster[F.col("cluster_id")].alias("distance"),
    )
