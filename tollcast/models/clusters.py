"""Clustering of entities by their distribution of deaths across decades."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollcast.functions.reports import decade
from tollcast.functions.splits import SEED
from tollcast.session import literal_frame, materialize

CLUSTER_COUNT = 8
CENTROIDS_SCHEMA = "cluster_no int, decade bigint, share double"
ASSIGNMENTS_SCHEMA = (
    "entity string, total_deaths bigint, cluster_no int, distance double"
)

# Once no centroid moves further than this, no entity is closer to another centroid by more than twice this value.
_TOLERANCE = 5e-4
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Clustering:
    members: DataFrame
    centres: DataFrame


def cluster_profiles(
    counts: DataFrame, n_clusters: int = CLUSTER_COUNT, seed: int = SEED
) -> Clustering:
    """Run k-means on entity profiles, which hold the share of an entity's deaths in each decade.

    `counts` has one row per entity and year. Every cluster is non-empty, and its centroid is the exact mean of its
    members. Fewer than `n_clusters` are returned only if there are fewer distinct profiles.
    """
    spark = counts.sparkSession
    entities = materialize(_sum_deaths_by_decade(counts))
    decades = (
        entities.select(F.explode(F.map_keys("deaths")))
        .agg(F.sort_array(F.collect_set("col")))
        .first()[0]
    )
    if not decades:
        return Clustering(
            literal_frame(spark, [], ASSIGNMENTS_SCHEMA),
            literal_frame(spark, [], CENTROIDS_SCHEMA),
        )

    def decade_share(decade_start: Column) -> Column:
        return F.coalesce(F.col("deaths")[decade_start], F.lit(0)) / F.col(
            "total_deaths"
        )

    profiles = entities.withColumn(
        "profile", F.transform(F.lit(np.array(decades, dtype=np.int64)), decade_share)
    )
    kmeans = KMeans(k=n_clusters, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS)
    model = kmeans.fit(
        profiles.select(array_to_vector(F.col("profile")).alias("features"))
    )
    assignment_centroids, centroids = _refine_centroids(
        profiles, np.array(model.clusterCenters()), n_clusters
    )

    assignments = profiles.withColumn(
        "cluster_no", _nearest_centroid(assignment_centroids)
    ).select(
        "entity",
        "total_deaths",
        "cluster_no",
        _euclidean_distance(
            _centroids_to_literal(centroids)[F.col("cluster_no")]
        ).alias("distance"),
    )
    centroid_rows = [
        (cluster_no, decades[index], float(value))
        for (cluster_no, index), value in np.ndenumerate(centroids)
    ]
    return Clustering(
        assignments, literal_frame(spark, centroid_rows, CENTROIDS_SCHEMA)
    )


def _sum_deaths_by_decade(counts: DataFrame) -> DataFrame:
    return (
        counts.filter(F.col("reported_deaths") > 0)
        .groupBy("entity", decade().alias("decade"))
        .agg(F.sum("reported_deaths").alias("deaths"))
        .groupBy("entity")
        .agg(
            F.sum("deaths").alias("total_deaths"),
            F.map_from_entries(F.collect_list(F.struct("decade", "deaths"))).alias(
                "deaths"
            ),
        )
    )


def _refine_centroids(
    profiles: DataFrame, centroids: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids used for cluster assignment and the exact means of the resulting clusters.

    MLlib may leave a cluster empty. Such a cluster is dropped, and one with multiple distinct profiles is split
    to replace it. This usually converges on the first iteration.
    """
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = sorted(
            profiles.groupBy(_nearest_centroid(centroids).alias("cluster_no"))
            .agg(
                F.array(
                    *(
                        F.avg(F.get("profile", index))
                        for index in range(centroids.shape[1])
                    )
                ).alias("mean"),
                F.min("profile").alias("lowest"),
                F.max("profile").alias("highest"),
            )
            .collect()
        )
        means = np.array([cluster["mean"] for cluster in cluster_stats])
        split_index = next(
            (
                index
                for index, cluster in enumerate(cluster_stats)
                if cluster.lowest != cluster.highest
            ),
            None,
        )
        if len(cluster_stats) < n_clusters and split_index is not None:
            means = np.vstack(
                [
                    np.delete(means, split_index, axis=0),
                    cluster_stats[split_index].lowest,
                    cluster_stats[split_index].highest,
                ]
            )
        elif (
            len(means) == len(centroids)
            and np.linalg.norm(means - centroids, axis=1).max() <= _TOLERANCE
        ):
            return centroids, means
        centroids = means
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} steps.")


def _centroids_to_literal(centroids: np.ndarray) -> Column:
    return F.array(*(F.lit(centroid) for centroid in centroids))


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = F.transform(
        _centroids_to_literal(centroids),
        lambda centroid, index: F.struct(
            _euclidean_distance(centroid), index.alias("number")
        ),
    )
    return F.array_min(distances)["number"]
