"""K-means clustering of users by the genre distribution of the movies they rated.

Profiles are sparse, so the catalog may list any number of genres.
"""

from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.operators.genres import movie_genres
from tastemesh.operators.history import rebalance_by_user
from tastemesh.sources.scratch import materialize

# Below this threshold, a difference between sums of squared shares is floating-point error.
_EPSILON = 1e-15


class UserClusters(NamedTuple):
    """Each user's ``cluster`` and ``distance``, and each cluster's size and centroid by genre."""

    users: DataFrame
    centres: DataFrame


def cluster_users_by_genre(
    ratings: DataFrame,
    movies: DataFrame,
    num_clusters: int,
    max_iter: int,
    seed: int = defaults.SEED,
) -> UserClusters:
    """Cluster the users who rated at least one genre. Centroids omit genres with a zero share."""
    rated_genres = rebalance_by_user(ratings).join(
        materialize(movie_genres(movies)), "movie_id"
    )
    user_genres = materialize(
        rated_genres.groupBy("user_id").agg(F.collect_list("genre").alias("genres"))
    )
    assigned = _assign_clusters(user_genres, num_clusters, max_iter, seed)
    members = materialize(assigned.select("user_id", "cluster", "genres"))
    profiles = materialize(
        members.withColumn("mentions", F.size("genres"))
        .withColumn("genre", F.explode("genres"))
        .groupBy("user_id", "cluster", "genre")
        .agg((F.count("*") / F.max("mentions")).alias("own"))
    )
    cluster_sizes = members.groupBy("cluster").agg(F.count("*").alias("size"))
    centroids = materialize(
        profiles.groupBy("cluster", "genre")
        .agg(F.sum("own").alias("total"))
        .join(cluster_sizes, "cluster")
        .select(
            "cluster", "size", "genre", (F.col("total") / F.col("size")).alias("share")
        )
    )
    return UserClusters(_centroid_distances(profiles, centroids), centroids)


def _assign_clusters(
    users: DataFrame, num_clusters: int, max_iter: int, seed: int
) -> DataFrame:
    if users.isEmpty():
        return users.withColumn("cluster", F.lit(0))
    stages = [
        CountVectorizer(inputCol="genres", outputCol="counts", vocabSize=2**31 - 1),
        Normalizer(p=1.0, inputCol="counts", outputCol="features"),
        KMeans(
            k=num_clusters,
            maxIter=max_iter,
            tol=1e-3,
            seed=seed,
            predictionCol="cluster",
        ),
    ]
    return Pipeline(stages=stages).fit(users).transform(users)


def _centroid_distances(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each user's Euclidean distance to their cluster centroid.

    Genres missing from a sparse profile contribute the centroid's squared norm minus its squared
    shares for the genres that are present.
    """
    sum_squares = F.sum(F.col("share") * F.col("share"))
    diff = F.col("own") - F.col("share")
    missing_squares = F.col("all_squares") - F.col("met_squares")
    distance = F.sqrt(
        F.col("gaps") + F.when(missing_squares > _EPSILON, missing_squares).otherwise(0)
    )
    return (
        profiles.join(centroids, ["cluster", "genre"])
        .groupBy("user_id", "cluster")
        .agg(F.sum(diff * diff).alias("gaps"), sum_squares.alias("met_squares"))
        .join(
            centroids.groupBy("cluster").agg(sum_squares.alias("all_squares")),
            "cluster",
        )
        .select("user_id", "cluster", distance.alias("distance"))
    )
