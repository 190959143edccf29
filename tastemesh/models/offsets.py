"""Baseline model that predicts a rating as the global mean plus user and movie biases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.graph import union_entities, rating_graph, solve_for_movies
from tastemesh.sources.scratch import materialize


def fit_bias_baseline(
    ratings: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Return the global mean plus the bias of each user and movie, to within ``tolerance`` stars.

    The biases minimise the squared error with L2 regularisation of strength ``penalty``. Optimal
    user biases follow from the movie biases, which leaves one linear system over the movies.
    """
    if penalty <= 0:
        raise ValueError("the offsets are only unique with a positive penalty")
    with rating_graph(ratings) as graph:
        global_mean = graph.edges.agg(F.avg("rating")).first()[0] or 0.0
        centred_rating = F.col("rating") - global_mean
        damped_count = F.count("*") + penalty
        initial_user_biases = graph.edges.groupBy("user_id").agg(
            (F.sum(centred_rating) / damped_count).alias("offset"),
            (penalty / damped_count).alias("slack"),
        )
        linear_system = graph.to_movies(
            initial_user_biases,
            F.count("*").alias("num_ratings"),
            damped_count.cast("double").alias("diagonal"),
            F.sum(centred_rating - F.col("offset")).alias("wanted"),
            # Convergence threshold: the residual if every bias were off by the full tolerance.
            (tolerance * (penalty + F.sum("slack"))).alias("allowed"),
        )
        movie_biases = solve_for_movies(
            graph, linear_system, weight=F.lit(1.0), user_scale=1 / damped_count
        )
        user_biases = graph.to_users(
            movie_biases.select("movie_id", "solution"),
            F.count("*").alias("num_ratings"),
            (F.sum(centred_rating - F.col("solution")) / damped_count).alias(
                "solution"
            ),
        )
        user_biases = materialize(user_biases)
    biases = union_entities(
        user_biases, movie_biases.select("movie_id", "num_ratings", "solution")
    )
    return biases.withColumn("adjusted_mean", global_mean + F.col("solution")).drop(
        "solution"
    )
