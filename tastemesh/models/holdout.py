"""Leave-last-out evaluation: hold out each user's latest rating and score models against it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import is_in_rating_range
from tastemesh.functions.scores import rmse
from tastemesh.models.factors import FactorModel
from tastemesh.operators.joins import broadcast_if_small
from tastemesh.operators.ordering import number_rows
from tastemesh.operators.vectors import pack_highest_ratings
from tastemesh.sources.scratch import materialize


def split_latest(ratings: DataFrame, min_movies: int) -> tuple[DataFrame, DataFrame]:
    """Split ratings into one packed training row per user and a holdout set.

    Each user-movie pair is dated by its first rating. The latest pair is held out for users with
    at least ``min_movies`` movies, with ties broken by the higher movie ID. The ratings are
    shuffled once, by user, and both results are backed by materialized data.
    """
    holdout_index = F.when(F.col("num_ratings") >= min_movies, F.col("latest"))
    users = pack_highest_ratings(ratings, "user_id", dated=True)
    users = materialize(users.withColumn("latest", holdout_index))

    def is_training_entry(_: Column, index: Column) -> Column:
        return ~index.eqNullSafe(F.col("latest"))

    training = users.select(
        "user_id",
        (F.col("num_ratings") - F.isnotnull("latest").cast("int")).alias("num_ratings"),
        *(
            F.filter(name, is_training_entry).alias(name)
            for name in ("movies", "stars")
        ),
    )
    test_users = users.where(F.isnotnull("latest"))
    held_out = test_users.selectExpr(
        "user_id", "movies[latest] AS movie_id", "stars[latest] AS rating"
    )
    return training.where(F.col("num_ratings") > 0), materialize(held_out)


def error_summary(
    predictions: DataFrame, baseline: float, label_col: str = "rating"
) -> DataFrame:
    """Return one row comparing the RMSE of ``predicted`` with that of a constant baseline."""
    return predictions.agg(
        F.count("*").alias("num_test"),
        rmse(F.lit(baseline), label_col).alias("baseline_rmse"),
        rmse(F.col("predicted"), label_col).alias("rmse"),
    )


def label_holdout_hits(
    model: FactorModel, training: DataFrame, held_out: DataFrame, n: int
) -> DataFrame:
    """Return recommendations with a ``held_out`` flag marking each user's held-out movie.

    The held-out ID is passed through scoring to avoid shuffling the recommendations for a join.
    """
    holdout_ids = held_out.select("user_id", F.col("movie_id").alias("hidden_id"))
    recommendations = model.recommend(model.movies, training, n, carried=holdout_ids)
    is_hit = F.col("movie_id").eqNullSafe(F.col("hidden_id"))
    return recommendations.withColumn("held_out", is_hit).drop("hidden_id")


def hit_rates(
    recommendations: DataFrame, training: DataFrame, held_out: DataFrame, n: int
) -> DataFrame:
    """Compute the hit rate at ``n`` for labelled ``recommendations`` and a popularity baseline.

    The baseline lists are never built: a movie's rank for a user is its global popularity rank
    minus the number of higher-ranked movies the user rated. ``training`` has a packed row per user.
    """
    exploded_movie = F.explode("movies").alias("movie_id")
    counts = training.select(exploded_movie).groupBy("movie_id").count()
    ranks, _ = number_rows(counts, [F.desc("count"), "movie_id"], "place")
    ranks = broadcast_if_small(ranks.drop("count"))
    holdout_ranks = held_out.join(ranks, "movie_id").selectExpr(
        "user_id", "place AS hidden_place"
    )
    baseline_hits = (
        training.join(holdout_ranks, "user_id")
        .select("user_id", "hidden_place", exploded_movie)
        .join(ranks, "movie_id")
        .groupBy("user_id", "hidden_place")
        .agg(F.count_if(F.col("place") < F.col("hidden_place")).alias("ahead"))
        .where(F.col("hidden_place") - F.col("ahead") <= n)
    )

    def hit_rate(hits: DataFrame) -> Column:
        return F.try_divide(hits.agg(F.count("*")).scalar(), "num_test")

    return held_out.agg(F.count("*").alias("num_test")).withColumns(
        {
            "model_hit_rate": hit_rate(recommendations.where("held_out")),
            "most_rated_hit_rate": hit_rate(baseline_hits),
        }
    )
