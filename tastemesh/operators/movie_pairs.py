"""Similarity between movies over the zero-filled rating matrix.

``ratings`` always holds the cells of that matrix: one row per user and movie.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.functions.draws import uniform
from tastemesh.functions.scores import SCORE_SCALE, quantize_score, pearson
from tastemesh.kernels.co_ratings import PairSelection
from tastemesh.operators.co_ratings import score_movie_pairs
from tastemesh.operators.history import distinct_users
from tastemesh.operators.ordering import top_k
from tastemesh.operators.sketches import find_candidate_pairs
from tastemesh.sources.scratch import materialize

# Number of count sketch buckets that users hash into. Estimates a cosine to within about 0.011.
SKETCH_WIDTH = 8192

# Pairs remain candidates if their estimate is at most this far below the similarity threshold.
_SCREEN_MARGIN = 0.05


def movie_moments(ratings: DataFrame, min_raters: int = 1) -> DataFrame:
    """Compute the rating count, sum and sum of squares for each movie with enough raters."""
    return (
        ratings.groupBy("movie_id")
        .agg(
            F.count("*").alias("num_raters"),
            F.sum("rating").alias("total"),
            F.sum(F.col("rating") * F.col("rating")).alias("squares"),
        )
        .where(F.col("num_raters") >= min_raters)
    )


def movie_pearson(
    ratings: DataFrame, min_raters: int = defaults.MIN_RATINGS
) -> DataFrame:
    """Compute the correlation of every pair of movies with enough raters, co-rated or not."""
    pairs = score_movie_pairs(
        ratings, movie_moments(ratings, min_raters), PairSelection("pearson")
    )
    return pairs.withColumnRenamed("similarity", "correlation")


def most_correlated_movies(
    ratings: DataFrame, k: int = defaults.NUM_NEIGHBOURS
) -> DataFrame:
    """Rank the ``k`` movies with the highest positive correlation to each movie.

    Movies without a common rater correlate negatively, so only co-rated pairs are scored.
    """
    selection = PairSelection("pearson", at_least=1 / SCORE_SCALE, top=k)
    pairs = score_movie_pairs(ratings, movie_moments(ratings), selection)
    return top_k(
        pairs, ["movie_id"], [quantize_score("similarity").desc(), "other_id"], k
    ).select(
        "movie_id",
        "rank",
        "other_id",
        F.col("similarity").alias("correlation"),
        "shared_users",
    )


def similar_movie_pairs(
    ratings: DataFrame, moments: DataFrame, at_least: float
) -> DataFrame:
    """Return the pairs of movies in ``moments`` with cosine similarity >= ``at_least``."""
    return score_movie_pairs(ratings, moments, PairSelection("cosine", at_least)).drop(
        "shared_users"
    )


def approx_similar_movie_pairs(
    ratings: DataFrame, moments: DataFrame, at_least: float, seed: int = defaults.SEED
) -> DataFrame:
    """Approximate ``similar_movie_pairs`` with high recall, avoiding exact all-pairs scoring.

    Cosines are first estimated from count sketches (Charikar et al., 2002): each rating is
    multiplied by its user's sign and added to that user's hash bucket. Sketch size is independent
    of the number of users. Only candidate pairs near or above the threshold are scored exactly.
    """
    moments = materialize(moments)
    sign = F.signum(uniform(seed, "sign", "user_id") - 0.5)
    bucket = F.floor(uniform(seed, "sketch", "user_id") * SKETCH_WIDTH)
    sketches = (
        ratings.join(moments, "movie_id", "left_semi")
        .groupBy("movie_id", bucket.alias("place"))
        .agg(F.sum(sign * F.col("rating")).alias("value"))
    )
    candidates = find_candidate_pairs(
        sketches, moments, SKETCH_WIDTH, at_least - _SCREEN_MARGIN
    )
    scored_pairs = _exact_cosines(ratings, moments, candidates)
    return scored_pairs.where(
        quantize_score("similarity") >= quantize_score(F.lit(at_least))
    )


def correlations_for_movie(
    ratings: DataFrame, movie_id: int | None = None
) -> DataFrame:
    """Compute one movie's correlation with every other, defaulting to the most-rated movie."""
    moments = materialize(movie_moments(ratings))
    selected = (
        moments if movie_id is None else moments.where(F.col("movie_id") == movie_id)
    )
    anchor = selected.orderBy(F.desc("num_raters"), "movie_id").select(
        "movie_id", "total", "squares"
    )
    anchor_id, total, squares = map(F.lit, anchor.first() or (None, None, None))

    anchor_ratings = ratings.where(F.col("movie_id") == anchor_id)
    dot_products = (
        ratings.join(
            anchor_ratings.select("user_id", F.col("rating").alias("anchor_rating")),
            "user_id",
        )
        .groupBy("movie_id")
        .agg(
            F.sum(F.col("rating") * F.col("anchor_rating")).alias("dot"),
            F.count("*").alias("shared_users"),
        )
    )
    num_users = F.lit(distinct_users(ratings).count())
    correlation = pearson(
        num_users, F.col("dot"), (total, squares), (F.col("total"), F.col("squares"))
    )
    return (
        moments.where(F.col("movie_id") != anchor_id)
        .join(dot_products, "movie_id", "left")
        .fillna(0, ["dot", "shared_users"])
        .select(
            anchor_id.cast("bigint").alias("movie_id"),
            F.col("movie_id").alias("other_id"),
            correlation.alias("correlation"),
            "shared_users",
        )
    )


def top_association_rules(
    ratings: DataFrame, like_threshold: float, min_support: int, n: int
) -> DataFrame:
    """Rank, for each movie, the ``n`` movies most often liked by the users who like it.

    ``confidence`` is the fraction of those users who also like the other movie. ``lift`` divides
    that by the same fraction among all users with at least one like. ``min_support`` is a user count.
    """
    likes = materialize(ratings.where(F.col("rating") >= like_threshold).drop("rating"))
    likes = likes.withColumn("rating", F.lit(1.0))
    moments = materialize(movie_moments(likes, min_support))
    pairs = score_movie_pairs(
        likes, moments, PairSelection("count", at_least=min_support, top=n)
    )
    like_counts = moments.select("movie_id", "num_raters")
    num_users = likes.agg(F.count_distinct("user_id")).scalar()
    confidence = F.col("shared_users") / F.col("num_raters")
    return (
        top_k(pairs, ["movie_id"], [F.desc("shared_users"), "other_id"], n)
        .join(like_counts, "movie_id")
        .join(like_counts.toDF("other_id", "other_fans"), "other_id")
        .select(
            "movie_id",
            "rank",
            "other_id",
            F.col("shared_users").alias("num_both"),
            confidence.alias("confidence"),
            (confidence / (F.col("other_fans") / num_users)).alias("lift"),
        )
    )


def _exact_cosines(
    ratings: DataFrame, moments: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute each pair's exact cosine, at a cost proportional to its smaller rater count."""
    endpoints = pairs.withColumn("end", F.explode(F.array("movie_id", "other_id")))
    endpoint_stats = F.struct("num_raters", "end", "squares")
    oriented_pairs = materialize(
        endpoints.join(moments.withColumnRenamed("movie_id", "end"), "end")
        .groupBy("movie_id", "other_id")
        .agg(
            F.min(endpoint_stats).alias("rarer"),
            F.max(endpoint_stats).alias("commoner"),
        )
        .select(
            F.col("rarer.end").alias("rarer_id"),
            F.col("commoner.end").alias("movie_id"),
            F.sqrt(F.col("rarer.squares") * F.col("commoner.squares")).alias("lengths"),
        )
    )
    rare_ratings = ratings.withColumnsRenamed(
        {"movie_id": "rarer_id", "rating": "rarer_rating"}
    )
    popular_ratings = ratings.join(
        oriented_pairs.select("movie_id"), "movie_id", "left_semi"
    )
    return (
        oriented_pairs.join(rare_ratings, "rarer_id")
        .join(popular_ratings.hint("merge"), ["user_id", "movie_id"])
        .groupBy("rarer_id", "movie_id", "lengths")
        .agg(F.sum(F.col("rating") * F.col("rarer_rating")).alias("dot"))
        .select(
            F.least("rarer_id", "movie_id").alias("movie_id"),
            F.greatest("rarer_id", "movie_id").alias("other_id"),
            F.least(F.col("dot") / F.col("lengths"), F.lit(1.0)).alias("similarity"),
        )
    )
