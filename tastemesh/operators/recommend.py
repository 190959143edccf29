"""Build recommendation lists from nearest neighbours.

Lists are keyed by ``target_id``, which may identify a visitor, a session, a submission or a user.
Each target's results are independent of the other targets.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.functions.ratings import is_in_rating_range
from tastemesh.functions.scores import quantize_score
from tastemesh.operators.catalog import DISPLAY_COLUMNS, select_display_columns
from tastemesh.operators.genres import movie_genres
from tastemesh.operators.history import highest_ratings
from tastemesh.operators.joins import broadcast_if_small
from tastemesh.operators.neighbours import UserIndex
from tastemesh.operators.ordering import first_unblocked_ranks, number_rows, top_k
from tastemesh.operators.tiles import hash_partition_id
from tastemesh.sources.scratch import materialize

LIST_COLUMNS = ("target_id", "rank", "movie_id", "score", "support")

# Neighbour rows per batch. Each batch rescans the whole candidate pool, so the number of batches
# is capped and the batch size grows beyond that point.
TURN_ROWS = 10_000_000
_MOST_TURNS = 6


def recommend(
    index: UserIndex,
    targets: DataFrame,
    movies: DataFrame,
    k: int = defaults.NUM_NEIGHBOURS,
    n: int = defaults.NUM_RECOMMENDATIONS,
    others_only: bool = True,
    min_support: int = 1,
    only_unseen: bool = False,
) -> DataFrame:
    """Return the ``n`` movies each target's ``k`` neighbours rate highest, with display columns."""
    scores = neighbour_movie_scores(index, index.nearest(targets, k, others_only))
    scores = scores.where(F.col("support") >= min_support)
    if only_unseen:
        scores = exclude_seen(scores, targets)
    return attach_movie_details(top_n_movies(scores, n), movies)


def neighbour_movie_scores(index: UserIndex, neighbours: DataFrame) -> DataFrame:
    """Compute the unweighted mean and count of neighbour ratings per target and movie."""
    return (
        index.ratings_by_target(neighbours)
        .groupBy("target_id", "movie_id")
        .agg(F.avg("rating").alias("score"), F.count("*").alias("support"))
    )


def recommend_in_batches(
    neighbours: DataFrame,
    seen: DataFrame,
    batch_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Build recommendations from materialized ``neighbours``, one batch of targets at a time.

    Neighbour ratings are replicated per target. Each batch frees its copies before the next starts.
    """
    num_batches = min(neighbours.count() // TURN_ROWS + 1, _MOST_TURNS)
    filters = (
        hash_partition_id("target_id", num_batches) == batch
        for batch in range(num_batches)
    )
    results = (
        materialize(batch_fn(neighbours.where(cond), seen.where(cond)))
        for cond in filters
    )
    return reduce(DataFrame.unionByName, results)


def exclude_seen(scores: DataFrame, seen: DataFrame) -> DataFrame:
    """Remove the movies that a target has already rated.

    The only join key is ``target_id``, so scores already partitioned by target are not reshuffled.
    """
    seen_by_target = seen.groupBy("target_id").agg(
        F.collect_set("movie_id").alias("own")
    )
    is_seen = F.coalesce(F.array_contains("own", F.col("movie_id")), F.lit(False))
    return scores.join(seen_by_target, "target_id", "left").where(~is_seen).drop("own")


def filter_candidates(
    scores: DataFrame, seen: DataFrame, movies: DataFrame, min_support: int = 1
) -> DataFrame:
    """Keep catalog movies that meet ``min_support`` and that the target has not rated."""
    supported = scores.where(F.col("support") >= min_support)
    catalog = broadcast_if_small(movies.select("movie_id"))
    return exclude_seen(supported, seen).join(catalog, "movie_id", "left_semi")


def top_n_movies(
    scores: DataFrame, n: int = defaults.NUM_RECOMMENDATIONS, preferred_support: int = 1
) -> DataFrame:
    """Rank each target's top ``n`` movies by score, breaking ties by lowest movie ID.

    Movies with support below ``preferred_support`` are ranked last.
    """
    order = [
        F.col("support") < preferred_support,
        quantize_score("score").desc(),
        "movie_id",
    ]
    return top_k(scores, ["target_id"], order, n).select(*LIST_COLUMNS)


def attach_movie_details(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the display columns. Movies not in the catalog are dropped, leaving gaps in the ranks."""
    return recs.join(select_display_columns(movies), "movie_id").select(
        *recs.columns, *DISPLAY_COLUMNS
    )


def top_n_per_genre(scores: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """Rank the top ``n`` movies by score for each target and genre."""
    by_genre = scores.join(movie_genres(movies), "movie_id")
    ranked = top_k(
        by_genre,
        ["target_id", "genre"],
        [quantize_score("score").desc(), "movie_id"],
        n,
    )
    return ranked.select("target_id", "genre", "rank", "movie_id", "score", "support")


def item_based_scores(targets: DataFrame, correlations: DataFrame) -> DataFrame:
    """Score each candidate by summing rating times correlation over the target's rated movies."""
    matched = correlations.join(
        targets.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    return (
        targets.join(materialize(matched), "movie_id")
        .groupBy("target_id", F.col("other_id").alias("movie_id"))
        .agg(
            F.sum(F.col("rating") * F.col("correlation")).alias("score"),
            F.count("*").alias("support"),
        )
    )


def fill_with_popular(
    all_targets: DataFrame, recs: DataFrame, seen: DataFrame, popular: DataFrame, n: int
) -> DataFrame:
    """Pad each target's list to ``n`` with the most-rated movies not already listed or seen."""
    recs = materialize(recs)
    candidates = popular.select("movie_id", "num_ratings")
    candidates, _ = number_rows(
        candidates, [F.desc("num_ratings"), "movie_id"], "place"
    )
    requests = materialize(
        all_targets.join(recs.groupBy("target_id").count(), "target_id", "left")
        .select("target_id", (n - F.coalesce("count", F.lit(0))).alias("wanted"))
        .where(F.col("wanted") > 0)
    )
    blocked = (
        recs.select("target_id", "movie_id")
        .union(seen.select("target_id", "movie_id"))
        .join(requests, "target_id", "left_semi")
        .join(candidates, "movie_id")
    )
    fallbacks = first_unblocked_ranks(requests, blocked, "target_id", n).join(
        candidates, "place"
    )
    rank = (F.col("rank") + n - F.col("wanted")).cast("int").alias("rank")
    fallbacks = fallbacks.select(
        "target_id", rank, "movie_id", F.lit("popular").alias("origin")
    )
    neighbour_recs = recs.withColumn("origin", F.lit("neighbours"))
    return fallbacks.unionByName(neighbour_recs, allowMissingColumns=True)


def replies(
    index: UserIndex, records: DataFrame, movies: DataFrame, k: int, n: int
) -> DataFrame:
    """Build one recommendation response per ``target_id`` from unvalidated rating records.

    ``movie_ids``, ``scores`` and ``titles`` are ordered by rank, and ``status`` is ``ok``,
    ``nothing_rated`` or ``no_match``.
    """
    records = materialize(records.select("target_id", "movie_id", "rating"))
    is_valid = F.isnotnull("movie_id") & is_in_rating_range()
    targets = highest_ratings(records.where(is_valid), "target_id")
    scores = neighbour_movie_scores(index, index.nearest(targets, k, others_only=False))
    entries = F.sort_array(
        F.collect_list(F.struct("rank", "movie_id", "score", "title"))
    )
    recs = (
        top_n_movies(filter_candidates(scores, targets, movies), n)
        .join(movies.select("movie_id", "title"), "movie_id")
        .groupBy("target_id")
        .agg(entries.alias("list"))
    )
    status = F.when(F.col("usable") == 0, "nothing_rated").when(
        F.isnull("list"), "no_match"
    )
    columns = ("movie_id", "score", "title")
    return (
        records.groupBy("target_id")
        .agg(F.count_if(is_valid).alias("usable"))
        .join(recs, "target_id", "left")
        .select(
            "target_id",
            status.otherwise("ok").alias("status"),
            *(
                F.coalesce(f"list.{name}", F.array()).alias(f"{name}s")
                for name in columns
            ),
        )
    )
