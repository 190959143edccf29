"""Content-based movie similarity, using genres and tags rather than ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import HIGHEST_RATING
from tastemesh.functions.text import lower_case
from tastemesh.operators.genres import movie_genres
from tastemesh.operators.neighbours import UserIndex, as_targets
from tastemesh.operators.ordering import number_rows
from tastemesh.sources.scratch import materialize

NO_GENRE = "(no genres listed)"


def tfidf_weights(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the positive TF-IDF ``weight`` values per catalog movie and ``term`` id.

    A genre counts once and a tag once per user. Genres and tags are always separate terms.
    """
    genres = movie_genres(movies).where(F.col("genre") != NO_GENRE)
    tag_counts = (
        tags.join(movies, "movie_id", "left_semi")
        .select("movie_id", "user_id", lower_case(F.trim("tag")).alias("tag"))
        .where(F.col("tag") != "")
        .groupBy("movie_id", F.concat(F.lit("tag:"), "tag").alias("name"))
        .agg(F.count_distinct("user_id").alias("uses"))
    )
    genre_counts = genres.select(
        "movie_id", F.concat(F.lit("genre:"), "genre"), F.lit(1)
    )
    term_counts = materialize(tag_counts.union(genre_counts))
    vocabulary, _ = number_rows(term_counts.groupBy("name").count(), ["name"], "term")
    tfidf = F.col("uses") * F.log(movies.count() / F.col("count"))
    weights = term_counts.join(vocabulary, "name").select(
        "movie_id", "term", tfidf.alias("weight")
    )
    return weights.where(F.col("weight") > 0)


def most_similar_by_content(weights: DataFrame, k: int) -> DataFrame:
    """Rank each movie's ``k`` nearest other movies by positive cosine similarity of term weights.

    Reuses the user nearest-neighbour search, treating movies as users and terms as rated items.
    This avoids enumerating pairs for very common genres, and identical movies share one search.
    """
    weights = materialize(weights)
    max_weights = weights.groupBy("movie_id").agg(F.max("weight").alias("top"))
    scaled_weight = HIGHEST_RATING * (F.col("weight") / F.col("top"))
    scaled = weights.join(materialize(max_weights), "movie_id").select(
        "movie_id", "term", scaled_weight
    )
    pseudo_ratings = scaled.toDF("user_id", "movie_id", "rating")
    neighbours = UserIndex(pseudo_ratings).nearest(as_targets(pseudo_ratings), k)
    return neighbours.select(
        F.col("target_id").alias("movie_id"), "rank", "other_id", "similarity"
    )
