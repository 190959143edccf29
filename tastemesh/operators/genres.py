"""Split, count and search the catalog's genre lists."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.functions.text import distinct_genres, split_genres

MatchMode = Literal["token", "substring", "pattern"]

# Maximum length of the genre prefix used as the join key in substring searches.
_ANCHOR = 3


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per raw genre token, with its 1-based position in ``genre_no``."""
    tokens = movies.select(
        "movie_id", F.posexplode(split_genres()).alias("index", "genre")
    )
    return tokens.select("movie_id", (F.col("index") + 1).alias("genre_no"), "genre")


def movie_genres(movies: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one row per movie and distinct, non-empty genre."""
    return movies.select(
        "movie_id", *extra_cols, F.explode(distinct_genres()).alias("genre")
    )


def count_genres(movies: DataFrame) -> DataFrame:
    """Count the occurrences of each genre in the catalog."""
    return explode_genres(movies).groupBy("genre").agg(F.count("*").alias("num_movies"))


def is_frequent(threshold: int = defaults.FREQUENT_GENRE_MOVIES) -> Column:
    """Whether a genre's ``num_movies`` count exceeds ``threshold``."""
    return F.col("num_movies") > threshold


def has_genre(genre: str, match: MatchMode = "substring") -> Column:
    """Whether ``genres`` matches ``genre`` as an exact token, a substring or a regex pattern."""
    if match == "token":
        return F.array_contains(split_genres(), genre)
    if match == "substring":
        return F.col("genres").contains(genre)
    if match == "pattern":
        return F.col("genres").rlike(genre)
    raise ValueError(
        f"a genre is matched by token, substring or pattern, got {match!r}"
    )


def movies_mentioning(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Pair each distinct ``genre`` with the movies whose genre list contains it as a substring.

    A genre contains no pipe delimiter, so a match must fall within one token. Distinct tokens are
    indexed by their character n-grams, which turns the search into an equi-join.
    """
    tokens = movies.withColumn("piece", F.explode(split_genres()))
    token = F.col("piece")
    start_positions = F.sequence(F.lit(1), F.length("piece") + 1)
    ngrams = F.transform(
        F.sequence(F.lit(0), F.lit(_ANCHOR)),
        lambda length: F.transform(
            start_positions, lambda start: token.substr(start, length)
        ),
    )
    matches = (
        tokens.select("piece")
        .distinct()
        .withColumn("anchor", F.explode(F.array_distinct(F.flatten(ngrams))))
        .join(
            genres.select("genre", F.substring("genre", 1, _ANCHOR).alias("anchor")),
            "anchor",
        )
        .where(token.contains(F.col("genre")))
    )
    return tokens.join(matches, "piece").select("genre", *movies.columns).distinct()
