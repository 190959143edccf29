"""The user-movie matrix in wide or sparse vector format, for tools that expect those formats.

The recommenders themselves keep the matrix in long format.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import is_in_rating_range
from tastemesh.operators.history import highest_ratings
from tastemesh.operators.ordering import number_rows

MAX_PIVOT_COLUMNS = 1_000


def most_rated_movie_ids(ratings: DataFrame, n: int) -> list[int]:
    """Return the ids of the ``n`` movies with the most rows, breaking ties by lowest id."""
    if n > MAX_PIVOT_COLUMNS:
        raise ValueError(
            f"a wide matrix has at most {MAX_PIVOT_COLUMNS} columns; use sparse vectors"
        )
    counts = ratings.groupBy("movie_id").count()
    return [row.movie_id for row in counts.orderBy(F.desc("count"), "movie_id").take(n)]


def pivot_user_movie(
    ratings: DataFrame, movie_id_by_column: dict[str, int | None]
) -> DataFrame:
    """Pivot to one row per user, with their highest in-range rating of each column's movie."""
    valid_rating = F.when(is_in_rating_range(), F.col("rating"))
    return ratings.groupBy("user_id").agg(
        *(
            F.max(F.when(F.col("movie_id") == F.lit(movie_id), valid_rating)).alias(
                name
            )
            for name, movie_id in movie_id_by_column.items()
        )
    )


def fill_unrated(matrix: DataFrame, value: float = 0.0) -> DataFrame:
    """Fill the missing ratings of a pivoted matrix with ``value``."""
    return matrix.fillna(value, [name for name in matrix.columns if name != "user_id"])


def sparse_vectors(ratings: DataFrame) -> DataFrame:
    """Return each user's sparse vector as ``positions`` and ``stars``, with its size and norm.

    Positions are zero-based indices of the rated movies, ordered by id. Each vector has at most one
    entry per movie.
    """
    movies = ratings.where(is_in_rating_range()).select("movie_id").distinct()
    movie_index, num_movies = number_rows(movies, ["movie_id"], "number")
    entry = F.struct((F.col("number") - 1).cast("int").alias("position"), "rating")
    return (
        highest_ratings(ratings)
        .join(movie_index, "movie_id")
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"),
        )
        .select(
            "user_id",
            F.lit(num_movies).cast("int").alias("vector_size"),
            F.col("entries.position").alias("positions"),
            F.col("entries.rating").alias("stars"),
            "norm",
        )
    )
