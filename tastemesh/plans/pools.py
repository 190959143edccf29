"""Jobs that prepare ratings for similarity search: sampling, imputation and matrix layouts."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.operators import history, matrix, sampling
from tastemesh.sources.outputs import Output
from tastemesh.sources.schemas import create_small_df
from tastemesh.sources.scratch import releases_scratch
from tastemesh.sources.tables import read_table, read_tables


@releases_scratch
def sample_users_exact(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pool_share: float = defaults.EXACT_POOL_FRACTION,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Sample a fixed-size pool of candidate users, and publish all of their rows as ``pool``.

    Returns the row count for each sampled user.
    """
    pool = sampling.exact_pool(read_table(spark, source, "ratings"), pool_share, seed)
    return _count_rows_per_user(Output(spark, output).replace("pool", pool))


def sample_users_bernoulli(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pool_share: float = defaults.BERNOULLI_POOL_FRACTION,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Select candidate users by Bernoulli sampling, and publish their ratings as ``pool``.

    Returns the row count for each sampled user.
    """
    pool = sampling.bernoulli_pool(
        read_table(spark, source, "ratings"), pool_share, seed
    )
    return _count_rows_per_user(
        Output(spark, output).replace("pool", history.rating_triples(pool))
    )


def append_and_impute_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Union historical and visitor ratings, and impute missing values with the global mean."""
    combined = history.append_ratings(
        *read_tables(spark, source, "ratings", "visitors")
    )
    return history.impute_mean_rating(combined)


def rating_matrix_wide(
    spark: SparkSession, source: str, output: str | None = None, num_movies: int = 20
) -> DataFrame:
    """Pivot ratings into a wide matrix of all users by the most rated movies, for spreadsheets.

    Publishes the ``matrix`` together with ``columns``, which maps column names to movie ids.
    """
    ratings = read_table(spark, source, "ratings")
    column_names = [f"m{rank:02d}" for rank in range(1, num_movies + 1)]
    column_mapping = dict(
        zip_longest(column_names, matrix.most_rated_movie_ids(ratings, num_movies))
    )
    mapping_table = create_small_df(
        spark, column_mapping.items(), "column string, movie_id bigint"
    )
    wide_matrix = matrix.fill_unrated(matrix.pivot_user_movie(ratings, column_mapping))
    with Output(spark, output).publish() as version:
        version.write("columns", mapping_table)
        return version.write("matrix", wide_matrix)


def user_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return the full rating matrix as one sparse vector per user."""
    return matrix.sparse_vectors(read_table(spark, source, "ratings"))


def _count_rows_per_user(pool: DataFrame) -> DataFrame:
    return pool.groupBy("user_id").agg(F.count("*").alias("num_ratings"))
