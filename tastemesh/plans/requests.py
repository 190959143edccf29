"""Batch and single-request serving of recommendations."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.operators.history import highest_ratings
from tastemesh.operators.neighbours import ServingIndex, UserIndex
from tastemesh.operators.recommend import replies
from tastemesh.operators.sampling import exact_pool
from tastemesh.sources.outputs import Output
from tastemesh.sources.scratch import releases_scratch, scratch_scope
from tastemesh.sources.tables import ratings_from_records, read_tables


@releases_scratch
def request_replies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pool_share: float = defaults.EXACT_POOL_FRACTION,
    seed: int = defaults.SEED,
    neighbours: int = defaults.NUM_NEIGHBOURS,
    list_length: int = defaults.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Build one response per submission, recommending unseen movies from a sample of users.

    Publishes ``replies``. An empty or unusable request gets an empty list, with the reason in
    ``status``.
    """
    submissions, ratings, movies = read_tables(
        spark, source, "submissions", "ratings", "movies"
    )
    index = UserIndex(highest_ratings(exact_pool(ratings, pool_share, seed)))
    target_id = F.col("submission_id").alias("target_id")
    records = submissions.select(target_id, F.inline_outer("records"))
    responses = replies(index, records, movies, neighbours, list_length)
    submission_responses = responses.withColumnRenamed("target_id", "submission_id")
    return Output(spark, output).replace("replies", submission_responses)


class RequestHandler:
    """Serves single requests with the same results as ``request_replies``, sampling users once."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        pool_share: float = defaults.EXACT_POOL_FRACTION,
        seed: int = defaults.SEED,
    ):
        ratings, self._movies = read_tables(spark, source, "ratings", "movies")
        self._index = ServingIndex(
            highest_ratings(exact_pool(ratings, pool_share, seed))
        )

    def reply(
        self,
        records: list[dict] | None,
        neighbours: int = defaults.NUM_NEIGHBOURS,
        list_length: int = defaults.NUM_RECOMMENDATIONS,
    ) -> Row:
        """Return the ``status``, ``movie_ids``, ``scores`` and ``titles`` for one request."""
        spark = self._movies.sparkSession
        target_id = F.lit(0).cast("bigint")
        request_ratings = ratings_from_records(spark, records or [{}]).withColumn(
            "target_id", target_id
        )
        with scratch_scope(spark):
            responses = replies(
                self._index, request_ratings, self._movies, neighbours, list_length
            )
            return responses.drop("target_id").first()
