"""Shared inputs for the similarity jobs."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.history import distinct_users, highest_ratings
from tastemesh.operators.neighbours import Measure, UserIndex, as_targets
from tastemesh.sources.scratch import materialize
from tastemesh.sources.tables import read_table


def history_cells(spark: SparkSession, source: str) -> DataFrame:
    """Return the historical rating matrix, materialized for reuse."""
    return materialize(highest_ratings(read_table(spark, source, "ratings")))


def history_index(
    spark: SparkSession, source: str, measure: Measure = "cosine"
) -> UserIndex:
    """Build a nearest-neighbour index over all users in the rating history."""
    return UserIndex(
        highest_ratings(read_table(spark, source, "ratings"), packed=True), measure
    )


def visitor_targets(spark: SparkSession, source: str) -> DataFrame:
    """Return the visitors' rating matrix, keyed by ``target_id``."""
    return as_targets(highest_ratings(read_table(spark, source, "visitors")))


def all_visitor_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return one ``target_id`` per visitor, including visitors with no valid ratings."""
    return distinct_users(read_table(spark, source, "visitors")).toDF("target_id")


def rename_target_to_user(df: DataFrame) -> DataFrame:
    """Rename ``target_id`` to ``user_id`` and ``other_id`` to ``neighbour_id``."""
    return df.withColumnsRenamed({"target_id": "user_id", "other_id": "neighbour_id"})
