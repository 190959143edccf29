"""Check that ratings are cleaned and packed in bounded partitions and match a plain aggregation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemesh.models.holdout import split_latest
from tastemesh.operators import vectors
from tastemesh.operators.history import highest_ratings
from tastemesh.operators.neighbours import UserIndex
from tastemesh.plans import recommendations
from tastemesh.sources.schemas import SCHEMAS
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture
def ratings(spark):
    """Yield ratings with duplicates, ties, nulls and a skewed user ID.

    The Arrow batch size is reduced so that a user's rows span several batches.
    """
    rng = np.random.default_rng(0)
    choices = (
        [None, 2**62, 2**62 + 1, *range(-3, 60), *[7] * 20],
        [None, 2**62, 2**62 + 1, *range(-2, 9)],
        [None, float("nan"), 0.0, 0.5, 3.3, 4.0, 5.0, 9.0],
        [None, -1, 0, 1, 2],
    )
    rows = [
        tuple(values[rng.integers(len(values))] for values in choices)
        for _ in range(900)
    ]
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, "7")
    yield spark.createDataFrame(rows, SCHEMAS["ratings"])
    spark.conf.unset(conf_key)


def _rows(df) -> list[str]:
    return sorted(str(tuple(row)) for row in df.collect())


def test_partition_count_scales_with_history_size(ratings, monkeypatch):
    monkeypatch.setattr(vectors, "PACKING_ROWS", 100)
    packed_df = highest_ratings(ratings, packed=True)
    assert packed_df.rdd.getNumPartitions() == 9
    assert _rows(packed_df) == _rows(
        vectors.pack_ratings(highest_ratings(ratings), "user_id")
    )


def test_latest_rating_is_held_out_across_batches(ratings):
    grouped = ratings.where("rating BETWEEN 0.5 AND 5").groupBy("user_id", "movie_id")
    deduped_df = grouped.agg(
        F.max("rating").alias("rating"), F.min("rated_epoch").alias("first")
    )
    latest = F.max(F.struct("first", "movie_id", "rating")).alias("latest")
    users_df = (
        deduped_df.groupBy("user_id")
        .agg(latest, F.count("*").alias("cells"))
        .where("cells >= 5")
    )
    expected_holdout_df = users_df.select("user_id", "latest.movie_id", "latest.rating")

    train_df, holdout_df = split_latest(ratings, 5)
    assert _rows(holdout_df) == _rows(expected_holdout_df)
    expected_train_df = deduped_df.drop("first").exceptAll(expected_holdout_df)
    assert _rows(train_df.select("user_id", vectors.explode_ratings())) == _rows(
        expected_train_df
    )


def test_csv_ratings_are_packed_in_partitions_and_parsed_once(
    spark, tmp_path, monkeypatch
):
    history = [
        (user, movie, 1.0 + movie, 0) for user in range(40) for movie in range(3)
    ]
    source = write_tables(
        tmp_path, ratings=history, visitors=[(-1, 0, 4.0)], movies=[(2, "Two")]
    )
    original_scan = recommendations.scan_ratings_csv
    index_cls = recommendations.UserIndex
    partition_counts = []

    def scan_without_count(*args):
        df = original_scan(*args)
        df.count = None
        return df

    def spy_user_index(pool_df):
        partition_counts.append(pool_df.rdd.getNumPartitions())
        return index_cls(pool_df)

    monkeypatch.setattr(vectors, "PACKING_ROWS", 25)
    monkeypatch.setattr(recommendations, "scan_ratings_csv", scan_without_count)
    monkeypatch.setattr(recommendations, "UserIndex", spy_user_index)
    recs_df = recommendations.recommend_csv_to_csv(spark, source)
    assert (collect_sorted_rows(recs_df, "rank", "title"), partition_counts) == (
        [(1, "Two")],
        [5],
    )


def test_user_index_batches_by_row_count_and_restores_arrow_config(spark):
    max_records_key, max_bytes_key = (
        f"spark.sql.execution.arrow.max{unit}PerBatch" for unit in ("Records", "Bytes")
    )
    session = spark.newSession()
    session.conf.set(max_bytes_key, "64")
    ids_df = session.range(500, numPartitions=1)
    ratings_df = ids_df.selectExpr("id AS user_id", "id AS movie_id", "3D AS rating")
    first_batch_df = ratings_df.mapInArrow(
        lambda batches: iter(list(batches)[:1]), ratings_df.schema
    )
    assert UserIndex(first_batch_df).users.count == 500
    assert (
        session.conf.get(max_records_key, None),
        session.conf.get(max_bytes_key),
    ) == (None, "64")
