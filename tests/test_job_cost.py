"""Check that jobs shuffle individual ratings only once, then operate on packed rows."""

import numpy as np
import pytest

from tastemesh.plans import learning, recommendations
from tests.shuffles import shuffled_rows
from tests.support import write_tables

USERS = 1500
OWN_MOVIES = 24
MOVIES = 120
VISITORS = 60
NUM_RATINGS = USERS * OWN_MOVIES


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write a dataset in which each user's ratings are split evenly across 1 to 4 stars."""
    rng = np.random.default_rng(0)

    def make_ratings(user_ids: range, ratings_per_user: int) -> list[tuple]:
        return [
            (user_id, int(movie_id), 1.0 + i % 4)
            for user_id in user_ids
            for i, movie_id in enumerate(rng.permutation(MOVIES)[:ratings_per_user])
        ]

    return write_tables(
        tmp_path_factory.mktemp("even"),
        ratings=[(*rating, 0) for rating in make_ratings(range(USERS), OWN_MOVIES)],
        visitors=make_ratings(range(-VISITORS, 0), 3),
        movies=[(movie_id,) for movie_id in range(MOVIES)],
    )


@pytest.fixture
def shuffles(spark, source, many_partitions):
    """Yield a function that runs a job and returns its shuffle row counts, largest first.

    Automatic broadcast joins are disabled to simulate tables too large to broadcast.
    """

    def measure_shuffles(job) -> list[int]:
        with shuffled_rows(spark) as row_counts:
            assert job(spark, source).collect()
        return sorted(row_counts, reverse=True)

    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    yield measure_shuffles
    spark.conf.unset(conf_key)


def _assert_one_pass(row_counts: list[int], max_other_rows: int = 3 * USERS) -> None:
    assert row_counts[0] == NUM_RATINGS and row_counts[1] <= max_other_rows


def test_holdout_evaluation_shuffles_ratings_once(shuffles):
    _assert_one_pass(shuffles(recommendations.recommendation_holdout_hits))


def test_neighbour_method_agreement_shuffles_ratings_once(shuffles):
    _assert_one_pass(shuffles(recommendations.neighbour_method_agreement))


def test_implicit_recommendations_shuffles_ratings_once(shuffles):
    _assert_one_pass(shuffles(learning.implicit_recommendations))


def test_pool_size_effect_shuffles_ratings_once(shuffles):
    _assert_one_pass(shuffles(recommendations.pool_size_effect), 6 * 30 * VISITORS)


def test_factor_recommendations_shuffles_ratings_once(shuffles):
    _assert_one_pass(shuffles(learning.factor_recommendations))


def test_factor_rating_predictions_shuffles_ratings_once(shuffles):
    _assert_one_pass(shuffles(learning.factor_rating_predictions))


def test_recommend_csv_to_csv_shuffles_ratings_once(shuffles):
    _assert_one_pass(shuffles(recommendations.recommend_csv_to_csv))


def test_factor_visitor_fold_in_shuffles_ratings_once(shuffles):
    _assert_one_pass(shuffles(learning.factor_visitor_fold_in))


def test_factor_similar_movies_shuffles_ratings_once(shuffles):
    _assert_one_pass(shuffles(learning.factor_similar_movies))


def test_recommend_with_fallback_shuffles_ratings_once(shuffles):
    _assert_one_pass(shuffles(recommendations.recommend_with_fallback))
