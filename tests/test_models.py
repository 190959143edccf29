"""Check that trained models beat their baselines and saved models reproduce the job output."""

from datetime import date
from itertools import filterfalse, islice, product
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tastemesh.models import algebra
from tastemesh.models.daily_factors import EPOCH_DATE, DailyFactors
from tastemesh.models.factors import FactorModel, FactorSettings
from tastemesh.models.new_movies import catalog_features, predict_mean_ratings
from tastemesh.models.training import Trainer
from tastemesh.plans import learning
from tastemesh.plans.inputs import history_cells
from tastemesh.sources.outputs import Output
from tastemesh.sources.tables import read_table
from tests.support import (
    SECONDS_PER_DAY,
    BASE_EPOCH,
    to_micros,
    load_rating_matrix,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

_HOLDOUT_SPLIT_SQL = """
SELECT *, count(*) OVER own >= 5
    AND row_number() OVER (own ORDER BY since DESC, movie_id DESC) = 1 AS held_out
FROM (SELECT user_id, movie_id, max(rating) AS rating, min(rated_epoch) AS since
    FROM ratings WHERE rating BETWEEN 0.5 AND 5 GROUP BY ALL)
WINDOW own AS (PARTITION BY user_id) ORDER BY user_id"""

POPULAR_MOVIE_ID = 2**40


def _make_two_cluster_ratings() -> list[tuple]:
    """Generate ratings in which users mostly rate, and prefer, movies of the same ID parity.

    Both clusters rate the popular movie, whose ID is even. Includes duplicate and invalid rows.
    """
    rng, ratings = Random(5), []
    for user in range(2**33, 2**33 + 200):
        liked, disliked = (range(parity % 2, 40, 2) for parity in (user, user + 1))
        for movie in [
            POPULAR_MOVIE_ID,
            *rng.sample(liked, 10),
            *rng.sample(disliked, 3),
        ]:
            rating = 4.5 if (user - movie) % 2 == 0 else 1.5
            ratings.append((user, movie, rating, rng.randrange(99)))
    invalid = [
        (2**33, 1, None, 999),
        (2**33, 77, np.nan, 999),
        (1, 1, 0.0, 999),
        (1, 2, 9.0, 999),
    ]
    return ratings + ratings[:50] + invalid


@pytest.fixture(scope="module")
def camps(tmp_path_factory):
    movies = [(movie, f"Movie {movie}") for movie in range(40)]
    return write_tables(
        tmp_path_factory.mktemp("camps"),
        ratings=_make_two_cluster_ratings(),
        movies=movies,
    )


def _rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def _collect_biases_and_factors(df) -> tuple[np.ndarray, np.ndarray]:
    _, biases, factors = zip(*collect_sorted_rows(df))
    return np.array(biases), np.array(factors)


def test_holdout_predictions_beat_global_mean_baseline(spark, tmp_path, output):
    source = write_tables(
        tmp_path,
        ratings=[*_make_two_cluster_ratings(), (2**33, 88, 3.0, 999), (5, 1, 2.0, 0)],
    )
    ratings = run_sql(source, _HOLDOUT_SPLIT_SQL).to_pandas()
    training = ratings[~ratings.held_out]
    held_out = ratings[ratings.held_out]
    actual = (
        learning.factor_rating_predictions(spark, source, output)
        .sort("user_id")
        .toPandas()
    )
    for column in ("user_id", "movie_id", "rating"):
        assert actual[column].tolist() == held_out[column].tolist()
    assert (
        actual.cold == ~actual.movie_id.isin(training.movie_id)
    ).all() and actual.cold.any()
    assert actual.predicted.between(0.5, 5).all()

    errors = Output(spark, output).current("errors").first()
    assert errors.baseline_rmse == pytest.approx(
        _rmse(actual.rating - training.rating.mean())
    )
    assert errors.rmse == pytest.approx(_rmse(actual.rating - actual.predicted))
    assert errors.rmse < 0.9 * errors.baseline_rmse


def test_selection_saves_model_with_lowest_rmse(spark, camps, output):
    comparison_df = learning.factor_model_selection(spark, camps, output, sizes=(3, 1))
    candidates = comparison_df.sort("rmse").collect()
    assert [(row.chosen, row.num_train, row.num_test) for row in candidates] == [
        (True, 2600, 200),
        (False, 2600, 200),
    ]
    assert candidates[0].rmse < 0.5 * candidates[0].baseline_rmse
    store = Output(spark, output)
    assert FactorModel.load(store).settings.num_factors == candidates[0].num_factors
    for row in candidates:
        predictions = store.current(f"predictions_{row.num_factors}").toPandas()
        assert len(predictions) == 200
        assert row.rmse == pytest.approx(
            _rmse(predictions.predicted - predictions.rating)
        )


def test_recommends_top_unseen_movies_from_saved_model(
    spark, awkward, output, monkeypatch
):
    monkeypatch.setattr(algebra, "BLOCK_MOVIES", 25)
    monkeypatch.setattr(algebra, "BATCH_TARGETS", 150)
    recs_df = learning.factor_recommendations(spark, awkward, output, min_raters=10)

    users, movies, matrix = load_rating_matrix(awkward)
    model = FactorModel.load(Output(spark, output))
    (user_biases, user_factors), (movie_biases, movie_factors) = (
        _collect_biases_and_factors(model.users),
        _collect_biases_and_factors(model.movies),
    )
    scores = (
        model.mean
        + user_biases[:, None]
        + movie_biases
        + user_factors @ movie_factors.T
    )
    in_catalog = np.isin(movies, run_sql(awkward, "FROM movies")["movie_id"])
    eligible = in_catalog & (np.count_nonzero(matrix, axis=0) >= 10) & (matrix == 0)
    expected = [
        (user, rank, movies[column], pytest.approx(user_scores[column], abs=1e-8))
        for user, user_scores, columns in zip(
            users, scores, map(np.flatnonzero, eligible)
        )
        for rank, column in enumerate(
            columns[np.argsort(-user_scores[columns], kind="stable")][:20], 1
        )
    ]
    assert collect_sorted_rows(recs_df) == expected


def test_visitor_fold_in_uses_saved_model(spark, tmp_path, output):
    prefers_even = [(0, 5.0), (2, 5.0), (1, 1.0)]
    prefers_odd = [(1, 5.0), (3, 5.0), (0, 1.0)]
    ratings_by_user = {
        1: prefers_even,
        2: prefers_odd,
        3: prefers_even[::-1],
        4: [(999, 5.0)],
        5: [(0, 0.0)],
    }
    visitors = [
        (user, *rating)
        for user, ratings in ratings_by_user.items()
        for rating in ratings
    ]
    movies = [(movie,) for movie in range(40)]
    source = write_tables(
        tmp_path / "all",
        ratings=_make_two_cluster_ratings(),
        movies=movies,
        visitors=visitors,
    )
    actual = collect_sorted_rows(
        learning.factor_visitor_fold_in(
            spark, source, output, min_raters=1, list_length=5
        )
    )
    recs_by_user = {
        user: [row[1:] for row in actual if row[0] == user] for user in ratings_by_user
    }
    assert [len(recs) for recs in recs_by_user.values()] == [5] * 5
    assert {movie % 2 for _, movie, _ in recs_by_user[1]} == {0}
    assert {movie % 2 for _, movie, _ in recs_by_user[2]} == {1}
    assert recs_by_user[1] == recs_by_user[3]

    single_visitor_source = write_tables(tmp_path / "alone", visitors=visitors[:3])
    rerun_df = learning.factor_visitor_fold_in(
        spark, single_visitor_source, output, list_length=5
    )
    assert collect_sorted_rows(rerun_df.drop("user_id")) == recs_by_user[1]


@pytest.mark.parametrize("implicit", [False, True])
def test_training_is_invariant_to_hot_key_sharding(spark, camps, monkeypatch, implicit):
    ratings_df = history_cells(spark, camps)
    settings = FactorSettings(3, iterations=3, implicit=implicit)
    unsharded = Trainer(ratings_df, settings).train()
    monkeypatch.setattr("tastemesh.models.training.SHARD_ROWS", 500)
    monkeypatch.setattr("tastemesh.models.training.PART_ROWS", 70)
    sharded = Trainer(ratings_df, settings).train()
    for left_df, right_df in [
        (unsharded.movies, sharded.movies),
        (sharded.users, sharded.fit_users(ratings_df)),
    ]:
        np.testing.assert_allclose(
            *(
                np.column_stack(_collect_biases_and_factors(df))
                for df in (left_df, right_df)
            ),
            atol=1e-4,
        )


@pytest.mark.parametrize(
    "data", ["camps", pytest.param("medium", marks=pytest.mark.exhaustive)]
)
def test_implicit_recommendations_retrieve_held_out_movies(
    spark, request, output, data
):
    source = request.getfixturevalue(data)
    ratings = run_sql(source, _HOLDOUT_SPLIT_SQL).to_pandas()
    training = ratings[~ratings.held_out]
    held_out = ratings[ratings.held_out]
    seen = training.groupby("user_id").movie_id.agg(set)
    movies_by_popularity = (
        training.groupby("movie_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    most_rated_hits = sum(
        movie in islice(filterfalse(seen[user].__contains__, movies_by_popularity), 20)
        for user, movie in zip(held_out.user_id, held_out.movie_id)
    )

    recs = learning.implicit_recommendations(spark, source, output).toPandas()
    assert len(recs) == 20 * len(seen)
    assert recs.merge(training, on=["user_id", "movie_id"]).empty
    hits = len(recs.merge(held_out, on=["user_id", "movie_id"]))
    assert recs.held_out.sum() == hits >= 0.7 * most_rated_hits
    rates = [pytest.approx(count / len(held_out)) for count in (hits, most_rated_hits)]
    assert collect_sorted_rows(Output(spark, output).current("hit_rates")) == [
        (len(held_out), *rates)
    ]


def test_similar_movies_are_nearest_in_saved_model_and_share_cluster(
    spark, camps, output
):
    nearest = learning.factor_similar_movies(
        spark, camps, output, num_factors=2, neighbours=10
    )
    nearest = nearest.sort("movie_id", "rank").toPandas()
    assert ((nearest.movie_id - nearest.other_id) % 2 == 0).all()

    movie_factors = _collect_biases_and_factors(
        FactorModel.load(Output(spark, output)).movies
    )[1][:40]
    unit_vectors = movie_factors / np.linalg.norm(movie_factors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(40)
    expected = -np.sort(-cosines)[:, :10].ravel()
    np.testing.assert_allclose(nearest.similarity, expected, atol=1e-8)
    np.testing.assert_allclose(
        cosines[nearest.movie_id, nearest.other_id], expected, atol=1e-8
    )


def _make_feed_message(
    message_id: int, day: int, user_id: int, movie_id: int, rating: float
) -> tuple:
    epoch = BASE_EPOCH + (day - 1) * SECONDS_PER_DAY
    return message_id, user_id, movie_id, rating, epoch, to_micros(epoch)


def test_late_messages_are_applied_to_next_version_exactly_once(
    spark, tmp_path, output
):
    day = 40_000
    on_time = [_make_feed_message(1, day, 7, 0, 4.5)]
    source = write_tables(
        tmp_path, ratings=_make_two_cluster_ratings(), rating_feed=on_time
    )
    learning.factor_model_refresh(spark, source, output, 2)
    late = [
        _make_feed_message(2, day, 7, 2, 4.5),
        _make_feed_message(3, day - 1, 8, 1, 4.5),
    ]
    write_tables(tmp_path, rating_feed=on_time + late + late)
    report = collect_sorted_rows(
        learning.factor_model_refresh(spark, source, output, 2)
    )
    daily_counts = [((row[0] - date(2024, 12, 31)).days, row[1]) for row in report]
    assert daily_counts == [(day, 1), (day + 1, 2)]

    store = Output(spark, output)
    rerun_df = learning.factor_model_refresh(spark, source, output, 2)
    assert (
        collect_sorted_rows(rerun_df) == report
        and Output(spark, output).last_number == store.last_number
    )
    assert all("/report" in file for file in rerun_df.inputFiles())
    assert DailyFactors(store).load().users.where("user_id = 8").count() == 1


def test_daily_versions_track_feed_in_single_and_incremental_runs(spark, tmp_path):
    changes = [(2, 7, 0, 4.5), (2, 7, 2, 4.5), (2, 7, 1, 1.5), (2, 8, 1, 5.0)]
    changes += [(3, 7, 3, 1.5), (3, 8, 1, 0.0), (4, 7, 500, 5.0), (7, 7, 5, 1.5)]
    feed = [
        _make_feed_message(message_id, *change)
        for message_id, change in enumerate(changes)
    ]
    source = write_tables(
        tmp_path / "source", ratings=_make_two_cluster_ratings(), rating_feed=feed
    )
    single_run_path = str(tmp_path / "at_once")
    incremental_path = str(tmp_path / "in_steps")

    report = collect_sorted_rows(
        learning.factor_model_refresh(spark, source, single_run_path, 2)
    )
    counts = [(day.day, *metrics[:3]) for day, *metrics in report]
    assert counts == [(2, 4, 0, 2), (3, 1, 1, 2), (4, 1, 0, 1), (7, 1, 0, 1)]
    for *_, error, stale_error in (report[1], report[3]):
        assert error < 0.6 * stale_error

    learning.factor_model_refresh(
        spark, source, incremental_path, 2, before=date(2025, 1, 5)
    )
    resumed = collect_sorted_rows(
        learning.factor_model_refresh(spark, source, incremental_path, 2)
    )
    assert [row[1:] for row in resumed] == [
        pytest.approx(row[1:], abs=1e-3) for row in report
    ]

    daily_factors = DailyFactors(Output(spark, incremental_path))
    assert daily_factors.load(EPOCH_DATE).users.count() == 200
    assert (
        daily_factors.load(date(2025, 1, 2)).users.where("user_id = 8").first().offset
        > 0
    )
    assert collect_sorted_rows(daily_factors.load().users.where("user_id = 8")) == [
        (8, 0.0, [0.0, 0.0])
    ]
    assert daily_factors.load(date(2025, 1, 4)).movies.where("movie_id = 500").isEmpty()
    assert (
        not daily_factors.load(date(2025, 1, 5))
        .movies.where("movie_id = 500")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "data", ["awkward", pytest.param("small", marks=pytest.mark.exhaustive)]
)
def test_clusters_are_compact_and_report_centroid_distances(
    spark, request, output, data
):
    source = request.getfixturevalue(data)
    counts = run_sql(
        source,
        """SELECT user_id, genre, count(DISTINCT movie_id) AS movies FROM ratings
        JOIN (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
        USING (movie_id) WHERE rating BETWEEN 0.5 AND 5 AND genre <> '' GROUP BY ALL""",
    ).to_pandas()
    pivoted = counts.pivot(index="user_id", columns="genre", values="movies").fillna(0)
    profiles = pivoted.div(pivoted.sum(axis=1), axis=0).to_numpy()

    actual = (
        learning.user_taste_clusters(spark, source, output).sort("user_id").toPandas()
    )
    assert actual.user_id.tolist() == pivoted.index.tolist()
    centroids = np.array(
        [profiles[actual.cluster == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[actual.index, actual.cluster], atol=1e-9
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.95
    assert (actual.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    saved_centroids = (
        Output(spark, output).current("centres").sort("cluster", "genre").toPandas()
    )
    shares = saved_centroids.pivot(
        index="cluster", columns="genre", values="share"
    ).fillna(0)
    np.testing.assert_allclose(shares, centroids)
    assert (
        saved_centroids["size"] == np.bincount(actual.cluster)[saved_centroids.cluster]
    ).all()


def test_clustering_handles_high_cardinality_genres(spark, tmp_path):
    movies = [(movie, None, f"Camp {movie % 2}|Own {movie}") for movie in range(3000)]
    ratings = [(movie % 100, movie, 3.0, 0) for movie in range(3000)]
    source = write_tables(tmp_path, movies=movies, ratings=ratings)
    assignments = collect_sorted_rows(
        learning.user_taste_clusters(spark, source, num_clusters=2)
    )
    assert len({(user % 2, cluster) for user, cluster, _ in assignments}) == 2
    assert {cluster for _, cluster, _ in assignments} == {0, 1}


def test_saved_regression_recovers_synthetic_means_for_unrated_movies(
    spark, tmp_path, output
):
    feature_grid = product(
        ["Drama", "War|War|", None], [4.0, 8.0, None], ["(1980)", "(2020) ", None]
    )
    movies, means = [], []
    for movie, (genres, score, title) in enumerate(list(feature_grid) * 6):
        movies.append((movie, title, genres, None, score))
        means.append((score or 6) / 4 + (genres == "Drama") + 0.5 * (title == "(1980)"))
    ratings = [
        (user, movie, means[movie], 0) for movie in range(135) for user in range(10)
    ]
    source = write_tables(
        tmp_path, movies=movies, ratings=[*ratings, (1, 140, np.nan, 0)]
    )

    actual = (
        learning.new_movie_rating_model(spark, source, output)
        .sort("movie_id")
        .toPandas()
    )
    assert actual.split.tolist() == ["test", *["train"] * 4] * 27 + ["new"] * 27
    np.testing.assert_allclose(actual.predicted, means, atol=0.25)
    saved_model = PipelineModel.load(Output(spark, output).current_path("model"))
    predictions_df = predict_mean_ratings(
        saved_model, catalog_features(read_table(spark, source, "movies"))
    )
    assert collect_sorted_rows(predictions_df, "movie_id", "predicted") == list(
        enumerate(actual.predicted)
    )


@pytest.mark.exhaustive
def test_catalog_features_predict_mean_ratings_on_test_split(spark, medium):
    actual = learning.new_movie_rating_model(spark, medium).toPandas()
    assert len(actual) == run_sql(medium, "FROM movies").num_rows
    assert actual.predicted.between(0.5, 5).all()
    split_by_id = np.where(actual.movie_id % 5 == 0, "test", "train")
    assert (actual.split == np.where(actual.num_raters < 10, "new", split_by_id)).all()
    test_set = actual[actual.split == "test"]
    baseline = actual[actual.split == "train"].avg_rating.mean()
    assert _rmse(test_set.avg_rating - test_set.predicted) <= 0.85 * _rmse(
        test_set.avg_rating - baseline
    )
