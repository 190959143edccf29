"""Compare the pruned nearest-neighbour search with brute-force scoring of dense vectors."""

from hashlib import md5
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.kernels import neighbours as kernel
from tastemesh.operators import neighbours
from tastemesh.plans import recommendations, requests
from tastemesh.sources.outputs import Output
from tests.support import load_rating_matrix, collect_sorted_rows, run_sql, write_tables

REQUESTS = [
    [(None, 1, 1), (4, 3, 2), (4, 3, 5), (4, 5, 0)],
    [(4, 6, 5)],
    [(4, None, 3), (4, 1, 9), (4, 1, None)],
    None,
    [],
]


def _dense_similarity(target: np.ndarray, user: np.ndarray, centred: bool) -> float:
    if centred and (np.ptp(target) == 0 or np.ptp(user) == 0):
        return 0.0
    if centred:
        return np.corrcoef(target, user)[0, 1]
    return target @ user / np.linalg.norm(target) / np.linalg.norm(user)


def _to_long_format(
    matrix: np.ndarray, id_col: str, centred: bool, **row_stats: np.ndarray
) -> pa.Table:
    row_ids, movie_ids = np.nonzero(matrix)
    row_stats |= {
        "total": matrix.sum(axis=1) * centred,
        "squares": (matrix**2).sum(axis=1),
    }
    columns = {name: values[row_ids] for name, values in row_stats.items()}
    return pa.table(
        {
            id_col: row_ids,
            "movie_id": movie_ids,
            "rating": matrix[row_ids, movie_ids],
            **columns,
        }
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10_000),
    movies=st.integers(1, 60),
    stars=st.sampled_from([(5.0,), (1.0, 4.0), (0.5, 2.0, 3.5, 5.0), (0.7, 3.3)]),
    k=st.integers(1, 8),
    centred=st.booleans(),
)
def test_nearest_in_tile_matches_brute_force(seed, movies, stars, k, centred):
    rng = np.random.default_rng(seed)
    rated_mask = rng.random((130, movies)) < 0.8 / np.arange(1, movies + 1)
    rated_mask[np.arange(130), rng.integers(0, movies, 130)] = True
    targets, users = np.split(rated_mask * rng.choice(stars, rated_mask.shape), [10])
    active_columns = users.any(axis=0) | (targets > 0)
    sizes = active_columns.sum(axis=1).astype(float) if centred else np.ones(10)

    with patch.multiple(kernel, _FIRST_SLICE=8, _WIDEST_SLICE=64, _CELLS=256):
        actual = kernel.nearest_in_tile(
            _to_long_format(
                targets, "target_id", centred, size=sizes, floor=np.zeros(10)
            ),
            _to_long_format(users, "user_id", centred),
            k,
            others_only=True,
        )

    expected = {}
    for target, (vector, columns) in enumerate(zip(targets, active_columns)):
        scores = [
            _dense_similarity(vector[columns], user[columns], centred) for user in users
        ]
        candidates = [
            user for user in range(120) if user != target and round(scores[user], 9) > 0
        ]
        for user in sorted(candidates, key=lambda user: -round(scores[user], 9))[:k]:
            expected[target, user] = scores[user]
    pairs = {
        (row["target_id"], row["other_id"]): row["similarity"]
        for row in actual.to_pylist()
    }
    assert pairs == pytest.approx(expected)


def test_small_search_reads_only_matching_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 100)
    ratings_df = spark.range(1000).selectExpr("id DIV 2", "id % 500", "3D")
    index = neighbours.ServingIndex(ratings_df.toDF("user_id", "movie_id", "rating"))
    lookups = {"movie_id = 7": index._by_movie, "other_id % 250 = 3": index._by_user}
    for predicate, index_df in lookups.items():
        matching_files = {
            file
            for (file,) in index_df.where(predicate)
            .select("_metadata.file_path")
            .collect()
        }
        other_paths = {urlparse(f).path for f in index_df.inputFiles()} - {
            urlparse(f).path for f in matching_files
        }
        assert len(other_paths) > 12
        for path in other_paths:
            Path(path).write_text("made unreadable for the test")
    nearest_df = index.nearest(
        spark.sql("SELECT -1L AS target_id, 7L AS movie_id, 5D AS rating")
    )
    assert collect_sorted_rows(
        index.ratings_of(nearest_df), "other_id", "movie_id"
    ) == [(user, movie) for user in (3, 253) for movie in (6, 7)]


@pytest.fixture
def hand_sized(tmp_path):
    """Write a small dataset with a visitor and a session that have identical ratings.

    Their two nearest neighbours are users 4 and 3.
    """
    ratings_by_user = {
        1: {1: 5, 2: 4, 3: 1},
        2: {1: 4, 2: 5, 4: 3.5},
        3: {1: 1, 3: 5, 5: 4.5},
        4: {3: 4, 4: 0.5},
    }
    answers = [(2, "Good"), (3, "Masterpiece"), (1, "Bad"), (2, "Never Saw It")]
    return write_tables(
        tmp_path,
        ratings=[
            (user, *rating, 0)
            for user, ratings in ratings_by_user.items()
            for rating in ratings.items()
        ],
        movies=[(movie,) for movie in range(1, 7)],
        answers=[(4, seq, 0, *answer) for seq, answer in enumerate(answers)],
        page_actions=[(4, 9, 0, "submit")],
        submissions=[
            (request_id, 0, records) for request_id, records in enumerate(REQUESTS)
        ]
        * 2,
        visitors=[(5, 1, 1.0), (5, 3, 5.0)],
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [({"only_unseen": True}, [(1, 5), (2, 4)]), ({"min_support": 2}, [(1, 3)])],
)
@pytest.mark.parametrize("name", ["cosine", "sessions", "each_submit"])
def test_recommendations_respect_filters(spark, hand_sized, name, settings, expected):
    job = getattr(recommendations, f"recommend_{name}")
    recs_df = job(spark, hand_sized, pool_share=1, neighbours=2, **settings)
    assert collect_sorted_rows(recs_df, "rank", "movie_id") == expected


@pytest.mark.parametrize("name", ["recommend_sessions", "recommend_each_submit"])
def test_submitted_ratings_are_matched_within_sampled_pool(spark, hand_sized, name):
    sampled_user = min(range(1, 5), key=lambda user: md5(b"42:%d" % user).hexdigest())
    recs_df = getattr(recommendations, name)(spark, hand_sized, pool_share=0.25)
    ratings = run_sql(
        hand_sized, f"FROM ratings WHERE user_id = {sampled_user} ORDER BY movie_id"
    )
    assert collect_sorted_rows(recs_df, "movie_id") == [
        (movie,) for movie in ratings["movie_id"].to_pylist()
    ]


def test_single_request_reply_matches_batch_reply(spark, hand_sized):
    empty_reply = ("nothing_rated", [], [], [])
    expected = [
        ("ok", [5, 4], [4.5, 0.5], [None, None]),
        ("no_match", [], [], []),
        *[empty_reply] * 3,
    ]
    batch_df = requests.request_replies(spark, hand_sized, pool_share=1, neighbours=2)
    assert collect_sorted_rows(batch_df) == [
        (request_id, *reply) for request_id, reply in enumerate(expected)
    ]

    handler = requests.RequestHandler(spark, hand_sized, pool_share=1)
    for payload, reply in zip(REQUESTS[:4], expected):
        records = payload and [
            dict(zip(("userId", "movieId", "rating"), row)) for row in payload
        ]
        assert tuple(handler.reply(records, neighbours=2)) == reply


def test_explicit_csv_paths_override_source_tables(spark, hand_sized, tmp_path):
    ratings_path = tmp_path / "ratings.csv"
    movies_path = tmp_path / "movies.csv"
    ratings_path.write_text("userId,movieId,rating,timestamp\n9,3,2.0,0\n9,8,4.5,0\n")
    movies_path.write_text('movieId,title,genres\n8,"Eighth, The",War\n')
    recs_df = recommendations.recommend_csv_to_csv(
        spark, hand_sized, None, str(ratings_path), str(movies_path)
    )
    assert collect_sorted_rows(recs_df) == [(5, 1, "Eighth, The", "War", None, None)]


def test_all_user_recommendations_derive_from_published_neighbours(
    spark, awkward, output
):
    recs_df = recommendations.approx_recommend_all_users(spark, awkward, output)
    nearest = Output(spark, output).current("neighbours").toPandas()
    users, movies, matrix = load_rating_matrix(awkward)
    in_catalog = np.isin(movies, run_sql(awkward, "FROM movies")["movie_id"])
    num_raters = np.count_nonzero(matrix, axis=0)

    expected = []
    for user, user_ratings in zip(users, matrix):
        neighbour_ratings = matrix[
            users.searchsorted(nearest.neighbour_id[nearest.user_id == user])
        ]
        support = np.count_nonzero(neighbour_ratings, axis=0)
        scores = np.where(
            support > 0,
            neighbour_ratings.sum(axis=0) / np.maximum(support, 1),
            num_raters,
        )
        order = np.lexsort((-scores, -np.minimum(support, 2)))
        for rank, column in enumerate(
            order[(in_catalog & (user_ratings == 0))[order]][:20], 1
        ):
            origin = "neighbours" if support[column] else "popular"
            expected.append((user, rank, movies[column], origin))
    assert (
        collect_sorted_rows(recs_df, "user_id", "rank", "movie_id", "origin")
        == expected
    )
    assert {origin for *_, origin in expected} == {"neighbours", "popular"}
