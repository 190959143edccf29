"""Test that anchor search (by rarest shared movie) is exact for targets with similarity thresholds."""

import numpy as np
import pyarrow as pa
import pytest

from tastemesh.kernels import neighbours as kernel
from tastemesh.operators import neighbours
from tastemesh.plans import recommendations, recommendations_sql
from tests.support import assert_same_table, run_sql, write_tables

HALF_STAR_RATINGS = (0.5, 2.0, 3.5, 5.0)


def _make_rating_matrix(
    rng, num_rows: int, max_movies: int, stars: tuple[float, ...]
) -> np.ndarray:
    matrix = np.zeros((num_rows, 200))
    movie_ids = (200 * rng.random((num_rows, max_movies)) ** 2).astype(int)
    movie_ids = np.where(rng.random(movie_ids.shape) < 0.7, movie_ids, movie_ids[:, :1])
    np.put_along_axis(matrix, movie_ids, rng.choice(stars, movie_ids.shape), axis=1)
    return matrix


def _table(
    matrix: np.ndarray, id_column: str, centred: bool, thresholds=0.0
) -> pa.Table:
    return pa.table(
        {
            id_column: np.arange(len(matrix)),
            "movies": [np.flatnonzero(row) for row in matrix],
            "stars": [row[row > 0] for row in matrix],
            "total": matrix.sum(axis=1) * centred,
            "squares": (matrix**2).sum(axis=1),
            "size": np.full(len(matrix), matrix.shape[1] if centred else 1, float),
            "floor": np.full(len(matrix), thresholds),
        }
    )


def _assert_exact_without_slices(
    monkeypatch, stars: tuple[float, ...], centred: bool
) -> None:
    rng = np.random.default_rng(0)
    heavy_user = _make_rating_matrix(rng, 1, 900, stars)
    targets = np.vstack([_make_rating_matrix(rng, 2100, 6, stars), heavy_user])
    users = np.vstack([_make_rating_matrix(rng, 3000, 10, stars), heavy_user])
    thresholds = rng.choice([0.0, 0.213, 0.413, 0.713], len(targets))
    monkeypatch.setattr(kernel, "_Slice", None)
    batch = _table(targets, "target_id", centred, thresholds)
    shard = _table(users, "user_id", centred)
    rows = kernel.nearest_in_tile(batch, shard, 5, others_only=True).to_pylist()

    left, right = (
        matrix - centred * matrix.mean(axis=1, keepdims=True)
        for matrix in (targets, users)
    )
    scores = (
        left
        @ right.T
        / np.outer(*(np.linalg.norm(matrix, axis=1) for matrix in (left, right)))
    )
    np.fill_diagonal(scores, 0)
    top_k = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :5]
    nearest = {
        (target, user): scores[target, user]
        for (target, _), user in np.ndenumerate(top_k)
    }
    expected = {
        pair: score
        for pair, score in nearest.items()
        if round(score, 9) > thresholds[pair[0]]
    }
    actual = {(row["target_id"], row["other_id"]): row["similarity"] for row in rows}
    assert len(rows) == len(actual) and actual == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("stars", [(5.0,), HALF_STAR_RATINGS, (0.7, 3.3, 4.9)])
@pytest.mark.parametrize("centred", [False, True])
def test_returns_exact_neighbours_for_targets_with_thresholds(
    monkeypatch, stars, centred
):
    _assert_exact_without_slices(monkeypatch, stars, centred)


@pytest.mark.parametrize(
    ("setting", "value"), [("_SLOTS", 16), ("_BLOCK", 37), ("_RATINGS", 500)]
)
def test_slot_collisions_and_small_chunks_do_not_change_results(
    monkeypatch, setting, value
):
    monkeypatch.setattr(f"tastemesh.kernels.anchors.{setting}", value)
    _assert_exact_without_slices(monkeypatch, HALF_STAR_RATINGS, False)


@pytest.mark.parametrize(
    ("target", "floor", "expected"),
    [([2, 0, 0], 0.6, [0, 1]), ([2, 0, 0], 0.61, []), ([0, 0, 2], 0.1, [])],
)
def test_similarity_threshold_is_inclusive_lower_bound(
    monkeypatch, target, floor, expected
):
    monkeypatch.setattr(kernel, "_Slice", None)
    monkeypatch.setattr(kernel, "_MANY_TARGETS", 1)
    batch = _table(np.array([target], float), "target_id", False, floor)
    shard = _table(
        np.array([[3, 4, 0], [1.5, 2, 0], [3, 4, 0], [1, 5, 0]]), "user_id", False
    )
    result = kernel.nearest_in_tile(batch, shard, 2, others_only=False)
    assert sorted(result["other_id"].to_pylist()) == expected


def test_second_wave_does_not_replicate_users_for_visitors_with_few_ratings(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)

    def generate_ratings(num_users: int, ratings_per_user: int) -> list[tuple]:
        return [
            (user_id, int(movie_id), float(rng.integers(1, 6)))
            for user_id in range(num_users)
            for movie_id in rng.permutation(200)[:ratings_per_user]
        ]

    history = [(*rating, 0) for rating in generate_ratings(3000, 5)]
    movies = [(movie_id,) for movie_id in range(200)]
    source = write_tables(
        tmp_path, ratings=history, visitors=generate_ratings(2500, 3), movies=movies
    )
    wave_row_counts = []
    original_search_tiles = neighbours.search_tiles

    def spy_search_tiles(targets_df, users_df, *args):
        wave_row_counts.append((targets_df.count(), users_df.count()))
        return original_search_tiles(targets_df, users_df, *args)

    monkeypatch.setattr(neighbours, "SHARD_ROWS", 5000)
    monkeypatch.setattr(neighbours, "BATCH_ROWS", 30_000)
    monkeypatch.setattr(neighbours, "search_tiles", spy_search_tiles)
    expected = run_sql(source, recommendations_sql.RECOMMEND_WITH_FALLBACK)
    assert_same_table(recommendations.recommend_with_fallback(spark, source), expected)
    ((target_count, user_count),) = wave_row_counts[1:]
    assert target_count == 2 * 2500 and user_count < 3000
