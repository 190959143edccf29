"""Large batches of short targets find neighbours via the subset index, without scanning all users."""

import numpy as np
import pyarrow as pa
import pytest

from tastemesh.kernels import neighbours as kernel
from tastemesh.kernels.subsets import SubsetIndex


def _make_rating_matrix(
    rng, num_rows: int, max_movies: int, stars: tuple[float, ...]
) -> np.ndarray:
    matrix = np.zeros((num_rows, 150))
    movie_ids = (150 * rng.random((num_rows, max_movies)) ** 2).astype(int)
    movie_ids = np.where(rng.random(movie_ids.shape) < 0.7, movie_ids, movie_ids[:, :1])
    np.put_along_axis(matrix, movie_ids, rng.choice(stars, movie_ids.shape), axis=1)
    return matrix


def _table(
    matrix: np.ndarray, id_column: str, centred: bool, floor: float = 0.0
) -> pa.Table:
    return pa.table(
        {
            id_column: np.arange(len(matrix)),
            "movies": [np.flatnonzero(row) for row in matrix],
            "stars": [row[row > 0] for row in matrix],
            "total": matrix.sum(axis=1) * centred,
            "squares": (matrix**2).sum(axis=1),
            "size": np.full(len(matrix), matrix.shape[1] if centred else 1, float),
            "floor": np.full(len(matrix), floor),
        }
    )


@pytest.mark.parametrize("stars", [(5.0,), (0.5, 2.0, 3.5, 5.0), (0.7, 3.3, 4.9)])
@pytest.mark.parametrize(
    ("centred", "floor"), [(False, 0.0), (True, 0.0), (False, 0.61)]
)
def test_short_targets_get_exact_neighbours_without_bit_sets(
    monkeypatch, stars, centred, floor
):
    rng = np.random.default_rng(0)
    targets = np.vstack(
        [
            _make_rating_matrix(rng, 1000, 4, stars),
            _make_rating_matrix(rng, 20, 30, stars),
        ]
    )
    users = _make_rating_matrix(rng, 6000, 6, stars)
    bit_set_targets = set()
    original_sharing = kernel._Slice._sharing

    def sharing_spy(users, targets, chunk, *bounds):
        bit_set_targets.update(chunk)
        return original_sharing(users, targets, chunk, *bounds)

    monkeypatch.setattr(kernel._Slice, "_sharing", sharing_spy)
    monkeypatch.setattr(kernel, "_SUBSET_COST", 0.001)
    batch = _table(targets, "target_id", centred, floor)
    shard = _table(users, "user_id", centred)
    result = kernel.nearest_in_tile(batch, shard, 5, others_only=True).to_pylist()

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
    expected = {
        (target, user): scores[target, user]
        for (target, _), user in np.ndenumerate(top_k)
    }
    expected = {
        pair: score for pair, score in expected.items() if round(score, 9) > floor
    }
    actual = {(row["target_id"], row["other_id"]): row["similarity"] for row in result}
    assert actual == pytest.approx(expected, rel=1e-12)
    assert not bit_set_targets & set(range(1000))


def test_subset_lookup_returns_none_when_subset_count_exceeds_budget():
    ratings = np.zeros(8, int), np.arange(8), np.ones(8)
    index = SubsetIndex(*ratings, 8)
    norm = np.sqrt([8.0])
    assert index.match(ratings, norm, 0.99 * norm, budget=100) is None
    assert index.match(ratings, norm, 0.99 * norm, budget=255).count.tolist() == [1]
