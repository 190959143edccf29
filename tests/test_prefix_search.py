"""Prefix filtering on the rarest shared movies returns exact neighbours for large batches."""

import numpy as np
import pyarrow as pa
import pytest

from tastemesh.kernels import neighbours as kernel
from tastemesh.kernels import prefixes

RATING_SCALES = [(5.0,), (0.5, 2.0, 3.5, 5.0), (0.7, 3.3, 4.9)]


def _make_rating_matrix(
    rng, num_rows: int, max_movies: int, stars: tuple[float, ...]
) -> np.ndarray:
    matrix = np.zeros((num_rows, 300))
    movie_ids = (300 * rng.random((num_rows, max_movies)) ** 2).astype(int)
    movie_ids = np.where(
        rng.random(movie_ids.shape) < rng.random((num_rows, 1)),
        movie_ids,
        movie_ids[:, :1],
    )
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


def _assert_exact_without_bit_sets(
    monkeypatch, stars, centred: bool, floor: float
) -> None:
    rng = np.random.default_rng(0)
    targets = np.vstack(
        [
            _make_rating_matrix(rng, 500, 5, stars),
            _make_rating_matrix(rng, 300, 90, stars),
        ]
    )
    users = np.vstack(
        [
            _make_rating_matrix(rng, 5000, 12, stars),
            _make_rating_matrix(rng, 300, 120, stars),
        ]
    )
    monkeypatch.setattr(kernel._Slice, "_sharing", None)
    monkeypatch.setattr(kernel, "_SUBSET_COST", 0.001)
    monkeypatch.setattr(kernel, "_MANY_TARGETS", 1)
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
    assert len(result) == len(actual) and actual == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("stars", RATING_SCALES)
@pytest.mark.parametrize("floor", [0.0, 0.413])
def test_cosine_similarity_is_exact_for_any_target_length(monkeypatch, stars, floor):
    _assert_exact_without_bit_sets(monkeypatch, stars, False, floor)


@pytest.mark.parametrize("stars", RATING_SCALES)
@pytest.mark.parametrize("floor", [0.0, 0.413])
def test_pearson_correlation_is_exact_for_any_target_length(monkeypatch, stars, floor):
    _assert_exact_without_bit_sets(monkeypatch, stars, True, floor)


def test_correlation_excludes_constant_vectors(monkeypatch):
    monkeypatch.setattr(kernel, "_SUBSET_COST", 0.001)
    monkeypatch.setattr(kernel, "_MANY_TARGETS", 1)
    monkeypatch.setattr(kernel, "_LOOKUP_COST", 0)
    matrix = np.array([[5, 1, 0], [4, 2, 0], [0, 0, 3], [3, 3, 3]], float)
    batch = _table(matrix, "target_id", True)
    shard = _table(matrix, "user_id", True)
    result = kernel.nearest_in_tile(batch, shard, 3, others_only=True).to_pydict()
    assert (result["target_id"], result["other_id"]) == ([0, 1], [1, 0])
    assert result["similarity"] == pytest.approx([np.corrcoef(matrix[:2])[0, 1]] * 2)


def test_pair_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(prefixes, "_HASHES", (64, 1))
    _assert_exact_without_bit_sets(monkeypatch, RATING_SCALES[1], False, 0.413)


def test_prefix_lookup_returns_none_when_pair_count_exceeds_budget():
    ratings = np.zeros(8, int), np.arange(8), np.ones(8)
    index = prefixes.PrefixIndex(ratings, np.ones(8))
    norm = np.sqrt([8.0])
    assert index.meet(ratings, norm, 0.99 * norm, budget=10) is None
    assert index.meet(ratings, norm, 0.99 * norm, budget=32).by_pair.tolist() == [1]
