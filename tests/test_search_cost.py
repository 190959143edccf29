"""The exact search prunes candidate users without missing any nearest neighbours."""

import numpy as np
import pyarrow as pa
import pytest

from tastemesh.kernels import neighbours as kernel


def _ratings(matrix: np.ndarray, id_column: str, centred: bool) -> pa.Table:
    row_ids, movie_ids = np.nonzero(matrix)
    return pa.table(
        {
            id_column: row_ids,
            "movie_id": movie_ids,
            "rating": matrix[row_ids, movie_ids],
            "total": matrix.sum(axis=1)[row_ids] * centred,
            "squares": (matrix**2).sum(axis=1)[row_ids],
            "size": np.full(len(row_ids), matrix.shape[1] if centred else 1, float),
            "floor": np.zeros(len(row_ids)),
        }
    )


@pytest.mark.parametrize("stars", [(5.0,), (0.5, 2.0, 3.5, 5.0), (0.7, 3.3, 4.9)])
@pytest.mark.parametrize("centred", [False, True])
def test_prunes_users_with_too_few_shared_movies(monkeypatch, stars, centred):
    rng = np.random.default_rng(1)
    matrix = np.zeros((40_100, 120))
    matrix[rng.random(len(matrix)) < 0.5, 0] = stars[0]
    movie_ids = rng.integers(0, 120, (len(matrix), 6))
    np.put_along_axis(matrix, movie_ids, rng.choice(stars, movie_ids.shape), axis=1)
    output_sizes, original_matmul = [], np.matmul

    def matmul_spy(left, right, out):
        output_sizes.append(out.size)
        return original_matmul(left, right, out=out)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    targets, users = np.split(matrix, [100])
    batch = _ratings(targets, "target_id", centred)
    shard = _ratings(users, "user_id", centred)
    result = kernel.nearest_in_tile(batch, shard, 5, others_only=False).to_pylist()

    vectors = matrix - centred * matrix.mean(axis=1, keepdims=True)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit_vectors[:100] @ unit_vectors[100:].T
    top_k = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :5]
    expected = {
        (target, user): scores[target, user]
        for (target, _), user in np.ndenumerate(top_k)
    }
    actual = {(row["target_id"], row["other_id"]): row["similarity"] for row in result}
    assert actual == pytest.approx(expected, rel=1e-12)
    assert sum(output_sizes) < scores.size / 2
