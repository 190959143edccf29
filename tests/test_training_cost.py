"""Training iterations shuffle per-movie aggregates rather than individual ratings."""

import numpy as np
import pyarrow as pa
import pytest

from tastemesh.kernels import least_squares
from tastemesh.kernels.arrays import to_lists
from tastemesh.models.factors import FactorSettings
from tastemesh.models.training import Trainer
from tests.shuffles import shuffled_rows


@pytest.mark.parametrize("implicit", [False, True])
def test_users_are_shuffled_once_across_iterations(spark, implicit):
    ratings = spark.range(9000).selectExpr("id DIV 3", "id % 10", "1D + id % 4")
    settings = FactorSettings(2, iterations=3, implicit=implicit)
    trainer = Trainer(ratings.toDF("user_id", "movie_id", "rating"), settings)
    with shuffled_rows(spark) as shuffle_row_counts:
        model = trainer.train()
    assert model.users.count() == 3000
    assert 3000 <= sum(shuffle_row_counts) < 4000


@pytest.mark.parametrize("confidence", [None, 10.0])
def test_movie_sums_are_independent_of_chunk_size(monkeypatch, confidence):
    rng = np.random.default_rng(0)
    objective = least_squares.Objective(2, 3.0, 0.1, 4.0, confidence)
    rated_movies = [rng.permutation(9)[: 1 + user % 6] for user in range(50)]
    rating_columns = {
        "movies": rated_movies,
        "stars": [1.0 + movie_ids % 5 for movie_ids in rated_movies],
    }
    users = pa.table(
        {
            "user_id": range(50),
            "num_ratings": list(map(len, rated_movies)),
            **rating_columns,
        }
    )
    factors = to_lists(rng.random((9, 2)))
    movies = pa.table(
        {"movie_id": range(9), "offset": rng.random(9), "factors": factors}
    )

    def compute_movie_sums() -> np.ndarray:
        result = least_squares.movie_sums(users, movies, objective, np.eye(2))
        return np.frombuffer(b"".join(result["sums"].to_pylist()))

    expected = compute_movie_sums()
    monkeypatch.setattr(least_squares, "_PIECE_ROWS", 5)
    np.testing.assert_allclose(compute_movie_sums(), expected)
