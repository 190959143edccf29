"""Compare iterative jobs with direct computations on the dense rating matrix."""

from itertools import count, pairwise, product
from random import Random

import numpy as np
import pytest

from tastemesh.operators.groups import connected_components
from tastemesh.plans import learning
from tastemesh.sources.outputs import Output
from tests.support import load_rating_matrix, collect_sorted_rows, write_tables


@pytest.fixture(params=["awkward", pytest.param("small", marks=pytest.mark.exhaustive)])
def source(request):
    return request.getfixturevalue(request.param)


def _compute_reference_k_core(source: str, min_degree: int) -> list[tuple]:
    users, movies, matrix = load_rating_matrix(source)
    nodes = [
        *(("movie", movie) for movie in movies),
        *(("user", user) for user in users),
    ]
    adjacency = np.sign(matrix)
    removed_at = np.zeros(len(nodes), int)
    for step in count(1):
        active_movies, active_users = np.split(removed_at == 0, [len(movies)])
        degrees = np.append(active_users @ adjacency, adjacency @ active_movies) * (
            removed_at == 0
        )
        to_remove = (removed_at == 0) & (degrees < min_degree)
        if not to_remove.any():
            return [
                (*node, removal_step or None, degree)
                for node, removal_step, degree in zip(nodes, removed_at, degrees)
            ]
        removed_at[to_remove] = step


def test_biases_match_ridge_solution(spark, source):
    _, _, matrix = load_rating_matrix(source)
    rated_mask = np.sign(matrix)
    mean = matrix.sum() / np.count_nonzero(matrix)
    counts = np.append(rated_mask.sum(axis=0), rated_mask.sum(axis=1))
    normal_matrix = np.diag(counts + 5)
    normal_matrix[-len(rated_mask) :, : rated_mask.shape[1]] = rated_mask
    normal_matrix[: rated_mask.shape[1], -len(rated_mask) :] = rated_mask.T
    rhs = np.append(matrix.sum(axis=0), matrix.sum(axis=1)) - mean * counts
    expected = mean + np.linalg.solve(normal_matrix, rhs)

    actual = (
        learning.rating_biases(spark, source).sort("entity", "entity_id").toPandas()
    )
    np.testing.assert_allclose(actual.adjusted_mean, expected, atol=4e-4)
    assert (actual.num_ratings == counts).all()


def test_components_match_dense_svd(spark, source):
    _, _, matrix = load_rating_matrix(source)
    expected = np.linalg.svd(matrix, compute_uv=False)[:10]
    actual = (
        learning.rating_matrix_components(spark, source).sort("component").toPandas()
    )
    np.testing.assert_allclose(actual.singular_value, expected, rtol=0.01)
    np.testing.assert_allclose(
        actual.energy_share, expected**2 / (matrix**2).sum(), rtol=0.01
    )


def test_coordinates_reconstruct_low_rank_matrix(spark, tmp_path, output):
    pairs = product(range(9), range(50))
    ratings = [(user, movie, 1.0 + user % 2 * (movie % 3), 0) for user, movie in pairs]
    source = write_tables(tmp_path, ratings=[*ratings, (99, 99, 0.5, 0)])
    assert learning.rating_matrix_components(spark, source, output).count() == 3
    user_coords, movie_coords = (
        np.array(
            [
                row[1]
                for row in collect_sorted_rows(
                    Output(spark, output).current(f"{entity}_coordinates")
                )
            ]
        )
        for entity in ("user", "movie")
    )
    np.testing.assert_allclose(
        user_coords @ movie_coords.T, load_rating_matrix(source)[2], atol=1e-3
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = Random(3).sample(range(100, 160), 60)
    edges = [*pairwise(chain), *((9, leaf) for leaf in range(2, 9))]
    expected = {1: 1, **dict.fromkeys(range(2, 10), 2), **dict.fromkeys(chain, 100)}
    components_df = connected_components(
        spark.createDataFrame([(movie,) for movie in expected], "movie_id long"),
        spark.createDataFrame(edges, "movie_id long, other_id long"),
    )
    assert collect_sorted_rows(components_df) == sorted(expected.items())
