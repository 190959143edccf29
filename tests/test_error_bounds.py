"""Check that approximate and ML jobs meet their error bounds on a sample dataset.

TEST_SCALE selects the dataset and defaults to sf0.01.
"""

import os

import numpy as np
import pandas as pd
import pytest

from tastemesh.cli import discover_jobs
from tastemesh.plans import reports_sql
from tastemesh.plans.inputs_sql import CELLS, MOVIE_GENRES
from tastemesh.sources.outputs import Output
from tests.support import run_sql

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / os.environ.get("TEST_SCALE", "sf0.01"))


@pytest.fixture(scope="module")
def cells(source):
    cells = run_sql(source, f"WITH {CELLS} FROM cells ORDER BY movie_id").to_pandas()
    return cells.assign(
        user=pd.factorize(cells.user_id, sort=True)[0],
        movie=pd.factorize(cells.movie_id)[0],
    )


@pytest.fixture
def run(spark, source):
    return (
        lambda name, *output: discover_jobs()[name](spark, source, *output)
        .toArrow()
        .to_pandas()
    )


def test_approx_genre_audience_is_within_tolerance(run, source):
    exact = run_sql(source, reports_sql.EXACT_GENRE_AUDIENCE).to_pandas()
    joined = exact.merge(
        run("approx_genre_audience"), on=["genre", "period", "num_ratings"]
    )
    assert len(joined) == len(exact)
    assert joined.num_users_y.tolist() == pytest.approx(
        joined.num_users_x.tolist(), rel=0.05, abs=2
    )


def test_biases_match_iterative_reference(run, cells):
    residuals = cells.rating - cells.rating.mean()
    movie_biases = np.zeros(cells.movie.nunique())
    for _ in range(300):
        user_biases = np.bincount(cells.user, residuals - movie_biases[cells.movie])
        user_biases /= np.bincount(cells.user) + 5
        movie_biases = np.bincount(cells.movie, residuals - user_biases[cells.user])
        movie_biases /= np.bincount(cells.movie) + 5
    actual = run("rating_biases").sort_values(["entity", "entity_id"])
    expected = cells.rating.mean() + np.append(movie_biases, user_biases)
    np.testing.assert_allclose(actual.adjusted_mean, expected, rtol=1e-3)


def test_components_match_lanczos_reference(run, cells):
    basis, gram_products = [], []
    vector = np.random.default_rng(0).normal(size=cells.movie.nunique())
    for _ in range(120):
        for basis_vector in basis * 2:
            vector = vector - basis_vector * (basis_vector @ vector)
        basis.append(vector / np.linalg.norm(vector))
        user_projection = np.bincount(cells.user, basis[-1][cells.movie] * cells.rating)
        vector = np.bincount(cells.movie, user_projection[cells.user] * cells.rating)
        gram_products.append(vector)
    eigenvalues = np.linalg.eigvalsh(np.array(basis) @ np.array(gram_products).T)[
        :-11:-1
    ]
    actual = run("rating_matrix_components").sort_values("component")
    np.testing.assert_allclose(
        actual.energy_share, eigenvalues / (cells.rating**2).sum(), rtol=0.01
    )


def test_candidate_models_beat_baseline_rmse(run):
    metrics = run("factor_model_selection")
    print(
        f"rmse {metrics.rmse.round(3).tolist()} against {metrics.baseline_rmse[0]:.3f}"
    )
    assert (metrics.rmse < 0.9 * metrics.baseline_rmse).all()


@pytest.mark.parametrize("name", ["factor_recommendations", "factor_visitor_fold_in"])
def test_factor_recommendations_are_personalised_and_highly_rated(
    run, source, cells, name
):
    stats = cells.groupby("movie_id").rating.agg(["size", "mean"])
    in_catalog = stats.index.isin(
        run_sql(source, "FROM movies")["movie_id"].to_pylist()
    )
    recs = run(name)
    first, second = (
        recs[recs["rank"] == rank].set_index("user_id").movie_id for rank in (1, 2)
    )
    assert (
        stats["mean"][first].mean()
        > stats["mean"][in_catalog & (stats["size"] >= 50)].mean()
    )
    sample = recs[recs.user_id.isin(second.index[:500])]
    pairs = sample.merge(sample, on="user_id").query("rank_x < rank_y")
    ranked_pairs = set(zip(pairs.movie_id_x, pairs.movie_id_y))
    assert any((lower, higher) in ranked_pairs for higher, lower in ranked_pairs)


def test_implicit_hit_rate_is_comparable_to_popularity_baseline(spark, run, tmp_path):
    run("implicit_recommendations", str(tmp_path))
    rates = Output(spark, str(tmp_path)).current("hit_rates").first()
    print(
        f"hit rate {rates.model_hit_rate:.3f} against {rates.most_rated_hit_rate:.3f}"
    )
    assert rates.model_hit_rate >= 0.7 * rates.most_rated_hit_rate


def test_taste_clusters_converge_and_reduce_variance(run, source):
    query = (
        f"WITH {CELLS}, {MOVIE_GENRES} FROM cells JOIN movie_genres USING (movie_id)"
    )
    counts = run_sql(source, query).to_pandas().groupby(["user_id", "genre"]).size()
    counts = counts.unstack(fill_value=0).to_numpy()
    profiles = counts / counts.sum(axis=1, keepdims=True)
    actual = run("user_taste_clusters").sort_values("user_id")
    centroids = np.array(
        [profiles[actual.cluster == cluster].mean(axis=0) for cluster in range(8)]
    )
    is_nearest = (
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
        == actual.cluster
    )
    unexplained_variance = (actual.distance**2).sum() / (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    print(f"nearest {is_nearest.mean():.3f}, variance left {unexplained_variance:.3f}")
    assert is_nearest.mean() >= 0.95 and unexplained_variance <= 0.8


def test_new_movie_model_beats_baseline_rmse(spark, run, tmp_path):
    run("new_movie_rating_model", str(tmp_path))
    errors = Output(spark, str(tmp_path)).current("errors").first()
    print(
        f"rmse {errors.rmse:.3f} against {errors.baseline_rmse:.3f} on {errors.num_test}"
    )
    assert errors.num_test < 100 or errors.rmse <= 0.85 * errors.baseline_rmse
