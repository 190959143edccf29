"""Truncated singular value decomposition (SVD) of the zero-filled rating matrix.

Subspace iteration (Halko, Martinsson and Tropp, 2011) multiplies the matrix by a whole block of
vectors at once, so it needs far fewer passes than a single-vector method. The vectors stay
distributed; only small square matrices, sized by the block width, are collected to the driver.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh import defaults
from tastemesh.functions.arrays import array_of
from tastemesh.models.algebra import gram_matrix, times_matrix
from tastemesh.operators.graph import MAX_ITERATIONS, RatingGraph, rating_graph
from tastemesh.operators.movie_pairs import movie_moments
from tastemesh.sources.schemas import create_small_df
from tastemesh.sources.scratch import (
    IterationScratch,
    materialize,
    materialize_and_measure,
)

# Block vectors per requested component. Oversampling speeds up convergence.
_OVERSAMPLING = 3

# Eigenvalues below this fraction of the largest are treated as numerical noise.
_EPSILON = 1e-10


class SvdComponents(NamedTuple):
    """Singular values, and coordinates whose dot products approximate the matrix."""

    values: DataFrame
    users: DataFrame
    movies: DataFrame


class _RitzStep(NamedTuple):
    """Ritz approximations within the span of a block, in descending eigenvalue order."""

    # Estimated squared singular values (0 for numerical noise) and their error bounds.
    energies: np.ndarray
    errors: np.ndarray
    # Coefficients that combine the block's vectors into each Ritz vector.
    directions: np.ndarray
    # Coefficients that combine the vectors and their images under A^T A into the next block.
    successors: np.ndarray


def compute_truncated_svd(
    ratings: DataFrame, num_components: int, tolerance: float, seed: int = defaults.SEED
) -> SvdComponents:
    """Compute the largest positive singular values and components to a relative ``tolerance``."""
    with rating_graph(ratings) as graph:
        moments = movie_moments(graph.edges)
        moments, metrics = materialize_and_measure(moments, energy=F.sum("squares"))
        # Popular movies dominate the leading components, so they get larger random initial values.
        initial_vector = F.transform(
            F.sequence(F.lit(1), F.lit(num_components * _OVERSAMPLING)),
            lambda index: F.xxhash64(F.lit(seed), "movie_id", index)
            / 2.0**63
            * F.col("squares"),
        )
        block = moments.select("movie_id", initial_vector.alias("vector"))
        eigenvalues, movies = _run_subspace_iteration(
            graph, block, num_components, tolerance
        )
        users = graph.to_users(
            movies, _weighted_sum(len(eigenvalues)).alias("coordinates")
        )
        users = materialize(users)
    singular_values = create_small_df(
        ratings.sparkSession,
        [
            (component, math.sqrt(eigenvalue), eigenvalue / metrics["energy"])
            for component, eigenvalue in enumerate(eigenvalues, 1)
        ],
        "component int, singular_value double, energy_share double",
    )
    return SvdComponents(
        singular_values, users, movies.withColumnRenamed("vector", "coordinates")
    )


def _run_subspace_iteration(
    graph: RatingGraph, block: DataFrame, num_components: int, tolerance: float
) -> tuple[list[float], DataFrame]:
    """Iterate a block of movie vectors to convergence and return the top eigenpairs of A^T A."""
    width = num_components * _OVERSAMPLING
    vector_and_image = F.concat("vector", "image")
    scratch = IterationScratch(block.sparkSession)
    for _ in range(MAX_ITERATIONS):
        users = graph.to_users(block, _weighted_sum(width).alias("vector"))
        images = graph.to_movies(users, _weighted_sum(width).alias("image"))
        with scratch.next():
            state = materialize(images.join(block, "movie_id"))
        step = _ritz_step(gram_matrix(state, vector_and_image, 2 * width))
        rank = min(num_components, int(np.count_nonzero(step.energies)))
        if np.all(step.errors[:rank] <= 2 * tolerance * step.energies[:rank]):
            coordinates = F.slice(
                times_matrix(F.col("vector"), step.directions), 1, rank
            )
            eigenvectors = materialize(
                state.select("movie_id", coordinates.alias("vector"))
            )
            return step.energies[:rank].tolist(), eigenvectors
        next_vector = times_matrix(vector_and_image, step.successors)
        with scratch.next():
            block = materialize(state.select("movie_id", next_vector.alias("vector")))
    raise ArithmeticError(f"the tolerance was not met in {MAX_ITERATIONS} passes")


def _weighted_sum(width: int) -> Column:
    return array_of(f"sum(rating * vector[{index}])" for index in range(width))


def _ritz_step(gram: np.ndarray) -> _RitzStep:
    """Run one Rayleigh-Ritz step on the Gram matrix of the concatenated vectors and images."""
    width = len(gram) // 2
    vector_gram = gram[:width, :width]
    cross_gram = gram[:width, width:]
    image_gram = gram[width:, width:]
    squared_norms, basis = np.linalg.eigh(vector_gram)
    is_independent = squared_norms > _EPSILON * squared_norms[-1]
    whitening = (
        basis * is_independent / np.sqrt(np.where(is_independent, squared_norms, 1))
    )
    eigenvalues, rotation = np.linalg.eigh(whitening.T @ cross_gram @ whitening)
    eigenvalues = eigenvalues[::-1]
    ritz_coeffs = whitening @ rotation[:, ::-1]
    is_significant = eigenvalues > _EPSILON * eigenvalues[0]

    roundoff = (
        np.finfo(float).eps
        * width
        * (np.abs(ritz_coeffs).T @ np.sqrt(np.diag(image_gram))) ** 2
    )
    squared_residuals = (
        np.diag(ritz_coeffs.T @ image_gram @ ritz_coeffs) - eigenvalues**2 - roundoff
    )
    # Shifting by half the smallest eigenvalue damps components outside the block more strongly.
    shift = max(eigenvalues[-1], 0) / 2
    scale = is_significant / np.where(is_significant, eigenvalues - shift, 1)
    next_coeffs = np.vstack([-shift * ritz_coeffs * scale, ritz_coeffs * scale])
    return _RitzStep(
        eigenvalues * is_significant,
        np.sqrt(np.maximum(squared_residuals, 0)),
        ritz_coeffs,
        next_coeffs,
    )
