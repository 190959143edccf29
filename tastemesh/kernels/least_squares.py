"""The user and movie update steps of alternating least squares (ALS).

Each vector holds a bias term (the ``offset`` column) followed by the latent factors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tastemesh.kernels import arrays

# Number of linear systems solved per batch.
_SYSTEMS = 8192

# Batch sizes, in ratings, for unpacking a shard and for looking up vectors.
_PIECE_ROWS = 500_000
_LOOKUPS = 1 << 15


class Objective(NamedTuple):
    """The ALS objective. Setting ``confidence`` selects implicit feedback, which ignores stars."""

    size: int
    mean: float
    penalty: float
    damping: float
    confidence: float | None

    def sums(
        self,
        counts: np.ndarray,
        other: np.ndarray,
        stars: np.ndarray,
        vectors: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of owners (users or movies) with their normal equation sums.

        Each row of sums holds the rating count, the right-hand side and the upper triangle.
        Each owner has ``counts`` consecutive ratings, and ``other`` maps a rating to its row in
        ``vectors``. Owners with the same count share a batched matrix multiplication.
        """
        terms = np.empty((len(vectors), self.size + 2))
        terms[:, 0] = (
            1 + 1 / self.confidence if self.confidence else -self.mean - vectors[:, 0]
        )
        terms[:, 1], terms[:, 2:] = not self.confidence, vectors[:, 1:]
        triu_idx = np.flatnonzero(np.tri(self.size + 2).T)
        starts = counts.cumsum() - counts
        by_count = counts.argsort(kind="stable")
        for group in np.split(by_count, np.flatnonzero(np.diff(counts[by_count])) + 1):
            if count := counts[group[0]]:
                for owners in arrays.chunks(group, counts[group] + self.size, _LOOKUPS):
                    rating_idx = starts[owners, None] + np.arange(count)
                    stack = terms.take(other[rating_idx], axis=0)
                    if not self.confidence:
                        stack[..., 0] += stars[rating_idx]
                    sums = (
                        (stack.mT @ stack)
                        .reshape(len(owners), -1)
                        .take(triu_idx, axis=1)
                    )
                    sums[:, 0] = count
                    yield owners, sums

    def empty_cells(self, gram: np.ndarray) -> np.ndarray:
        """Return the sums for unobserved ratings, which shrink implicit model vectors towards 0."""
        weight = 1 / self.confidence if self.confidence else 0
        triangle = np.pad(gram, (1, 0))[np.triu_indices(self.size + 1)]
        return np.append(np.zeros(self.size + 2), weight * triangle)

    def solve(self, sums: np.ndarray) -> np.ndarray:
        """Solve the regularised normal equations, returning one vector per row of ``sums``."""
        width, solutions = self.size + 1, []
        rows, columns = np.triu_indices(width)
        for chunk in np.split(sums, range(_SYSTEMS, len(sums), _SYSTEMS)):
            counts, rhs, triangle = np.split(chunk, [1, 1 + width], axis=1)
            matrices = np.empty((len(chunk), width, width))
            matrices[:, rows, columns] = matrices[:, columns, rows] = triangle
            matrices[:, 0, 0] += 1 if self.confidence else self.damping
            factor_idx = np.arange(1, width)
            matrices[:, factor_idx, factor_idx] += (
                counts * self.penalty / (self.confidence or 1)
            )
            solutions.append(np.linalg.solve(matrices, rhs[..., None])[..., 0])
        return np.concatenate(solutions)


def solve_users(
    users: pa.Table, movies: pa.Table, aim: Objective, gram: np.ndarray
) -> pa.Table:
    """Solve for each packed user's vector, given their movies and the Gram matrix of all movies."""
    return pa.concat_tables(
        _build_vector_table("user_id", ids, vectors)
        for ids, *_, vectors in _fit_users(users, movies, aim, gram)
    )


def movie_sums(
    users: pa.Table, movies: pa.Table, aim: Objective, gram: np.ndarray
) -> pa.Table:
    """Solve for the user vectors and return each movie's partial normal equation sums.

    The row with a null ``movie_id`` holds the sums shared by all movies.
    """
    sums = np.zeros((len(movies) + 1, len(aim.empty_cells(gram))))
    for _, counts, movie_idx, stars, vectors in _fit_users(users, movies, aim, gram):
        by_movie = movie_idx.argsort()
        user_idx = np.arange(len(counts)).repeat(counts)[by_movie]
        for rows, batch_sums in aim.sums(
            np.bincount(movie_idx), user_idx, stars[by_movie], vectors
        ):
            sums[rows] += batch_sums
        sums[-1] += aim.empty_cells(vectors[:, 1:].T @ vectors[:, 1:])
    ids = pa.array([*movies["movie_id"].to_pylist(), None], pa.int64())
    return pa.table({"movie_id": ids, "sums": [row.tobytes() for row in sums]})


def solve_movie_factors(partial_sums: pa.Table, aim: Objective) -> pa.Table:
    """Aggregate the partial sums from ``movie_sums`` and solve for each movie's vector."""
    rows = np.frombuffer(b"".join(partial_sums["sums"].to_pylist())).reshape(
        len(partial_sums), -1
    )
    is_shared = np.asarray(partial_sums["movie_id"].is_null())
    movie_idx, ids = pd.factorize(np.asarray(partial_sums["movie_id"].drop_null()))
    totals = np.column_stack(
        [np.bincount(movie_idx, column) for column in rows[~is_shared].T]
    )
    return _build_vector_table(
        "movie_id", ids, aim.solve(totals + rows[is_shared].sum(0))
    )


def _fit_users(
    users: pa.Table, movies: pa.Table, aim: Objective, gram: np.ndarray
) -> Iterator[tuple]:
    """Yield user ids, rating counts, movie indices, stars and user vectors per chunk of a shard."""
    movie_ids = pd.Index(np.asarray(movies["movie_id"]))
    movie_vectors = np.column_stack(
        [movies["offset"], arrays.to_matrix(movies["factors"])]
    )
    num_ratings = np.asarray(users["num_ratings"])
    shared_sums = aim.empty_cells(gram)
    for rows in arrays.chunks(np.arange(len(users)), num_ratings, _PIECE_ROWS):
        chunk = users.slice(rows[0], len(rows))
        counts, rated_ids, stars = arrays.unpack_vectors(chunk)
        movie_idx = movie_ids.get_indexer(rated_ids)
        vectors = np.empty((len(rows), aim.size + 1))
        for user_idx, sums in aim.sums(counts, movie_idx, stars, movie_vectors):
            vectors[user_idx] = aim.solve(sums + shared_sums)
        yield chunk["user_id"], counts, movie_idx, stars, vectors


def _build_vector_table(
    key: str, ids: np.ndarray | pa.ChunkedArray, vectors: np.ndarray
) -> pa.Table:
    factors = arrays.to_lists(vectors[:, 1:].astype(np.float32))
    return pa.table({key: ids, "offset": vectors[:, 0], "factors": factors})
