"""Dense linear algebra on factor vectors."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemesh.functions.scores import SCORE_SCALE
from tastemesh.kernels import arrays

TOP_MOVIES_SCHEMA = "target_id bigint, rank int, movie_id bigint, score double"

# Number of scores computed per chunk.
_CELLS = 1 << 19

# Movies are split round-robin into _NUM_BUCKETS * n buckets. The n-th largest bucket maximum is a
# lower bound on a target's top-n scores.
_NUM_BUCKETS = 8


def best_movies(
    targets: pa.Table, movies: pa.Table, n: int, carried: list[str]
) -> pa.Table:
    """Rank each target's top ``n`` movies by dot product, excluding its ``seen`` movies.

    The target columns listed in ``carried`` are passed through to each output row.
    """
    results = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int32),
            np.empty(0, np.int64),
            np.empty(0),
        )
    ]
    if targets.num_rows and movies.num_rows:
        results.extend(_rank_chunks(targets, movies, n))
    rows, *ranking_columns = (np.concatenate(parts) for parts in zip(*results))
    target_ids, *passthrough_columns = (
        targets.select(["target_id", *carried]).take(rows).columns
    )
    names = ["target_id", "rank", "movie_id", "score", *carried]
    return pa.table([target_ids, *ranking_columns, *passthrough_columns], names=names)


def _rank_chunks(
    targets: pa.Table, movies: pa.Table, n: int
) -> Iterator[tuple[np.ndarray, ...]]:
    target_factors = arrays.to_matrix(targets["vector"])
    movies = movies.sort_by("movie_id")
    movie_ids = np.asarray(movies["movie_id"])
    movie_factors = arrays.to_matrix(movies["vector"]).T.copy()

    seen = targets["seen"].combine_chunks()
    positions = pc.index_in(seen.flatten(), movies["movie_id"].combine_chunks())
    seen_rows = np.asarray(seen.value_parent_indices().filter(positions.is_valid()))
    seen_columns = np.asarray(positions.drop_null())

    num_buckets = _NUM_BUCKETS * n
    width = math.ceil(len(movie_ids) / num_buckets) * num_buckets
    buffer = np.full((max(_CELLS // width, 1), width), -np.inf)
    for start in range(0, len(target_factors), len(buffer)):
        chunk = target_factors[start : start + len(buffer)]
        scores = buffer[: len(chunk)]
        np.matmul(chunk, movie_factors, out=scores[:, : len(movie_ids)])
        seen_slice = slice(*seen_rows.searchsorted([start, start + len(chunk)]))
        scores[seen_rows[seen_slice] - start, seen_columns[seen_slice]] = -np.inf

        bucket_maxima = scores.reshape(len(chunk), -1, num_buckets).max(axis=1)
        thresholds = (
            np.partition(bucket_maxima, -n, axis=1)[:, -n, None] - 2 / SCORE_SCALE
        )
        row, column = np.divmod(np.flatnonzero(scores > thresholds), width)
        score = arrays.comparable(scores[row, column]) / SCORE_SCALE
        rank = (np.arange(len(row)) - row.searchsorted(row) + 1).astype(np.int32)
        top_idx = np.lexsort((-score, row))[rank <= n]
        yield start + row[top_idx], rank[rank <= n], movie_ids[column[top_idx]], score[
            top_idx
        ]


def solve_normal_equations(
    gram_upper: pa.Array,
    moments: pa.Array,
    counts: pa.Array,
    penalties: list[float],
    shared_matrix: np.ndarray,
) -> pa.Array:
    """Solve one small linear system per row and return the solutions as float32.

    Each coefficient matrix is the symmetric matrix with upper triangle ``gram_upper``, plus
    ``shared_matrix``, plus a diagonal regularisation term of ``penalties`` times the row's count.
    """
    rhs = arrays.to_matrix(moments)
    size = rhs.shape[1]
    rows, columns = np.triu_indices(size)
    matrices = np.empty((len(rhs), size, size))
    matrices[:, rows, columns] = matrices[:, columns, rows] = arrays.to_matrix(
        gram_upper
    )
    matrices[:, np.arange(size), np.arange(size)] += np.outer(
        np.maximum(counts, 1), penalties
    )
    solutions = np.linalg.solve(matrices + shared_matrix, rhs[..., None])[..., 0]
    return arrays.to_lists(solutions.astype(np.float32))


def partial_gram(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's Gram matrix (sum of outer products), with one output row per cell."""
    gram = 0.0
    for batch in batches:
        vectors = arrays.to_matrix(batch["vector"])
        gram = gram + vectors.T @ vectors
    yield pa.record_batch({"cell": np.arange(np.size(gram)), "value": np.ravel(gram)})


def multiply_by_matrix(vectors: pa.Array, matrix: np.ndarray) -> pa.Array:
    """Right-multiply each vector by ``matrix``."""
    return arrays.to_lists(arrays.to_matrix(vectors) @ matrix)
