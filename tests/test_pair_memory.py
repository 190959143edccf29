"""Check that serialising and scoring a full movie-pair tile uses little memory beyond its sums."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tastemesh.kernels.co_ratings import (
    BlockGrid,
    PairSelection,
    score_tile,
    compute_partial_sums,
)


@pytest.mark.parametrize(
    "selection", [PairSelection("pearson", 1e-9, 3), PairSelection("count", 2, 3)]
)
def test_full_tile_memory_usage_is_bounded(selection):
    rng = np.random.default_rng(0)
    grid = BlockGrid(1, 2048)
    matrix = (
        rng.integers(1, 6, (40, grid.side)) * (rng.random((40, grid.side)) < 0.6) * 1.0
    )
    user_idx, movie_idx = np.nonzero(matrix)
    columns = {
        "user_id": user_idx,
        "number": movie_idx,
        "rating": matrix[user_idx, movie_idx],
        "shard": 0 * user_idx,
    }
    partials = pa.Table.from_batches(
        compute_partial_sums([pa.record_batch(columns)], grid)
    )
    assert partials.nbytes < 5 * grid.side**2 / 2

    ids = np.arange(grid.side)
    moments = {"total": matrix.sum(0), "squares": (matrix**2).sum(0)}
    movies = pa.table({"movie_id": ids, "number": ids, **moments})
    tracemalloc.start()
    try:
        actual = score_tile(partials, movies, grid, len(matrix), selection)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 36 * grid.side**2

    co_rating_counts = np.sign(matrix.T) @ np.sign(matrix)
    scores = (
        co_rating_counts
        if selection.measure == "count"
        else np.corrcoef(matrix.T).round(9)
    )
    np.fill_diagonal(scores, -1)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    pairs = zip(actual["movie_id"].to_pylist(), actual["other_id"].to_pylist())
    assert sorted(pairs) == sorted(zip(ids.repeat(3), top_k.ravel()))


def test_compute_partial_sums_releases_consumed_batches():
    batches_in_memory = []
    baseline_bytes = pa.total_allocated_bytes()

    def generate_batches():
        for start in range(0, 200_000, 10_000):
            ids = np.arange(start, start + 10_000)
            columns = {"user_id": ids // 2, "number": ids % 2, "rating": ids % 2 + 2.0}
            batch = pa.record_batch(columns | {"shard": 0 * ids}).take(
                np.arange(len(ids))
            )
            batches_in_memory.append(
                (pa.total_allocated_bytes() - baseline_bytes) / batch.nbytes
            )
            yield batch

    partials = pa.Table.from_batches(
        compute_partial_sums(generate_batches(), BlockGrid(1, 2))
    )
    assert max(batches_in_memory) < 3
    moments = {"total": [2e5, 3e5], "squares": [4e5, 9e5]}
    movies = pa.table({"movie_id": [7, 8], "number": [0, 1], **moments})
    actual = score_tile(
        partials, movies, BlockGrid(1, 2), 100_000, PairSelection("cosine")
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [(7, 8, 1.0, 100_000)]
