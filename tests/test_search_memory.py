"""The neighbour search keeps the user shard in packed form to limit peak memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tastemesh.kernels.arrays import to_lists
from tastemesh.kernels.neighbours import nearest_in_tile


def test_search_peak_memory_is_below_packed_shard_size():
    rng, num_users = np.random.default_rng(0), 200_000
    ratings = rng.integers(1, 6, (num_users, 20)).astype(float)
    shard = pa.table(
        {
            "user_id": np.arange(num_users),
            "movies": to_lists(rng.integers(1, 50, ratings.shape).cumsum(axis=1)),
            "stars": to_lists(ratings),
            "total": np.zeros(num_users),
            "squares": (ratings**2).sum(axis=1),
        }
    )
    batch = shard.slice(0, 10).rename_columns({"user_id": "target_id"})
    batch = batch.append_column("size", [np.ones(10)]).append_column(
        "floor", [np.zeros(10)]
    )
    tracemalloc.start()
    try:
        result = nearest_in_tile(batch, shard, 1, others_only=False)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert result["other_id"].to_pylist() == list(range(10))
    assert peak_bytes < shard.nbytes
