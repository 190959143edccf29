"""Each pair of sketch blocks is compared once, and only the sketches are shuffled."""

import numpy as np

from tastemesh.operators import sketches
from tastemesh.sources.scratch import materialize
from tests.shuffles import shuffled_rows
from tests.support import collect_sorted_rows


def test_finds_candidate_pairs_across_blocks_without_duplicates(spark, monkeypatch):
    monkeypatch.setattr(sketches, "BLOCK_MOVIES", 2)
    sketch_exprs = (
        "id DIV 50 AS movie_id",
        "id % 50 AS place",
        "pmod(hash(id), 7) - 3D AS value",
    )
    sketch_sums = materialize(spark.range(600).selectExpr(*sketch_exprs))
    movies = materialize(
        spark.range(12).selectExpr("id AS movie_id", "100D AS squares")
    )
    matrix = np.array(collect_sorted_rows(sketch_sums))[:, 2].reshape(12, 50)
    expected = list(zip(*np.nonzero(np.triu(matrix @ matrix.T / 100 >= 0.105, 1))))
    with shuffled_rows(spark) as shuffle_row_counts:
        actual = collect_sorted_rows(
            sketches.find_candidate_pairs(sketch_sums, movies, 50, 0.105)
        )
    assert 10 < len(expected) < 56 and actual == expected
    assert sum(shuffle_row_counts) < 600 + 12 * 10
