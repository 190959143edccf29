"""Recommendations are built from neighbours without shuffling their individual ratings."""

from tastemesh.operators import recommend
from tastemesh.operators.neighbours import UserIndex, as_targets
from tastemesh.sources.scratch import materialize
from tests.shuffles import shuffled_rows
from tests.support import collect_sorted_rows


def _make_ring_neighbours(spark):
    """Build 100 users, each with a disjoint set of 20 movies and the next ten users as neighbours."""
    ratings = spark.range(2000).selectExpr(
        "id DIV 20 AS user_id", "id AS movie_id", "3D AS rating"
    )
    pairs = spark.range(1000).selectExpr("id DIV 10", "(id DIV 10 + id % 10 + 1) % 100")
    return materialize(ratings), materialize(pairs.toDF("target_id", "other_id"))


def test_scores_are_not_shuffled(spark):
    ratings, neighbours = _make_ring_neighbours(spark)
    index = UserIndex(ratings)
    with shuffled_rows(spark) as shuffle_row_counts:
        scores = recommend.neighbour_movie_scores(index, neighbours)
        candidates = recommend.filter_candidates(scores, as_targets(ratings), ratings)
        recommendations = collect_sorted_rows(recommend.top_n_movies(candidates, 2))
    assert len(recommendations) == 200 and recommendations[:2] == [
        (0, 1, 20, 3.0, 1),
        (0, 2, 21, 3.0, 1),
    ]
    assert 0 < sum(shuffle_row_counts) < 2000


def test_each_target_is_processed_in_exactly_one_batch(spark, monkeypatch):
    monkeypatch.setattr(recommend, "TURN_ROWS", 400)
    ratings, neighbours = _make_ring_neighbours(spark)
    batch_sizes = []

    def process_batch(batch_neighbours, seen):
        batch_sizes.append(batch_neighbours.count())
        return batch_neighbours.join(seen, "target_id").groupBy("target_id").count()

    result = recommend.recommend_in_batches(
        neighbours, as_targets(ratings), process_batch
    )
    assert collect_sorted_rows(result) == [(target, 200) for target in range(100)]
    assert len(batch_sizes) == 3 and max(batch_sizes) < 500
