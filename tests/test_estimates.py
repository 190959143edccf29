"""Test the error bounds of sketches and quantiles, and the MLlib compatibility of user vectors."""

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from tastemesh.plans import pools, reports, reports_sql
from tests.support import load_rating_matrix, collect_sorted_rows, run_sql


@pytest.fixture(params=["medium", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def test_genre_audiences_are_within_five_percent(spark, source):
    records = run_sql(source, reports_sql.EXACT_GENRE_AUDIENCE).to_pylist()
    exact = sorted(tuple(row.values()) for row in records)
    expected = [(*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact]
    assert collect_sorted_rows(reports.approx_genre_audience(spark, source)) == expected


def test_activity_quantiles_are_observed_counts_within_rank_error(spark, source):
    ratings = run_sql(source, "FROM ratings")
    quantiles = collect_sorted_rows(reports.approx_activity_quantiles(spark, source))
    assert len(quantiles) == 12
    for entity, percentile, num_entities, value in quantiles:
        counts = np.unique(ratings[f"{entity}_id"], return_counts=True)[1]
        assert num_entities == len(counts) and value in counts
        assert 100 * (counts < value).mean() <= percentile + 0.1
        assert 100 * (counts <= value).mean() >= percentile - 0.1


def test_user_vectors_match_rating_matrix_rows(spark, awkward):
    rows = pools.user_vectors(spark, awkward).sort("user_id").collect()
    vectors = [
        SparseVector(row.vector_size, row.positions, row.stars).toArray()
        for row in rows
    ]
    assert np.array_equal(vectors, load_rating_matrix(awkward)[2])
