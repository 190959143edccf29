"""Test that vector search matches brute force while reading few exact vectors."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tastemesh.llm.vector_search import (
    TopKSearch,
    build_approximation,
    quantize_embeddings,
    search_approximations,
    write_approximations,
)
from tastemesh.sources.schemas import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows


def _make_vectors_df(spark, rows):
    embeddings_df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    return quantize_embeddings(with_conflicting_columns(embeddings_df))


def _brute_force_top_k(rows: list[tuple], query_ids: set[int], k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    top_k = []
    for query_id in sorted(query_ids):
        query = dict(vectors)[query_id]
        candidates = [
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(candidates)[:k], 1)
        top_k += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return top_k


@pytest.mark.parametrize("bits, k", [(1, 10), (8, 1), (4, 1000)])
def test_results_match_brute_force(spark, output, bits, k):
    random_vectors = (
        np.random.default_rng(bits).normal(size=(400, 12)).astype(np.float32).tolist()
    )
    edge_cases = [
        [],
        [0.0] * 12,
        [-1.5],
        [0.25] * 40,
        [2.0**19] * 12,
        *[random_vectors[0]] * 150,
    ]
    rows = [*enumerate(edge_cases + random_vectors), (300, random_vectors[145])]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0], [1e30]]
    vectors_df = _make_vectors_df(
        spark, [*rows, *enumerate(invalid_vectors, 1000), (None, [1.0])]
    )
    write_approximations(vectors_df, output, bits, file_components=600)

    result_df = search_approximations(
        vectors_df.where("vec_id < 7 OR vec_id % 50 = 0"), output, k, 5
    )
    assert collect_sorted_rows(result_df) == _brute_force_top_k(
        rows, {*range(7), *range(0, 555, 50)}, k
    )


def test_search_reads_few_exact_vectors():
    matrix = np.random.default_rng(0).integers(-300, 300, (8000, 64))
    vectors = pa.record_batch({"vec_id": np.arange(8000), "vector": matrix.tolist()})
    search = TopKSearch(pa.table(vectors[:20]), k=10)
    search.scan(build_approximation(vectors, bits=6))
    assert search.results().num_rows == 200
    assert search.vectors_read < 0.01 * 20 * 8000


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, output, rows):
    write_approximations(_make_vectors_df(spark, rows), output)
    for queries in ([], [(0, [1.0])]):
        assert search_approximations(_make_vectors_df(spark, queries), output).isEmpty()
