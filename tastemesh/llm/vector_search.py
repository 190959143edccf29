"""Exact top-k inner product search with vector-approximation files (VA-files; Weber et al., 1998).

Each file stores a block of integer vectors twice: at full precision, and as a few bits per
component that identify a grid cell. Scanning the cells gives a lower and an upper bound for every
score. Exact vectors are then read in descending order of upper bound, until no remaining candidate
can enter the top k.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.kernels.arrays import chunks
from tastemesh.llm.corpus import Batches, Columns, coalesce_batches, map_batches
from tastemesh.llm.files import (
    Arrays,
    load_arrays,
    resolve_empty_folder,
    save_arrays,
    resolve_shared_folder,
    unique_file_name,
)
from tastemesh.operators.ordering import top_k
from tastemesh.operators.tiles import (
    apply_to_tiles,
    choose_num_partitions,
    explode_partition_ids,
    hash_partition_id,
)
from tastemesh.sources.scratch import materialize_and_measure

CELL_BITS = 6

# Target number of vector components per file, and of files and queries per search task.
FILE_COMPONENTS = 1 << 20
FILES_PER_TASK = 64
QUERIES_PER_TASK = 2048

_BOUNDS_PER_BATCH = 1 << 21

# Relative tolerance used to widen the bounds, well above the rounding error of a sum of doubles.
_TOLERANCE = 1e-9


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` to ``floor(scale * x)``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm so large
    that a score could overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return embeddings.where(F.isnotnull("vec_id") & (squared_norm < 9e18)).select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def write_approximations(
    vectors: DataFrame,
    folder: str,
    bits: int = CELL_BITS,
    file_components: int = FILE_COMPONENTS,
) -> None:
    """Write ``quantize_embeddings`` output as VA-files, listed in a Parquet ``manifest``.

    Vectors are indexed without a shuffle. Each file has its own grid of ``2 ** bits``
    equal-frequency cells per dimension (at most 256).
    """
    folder = resolve_empty_folder(vectors.sparkSession, folder)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, 8 * file_components):
            # Bucket vectors by length to limit padding overhead.
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            length_buckets = np.frexp(lengths)[1]
            for bucket in np.unique(length_buckets):
                indices = np.flatnonzero(length_buckets == bucket)
                for rows in chunks(
                    indices, lengths[indices].astype(np.int64), file_components
                ):
                    file = unique_file_name("files", "arrow")
                    save_arrays(
                        f"{folder}/{file}", build_approximation(batch.take(rows), bits)
                    )
                    yield [[file]]

    map_batches(vectors, write_partition, "file string").write.parquet(
        f"{folder}/manifest"
    )


def search_approximations(
    queries: DataFrame,
    folder: str,
    k: int = 10,
    queries_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Find the top ``k`` indexed vectors by inner product for each query, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. A query gets fewer than
    ``k`` rows if there are too few vectors, and empty inputs yield an empty result. Ties are
    broken by lowest id. Shorter vectors are zero-padded. Indexed rows with the same id are separate
    candidates, while queries are deduplicated by id, keeping the lexicographically greatest vector.
    Other columns are ignored.
    """
    spark = queries.sparkSession
    folder = resolve_shared_folder(spark, folder)
    unique_queries, metrics = materialize_and_measure(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector")),
        rows=F.count("*"),
    )
    files = spark.read.parquet(f"{folder}/manifest")
    num_batches = choose_num_partitions(
        spark, metrics["rows"], queries_per_task, fewest_rows=queries_per_task
    )
    num_stripes = choose_num_partitions(
        spark, files.count(), FILES_PER_TASK, fewest_rows=2
    )

    def search_tile(tile_queries: pa.Table, tile_files: pa.Table) -> pa.Table:
        search = TopKSearch(tile_queries, k)
        for file in tile_files["file"].to_pylist():
            search.scan(load_arrays(f"{folder}/{file}"))
        return search.results()

    candidates = apply_to_tiles(
        unique_queries.withColumns(
            {
                "batch": hash_partition_id("vec_id", num_batches),
                "stripe": explode_partition_ids(num_stripes),
            }
        ),
        files.withColumns(
            {
                "stripe": hash_partition_id("file", num_stripes),
                "batch": explode_partition_ids(num_batches),
            }
        ),
        F.col("batch").cast("bigint") * num_stripes + F.col("stripe"),
        num_batches * num_stripes,
        search_tile,
        "query_id bigint, vec_id bigint, score bigint",
    )
    top_matches = top_k(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


def build_approximation(vectors: pa.RecordBatch, bits: int) -> Arrays:
    """Build the arrays of one VA-file: ids, grid boundaries, cell bit planes and exact vectors."""
    exact = _to_padded_matrix(vectors["vector"])
    edges = np.sort(exact, axis=0)[
        np.linspace(0, len(exact) - 1, 2**bits + 1).astype(int)
    ]
    cells = np.empty(exact.shape, np.uint8)
    for dimension, inner_edges in enumerate(edges[1:-1].T):
        cells[:, dimension] = inner_edges.searchsorted(exact[:, dimension])
    bit_planes = [np.packbits(cells >> bit & 1) for bit in range(bits)]
    storage_dtype = np.min_scalar_type(-np.abs(exact).max() - 1)
    return {
        "ids": vectors["vec_id"].to_numpy(),
        "marks": edges.ravel(),
        "cells": np.concatenate(bit_planes),
        "exact": exact.astype(storage_dtype).ravel(),
    }


class TopKSearch:
    """Running top-k results for a batch of queries. ``vectors_read`` counts exact vector reads."""

    def __init__(self, queries: pa.Table, k: int):
        self.vectors_read = 0
        self._k = k
        self._query_ids = queries["vec_id"].to_numpy()
        self._queries = queries["vector"].combine_chunks()
        self._best = [np.zeros((2, 0), np.int64)] * len(queries)

    def scan(self, va_file: Arrays) -> None:
        """Scan one VA-file and update the top-k results of each query."""
        ids = va_file["ids"]
        exact = va_file["exact"].reshape(len(ids), -1)
        centres, radii = _cell_bounding_boxes(va_file, exact.shape)
        costs = np.full(len(self._queries), max(exact.shape))
        for indices in chunks(np.arange(len(costs)), costs, _BOUNDS_PER_BATCH):
            queries = _to_padded_matrix(self._queries.take(indices), exact.shape[1])
            estimates = queries @ centres.T
            margins = np.abs(queries) @ radii.T
            for query_index, query, estimate, margin in zip(
                indices, queries, estimates, margins
            ):
                estimate[ids == self._query_ids[query_index]] = -np.inf
                self._refine(
                    query_index, query, estimate - margin, estimate + margin, ids, exact
                )

    def results(self) -> pa.Table:
        """Return the current results, with at most ``k`` rows per query."""
        scores, ids = np.hstack([np.zeros((2, 0), np.int64), *self._best])
        query_ids = self._query_ids.repeat([best.shape[1] for best in self._best])
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})

    def _refine(
        self,
        query_index: int,
        query: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        ids: np.ndarray,
        exact: np.ndarray,
    ) -> None:
        k, best = self._k, self._best[query_index]
        min_scores = np.append(lower_bounds, best[0])
        threshold = (
            np.partition(min_scores, -k)[-k] if len(min_scores) >= k else -np.inf
        )
        candidates = np.flatnonzero(
            (upper_bounds >= threshold) & (upper_bounds > -np.inf)
        )
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        step = k
        while len(candidates):
            rows = candidates[:step]
            candidates = candidates[step:]
            step = 2 * step
            self.vectors_read += len(rows)
            best = np.hstack([best, [exact[rows] @ query, ids[rows]]])
            best = best[:, np.lexsort([best[1], -best[0]])[:k]]
            if best.shape[1] == k:
                candidates = candidates[upper_bounds[candidates] >= best[0, -1]]
        self._best[query_index] = best


def _cell_bounding_boxes(
    va_file: Arrays, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centre and per-dimension radius of each vector's grid cell."""
    size = shape[0] * shape[1]
    edges = va_file["marks"].reshape(-1, shape[1]).astype(float)
    bit_planes = va_file["cells"].reshape(-1, -(-size // 8))
    cells = sum(
        np.unpackbits(plane, count=size) << bit for bit, plane in enumerate(bit_planes)
    )
    centres = (edges[1:] + edges[:-1]) / 2
    radii = np.diff(edges, axis=0) / 2
    radii += _TOLERANCE * (np.abs(centres) + radii)
    return tuple(
        np.take_along_axis(values, cells.reshape(shape), 0)
        for values in (centres, radii)
    )


def _to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the longest)."""
    width = width or max(1, pc.max(pc.list_value_length(vectors)).as_py())
    rows = pc.list_slice(vectors, 0, width, return_fixed_size_list=True)
    return rows.flatten().fill_null(0).to_numpy().reshape(-1, width)
