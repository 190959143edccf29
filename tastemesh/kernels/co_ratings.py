"""Co-rating aggregates for movie pairs, computed one square tile at a time.

A partial sum stores a tile's non-empty cells with their dot products and user counts. Only the row
being read or written is uncompressed, and tiles are scored in batches, so a task needs little more
memory than one tile's accumulator.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement
from typing import Literal, NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa

from tastemesh.kernels import arrays

PARTIAL_SUMS_SCHEMA = "tile int, shard bigint, num_cells int, cells binary"
RESULT_SCHEMA = (
    "movie_id bigint, other_id bigint, similarity double, shared_users bigint"
)

_CELLS_PER_ROW = 1 << 16
_PRODUCTS_PER_BATCH = 1 << 19
_SCORES_PER_BATCH = 1 << 18

# One cell of a partial sum. ``step`` is the delta-encoded cell index.
_CELL_DTYPE = np.dtype([("step", "<i4"), ("dot", "<f8"), ("count", "<i8")])

# A dense matrix product is cheaper for users who cover more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 256
_DENSE_USERS_PER_BATCH = 1024


class BlockGrid(NamedTuple):
    """Round-robin partitioning of movies into blocks: movie ``n`` is at position ``n // blocks``.

    A block pair with ``left <= right`` maps to tile ``right * (right + 1) / 2 + left``.
    """

    blocks: int
    side: int

    @property
    def num_tiles(self) -> int:
        return math.comb(self.blocks + 1, 2)


class PairSelection(NamedTuple):
    """Similarity measure and filters for movie pairs.

    If ``at_least`` is set, only co-rated pairs that meet this threshold are returned, otherwise all
    pairs are. If ``top`` is set, each movie keeps that many nearest neighbours, otherwise each pair
    appears once, lower id first.
    """

    measure: Literal["cosine", "pearson", "count"]
    at_least: float | None = None
    top: int | None = None


class _Block(NamedTuple):
    """A shard's ratings for one block of movies, sorted by user."""

    users: np.ndarray
    places: np.ndarray
    stars: np.ndarray

    def matrix(self, users: np.ndarray, side: int) -> np.ndarray:
        starts = self.users.searchsorted(users)
        ends = self.users.searchsorted(users, "right")
        idx = arrays.spans(starts, ends - starts)
        matrix = np.zeros((len(users), side))
        matrix[np.arange(len(users)).repeat(ends - starts), self.places[idx]] = (
            self.stars[idx]
        )
        return matrix


class _ScoredPairs(NamedTuple):
    """Scored movie pairs of a tile. ``score`` is the quantized value used for comparisons."""

    movie: np.ndarray
    other: np.ndarray
    similarity: np.ndarray
    shared: np.ndarray
    score: np.ndarray

    @classmethod
    def joined(cls, *parts: Self) -> Self:
        return cls._make(map(np.concatenate, zip(*parts)))

    def where(self, mask: np.ndarray) -> Self:
        idx = np.flatnonzero(mask)
        return self._make(column[idx] for column in self)


class _TileAccumulator:
    """Accumulates the dot products and co-rating counts of one tile."""

    def __init__(self, side: int):
        self.side = side
        self.dots = np.zeros(side * side)
        self.counts = np.zeros(side * side, np.int64)

    def add_ratings(self, left: _Block, right: _Block, num_users: int) -> None:
        right_counts = np.bincount(right.users, minlength=num_users)
        starts = right_counts.cumsum() - right_counts
        pair_counts = np.bincount(left.users, minlength=num_users) * right_counts
        dense_users = np.flatnonzero(pair_counts > _DENSITY_THRESHOLD * len(self.dots))
        if pair_counts[dense_users].sum() > len(self.dots):
            for users in arrays.chunks(
                dense_users, np.ones(len(dense_users)), _DENSE_USERS_PER_BATCH
            ):
                rows, columns = left.matrix(users, self.side).T, right.matrix(
                    users, self.side
                )
                self.dots += (rows @ columns).ravel()
                rows, columns = (
                    (matrix != 0).astype(np.float32) for matrix in (rows, columns)
                )
                np.add(
                    self.counts,
                    (rows @ columns).ravel(),
                    out=self.counts,
                    casting="unsafe",
                )
            right_counts[dense_users] = 0
        sizes = right_counts[left.users]
        for chunk in arrays.chunks(np.arange(len(sizes)), sizes, _PRODUCTS_PER_BATCH):
            idx = arrays.spans(starts[left.users[chunk]], sizes[chunk])
            cells = (left.places[chunk] * self.side).repeat(
                sizes[chunk]
            ) + right.places[idx]
            np.add.at(
                self.dots,
                cells,
                left.stars[chunk].repeat(sizes[chunk]) * right.stars[idx],
            )
            np.add.at(self.counts, cells, 1)

    def add_partials(self, batches: Iterable[pa.RecordBatch]) -> None:
        for batch in batches:
            for size, compressed in zip(batch["num_cells"].to_pylist(), batch["cells"]):
                byte_planes = pa.decompress(
                    compressed.as_buffer(), size * _CELL_DTYPE.itemsize, "zstd"
                )
                records = (
                    np.frombuffer(byte_planes, np.uint8)
                    .reshape(-1, size)
                    .T.ravel()
                    .view(_CELL_DTYPE)
                )
                cells = records["step"].cumsum()
                self.dots[cells] += records["dot"]
                self.counts[cells] += records["count"]

    def drain(
        self, tile: int, shard: int, diagonal: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Yield the partial sums and reset. Diagonal tiles emit only the strict upper triangle."""
        nonempty = np.flatnonzero(self.counts > 0)
        for start in range(0, len(nonempty), _CELLS_PER_ROW):
            cells = nonempty[start : start + _CELLS_PER_ROW]
            cells = cells[cells // self.side < cells % self.side] if diagonal else cells
            if len(cells):
                values = np.diff(cells, prepend=0), self.dots[cells], self.counts[cells]
                # Byte-shuffle the records for better compression, since most bytes are 0.
                raw_bytes = np.frombuffer(
                    np.rec.fromarrays(values, _CELL_DTYPE), np.uint8
                )
                byte_planes = raw_bytes.reshape(len(cells), -1).T.ravel()
                yield pa.record_batch(
                    {
                        "tile": pa.array([tile], pa.int32()),
                        "shard": pa.array([shard], pa.int64()),
                        "num_cells": pa.array([len(cells)], pa.int32()),
                        "cells": pa.array(
                            [pa.compress(byte_planes, "zstd", asbytes=True)],
                            pa.binary(),
                        ),
                    }
                )
        self.dots[nonempty] = self.counts[nonempty] = 0


def compute_partial_sums(
    batches: Iterable[pa.RecordBatch], grid: BlockGrid
) -> Iterator[pa.RecordBatch]:
    """Compute a user shard's partial sums for all tiles, or for ``only_tile`` if the rows set it."""
    metadata, blocks, num_users = _read_shard(batches, grid)
    accumulator = _TileAccumulator(grid.side)
    for left, right in combinations_with_replacement(blocks, 2):
        tile = math.comb(right + 1, 2) + left
        if metadata.get("only_tile", tile) == tile:
            accumulator.add_ratings(blocks[left], blocks[right], num_users)
            yield from accumulator.drain(
                tile, metadata["shard"], diagonal=left == right
            )


def merge_partials(
    batches: Iterable[pa.RecordBatch], tile: int, shard: int, grid: BlockGrid
) -> Iterator[pa.RecordBatch]:
    """Merge several partial sums of one tile."""
    accumulator = _TileAccumulator(grid.side)
    accumulator.add_partials(batches)
    yield from accumulator.drain(tile, shard)


def score_tile(
    partials: pa.Table,
    movies: pa.Table,
    grid: BlockGrid,
    users: int,
    selection: PairSelection,
) -> pa.Table:
    """Merge a tile's partial sums, score its pairs and return those matching ``selection``."""
    num_blocks, side = grid
    accumulator = _TileAccumulator(side)
    accumulator.add_partials(partials.to_batches())
    movies = movies.sort_by("number")
    block = np.asarray(movies["number"]) % num_blocks
    left_idx = np.flatnonzero(block == block.min())
    right_idx = np.flatnonzero(block == block.max())
    pair_mask = (accumulator.counts > 0).reshape(side, side)
    if selection.at_least is None:
        pair_mask[: len(left_idx), : len(right_idx)] = True
    pair_mask = (
        np.triu(pair_mask, 1) if block.min() == block.max() else pair_mask
    ).ravel()

    results = []
    for start in range(0, len(pair_mask), _SCORES_PER_BATCH):
        cells = start + np.flatnonzero(pair_mask[start : start + _SCORES_PER_BATCH])
        left = left_idx[cells // side]
        right = right_idx[cells % side]
        counts = accumulator.counts[cells]
        if selection.measure == "count":
            similarity = counts.astype(float)
            scores = counts
            min_score = selection.at_least
        else:
            num_users = users if selection.measure == "pearson" else None
            similarity = _compute_similarity(
                movies, left, right, accumulator.dots[cells], num_users
            )
            scores, min_score = map(
                arrays.comparable, (similarity, selection.at_least or 0)
            )
        pairs = _ScoredPairs(
            np.minimum(left, right), np.maximum(left, right), similarity, counts, scores
        )
        if selection.at_least is not None:
            pairs = pairs.where(scores >= min_score)
        results.append(pairs)
        if selection.top is not None:
            candidates = _ScoredPairs.joined(
                *results, pairs._replace(movie=pairs.other, other=pairs.movie)
            )
            is_top_k = _top_k_mask(
                candidates.movie,
                candidates.score,
                candidates.other,
                len(block),
                selection.top,
            )
            results = [candidates.where(is_top_k)]
    return pa.concat_tables(
        pa.table(
            {
                "movie_id": movies["movie_id"].take(pairs.movie),
                "other_id": movies["movie_id"].take(pairs.other),
                "similarity": pa.array(pairs.similarity, from_pandas=True),
                "shared_users": pairs.shared,
            }
        )
        for pairs in results
    )


def _read_shard(
    batches: Iterable[pa.RecordBatch], grid: BlockGrid
) -> tuple[dict, dict[int, _Block], int]:
    """Return a shard's first row, its ratings grouped by block, and its distinct user count."""
    metadata, parts = {}, []
    for batch in batches:
        metadata = metadata or batch.slice(0, 1).to_pylist()[0]
        user_ids, movie_idx, ratings = arrays.columns(
            batch, "user_id", "number", "rating"
        )
        # Copy so the batch can be freed; its other columns would double the memory usage.
        parts.append((user_ids.copy(), movie_idx.astype(np.int32), ratings.copy()))
    user, movie_idx, ratings = map(np.concatenate, zip(*parts))
    parts.clear()
    user, unique_users = pd.factorize(user, size_hint=1)
    user, block = user.astype(np.int32), movie_idx % grid.blocks
    indices_by_block = np.split(np.lexsort((user, block)), np.bincount(block).cumsum())
    blocks = {
        block_id: _Block(user[idx], movie_idx[idx] // grid.blocks, ratings[idx])
        for block_id, idx in enumerate(indices_by_block)
        if len(idx)
    }
    return metadata, blocks, len(unique_users)


def _compute_similarity(
    movies: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    dots: np.ndarray,
    num_users: int | None,
) -> np.ndarray:
    """Compute Pearson correlation over ``num_users`` users, or cosine similarity if it is None."""
    totals, sum_sq = arrays.columns(movies, "total", "squares")
    if num_users is not None:
        dots = num_users * dots - totals[left] * totals[right]
        sum_sq = arrays.scaled_variance(num_users, totals, sum_sq)
    return np.clip(dots / np.sqrt(sum_sq[left] * sum_sq[right]), -1, 1)


def _top_k_mask(
    movie: np.ndarray, scores: np.ndarray, other: np.ndarray, num_movies: int, k: int
) -> np.ndarray:
    """Return a mask of each movie's top ``k`` integer scores, breaking ties by lowest ``other``."""
    num_levels = int(scores.max(initial=0)) + 1
    sort_keys = (
        (movie + 1) * num_levels - scores.astype(np.int64) - 1
    ) * num_movies + other
    counts = np.bincount(movie, minlength=num_movies)
    cutoff_idx = counts.cumsum() - counts + np.minimum(counts, k) - 1
    return sort_keys <= np.sort(sort_keys)[cutoff_idx[movie]]
