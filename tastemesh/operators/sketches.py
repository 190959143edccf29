"""Find candidate pairs of similar movies using count sketches.

Each movie has one sketch row, whose width is independent of the number of users. Each task
multiplies two blocks of sketches and returns only the pairs that meet the similarity threshold,
so per-pair sums are never shuffled.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.ordering import expand_range
from tastemesh.operators.tiles import apply_to_tiles, hash_partition_id
from tastemesh.sources.scratch import materialize_and_measure

# Average number of movies per block.
BLOCK_MOVIES = 2048

_PAIRS = "movie_id bigint, other_id bigint"


def find_candidate_pairs(
    sums: DataFrame, movies: DataFrame, width: int, at_least: float
) -> DataFrame:
    """Return movie pairs with estimated cosine similarity >= ``at_least``, lower ID first.

    ``sums`` holds a ``value`` per ``movie_id`` and bucket index (``place``, less than ``width``).
    ``movies`` holds each movie's sum of ``squares``.
    """
    entry = F.struct("place", "value").cast("struct<place: int, value: float>")
    entries = F.sort_array(F.collect_list(entry))
    sketches, metrics = materialize_and_measure(
        sums.repartition("movie_id")
        .groupBy("movie_id")
        .agg(entries.alias("entries"))
        .join(movies, "movie_id")
        .select("movie_id", "squares", "entries.place", "entries.value"),
        movies=F.count("*"),
    )
    num_blocks = max(math.ceil(metrics["movies"] / BLOCK_MOVIES), 1)
    block_id = hash_partition_id("movie_id", num_blocks)
    left = F.col("left")
    right = F.col("right")
    lefts = expand_range(
        sketches.withColumn("left", block_id), left, F.lit(num_blocks - 1), "right"
    )
    rights = expand_range(
        sketches.withColumn("right", block_id), F.lit(0), right, "left"
    )
    tile = F.shiftright(right * (right + 1), 1) + left
    tile_fn = partial(_candidate_pairs_in_tile, width=width, at_least=at_least)
    return apply_to_tiles(
        lefts, rights, tile, math.comb(num_blocks + 1, 2), tile_fn, _PAIRS
    )


def _candidate_pairs_in_tile(
    lefts: pa.Table, rights: pa.Table, width: int, at_least: float
) -> pa.Table:
    row, column = np.nonzero(
        _normalize_sketches(lefts, width) @ _normalize_sketches(rights, width).T
        >= at_least
    )
    left_ids = np.asarray(lefts["movie_id"])[row]
    right_ids = np.asarray(rights["movie_id"])[column]
    dedup_mask = (left_ids < right_ids) | (
        np.asarray(lefts["left"]) != np.asarray(lefts["right"])
    )[row]
    pairs = pa.table(
        {
            "movie_id": np.minimum(left_ids, right_ids),
            "other_id": np.maximum(left_ids, right_ids),
        }
    )
    return pairs.filter(dedup_mask)


def _normalize_sketches(sketches: pa.Table, width: int) -> np.ndarray:
    """Build a dense matrix of sketches, dividing each row by its movie's rating vector norm."""
    matrix = np.zeros((len(sketches), width), np.float32)
    for row, indices, values in zip(matrix, sketches["place"], sketches["value"]):
        row[np.asarray(indices.values)] = values.values
    matrix /= np.sqrt(np.asarray(sketches["squares"]))[:, None]
    return matrix
