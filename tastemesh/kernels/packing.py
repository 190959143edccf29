"""Pack a stream of ratings, sorted by owner, into one row per owner."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def pack_highest(
    batches: Iterator[pa.RecordBatch], owner: str
) -> Iterator[pa.RecordBatch]:
    """Pack each owner's sorted movie ids and their highest ratings into one row.

    If the input has timestamps, ``latest`` holds the index of the owner's most recent rating.
    Only the last owner's rows are buffered, since they may continue in the next batch.
    """
    pending = None
    for batch in filter(len, batches):
        ratings = _deduplicate_ratings(
            batch if pending is None else pa.concat_batches([pending, batch]), owner
        )
        last_start = np.flatnonzero(_change_mask(ratings[owner]))[-1]
        pending = ratings.slice(last_start)
        if last_start:
            yield _pack_by_owner(ratings.slice(0, last_start), owner)
    if pending is not None:
        yield _pack_by_owner(pending, owner)


def _deduplicate_ratings(batch: pa.RecordBatch, owner: str) -> pa.RecordBatch:
    """Deduplicate and sort by owner and movie, keeping the highest rating and earliest timestamp."""
    key = _change_mask(batch[owner]).cumsum() << 32 | _ranks(batch["movie_id"])
    order = key.argsort()
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    columns = {name: batch[name].take(order[starts]) for name in (owner, "movie_id")}
    columns["rating"] = np.maximum.reduceat(np.asarray(batch["rating"])[order], starts)
    if "rated_epoch" in batch.column_names:
        timestamps = batch["rated_epoch"].take(order)
        earliest = np.minimum.reduceat(
            np.asarray(timestamps.fill_null(2**63 - 1)), starts
        )
        all_null = np.logical_and.reduceat(np.asarray(timestamps.is_null()), starts)
        columns["rated_epoch"] = pa.array(earliest, mask=all_null)
    return pa.record_batch(columns, schema=batch.schema)


def _pack_by_owner(ratings: pa.RecordBatch, owner: str) -> pa.RecordBatch:
    starts = np.flatnonzero(_change_mask(ratings[owner]))
    offsets = np.append(starts, len(ratings))
    packed = {owner: ratings[owner].take(starts), "num_ratings": np.diff(offsets)}
    for name, column in (("movies", "movie_id"), ("stars", "rating")):
        packed[name] = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ratings[column]
        )
    if "rated_epoch" in ratings.column_names:
        recency_key = _ranks(ratings["rated_epoch"]) << 32 | np.arange(len(ratings))
        packed["latest"] = (
            np.maximum.reduceat(recency_key, starts) & 0xFFFFFFFF
        ) - starts
    return pa.record_batch(packed)


def _change_mask(values: pa.Array) -> np.ndarray:
    """Return a mask of the values that differ from the previous one. Nulls compare equal."""
    is_valid = np.asarray(values.is_valid())
    differs = np.asarray(pc.not_equal(values[1:], values[:-1]).fill_null(False))
    return np.append(True, differs | (is_valid[1:] != is_valid[:-1]))


def _ranks(column: pa.Array) -> np.ndarray:
    """Map values to small integers that preserve order and ties, with nulls first."""
    values = np.asarray(column.fill_null(0))
    fits_int32 = int(values.max()) - int(values.min()) < 2**31 - 1
    ranks = (
        values - values.min()
        if fits_int32
        else np.unique(values, return_inverse=True)[1]
    )
    return (ranks + 1) * np.asarray(column.is_valid())
