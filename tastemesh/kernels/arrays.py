"""Arrow/NumPy conversions and array utilities shared by the kernels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tastemesh.functions.scores import ZERO_VARIANCE_TOLERANCE, SCORE_SCALE


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must be flat and non-null, to NumPy arrays."""
    return [np.asarray(table[name]) for name in names]


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return np.asarray(list_array.flatten()).reshape(len(list_array), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_packed_vectors(table: pa.Table) -> pa.Table:
    """Group long-format ``movie_id`` and ``rating`` rows into vectors, unless already packed."""
    if "movies" in table.column_names:
        return table
    grouped = table.group_by(
        table.drop_columns(["movie_id", "rating"]).column_names, False
    )
    packed = grouped.aggregate([("movie_id", "list"), ("rating", "list")])
    return packed.rename_columns({"movie_id_list": "movies", "rating_list": "stars"})


def unpack_vectors(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the size of each packed vector, plus the flattened movies and ratings."""
    movies, ratings = (packed[name].combine_chunks() for name in ("movies", "stars"))
    counts = np.asarray(movies.value_lengths()).astype(np.int64)
    return counts, np.asarray(movies.flatten()), np.asarray(ratings.flatten())


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + size)``."""
    ends = sizes.cumsum()
    return np.arange(ends[-1] if len(ends) else 0) + (starts - ends + sizes).repeat(
        sizes
    )


def chunks(items: np.ndarray, costs: np.ndarray, budget: int) -> Iterator[np.ndarray]:
    """Split items into consecutive chunks that each cost about ``budget``."""
    if len(items):
        yield from np.split(
            items, np.flatnonzero(np.diff(costs.cumsum() // budget)) + 1
        )


def comparable(scores: np.ndarray) -> np.ndarray:
    """Quantize scores to units of 1e-9, exactly matching ``functions.scores.quantize_score``."""
    return np.floor(scores * SCORE_SCALE + 0.5)


def scaled_variance(
    size: np.ndarray | float, total: np.ndarray, sum_sq: np.ndarray
) -> np.ndarray:
    """Return ``size`` squared times the variance of zero-filled vectors, or NaN if constant."""
    scaled_var = size * sum_sq - total * total
    return np.where(
        scaled_var > ZERO_VARIANCE_TOLERANCE * size * sum_sq, scaled_var, np.nan
    )
