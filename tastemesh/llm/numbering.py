"""Array utilities for factorizing, grouping and hashing integers."""

import numpy as np
import pandas as pd


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.arange(len(offsets) - 1).repeat(np.diff(offsets))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than ``np.unique``'s hashing."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices. Values must be non-negative."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return pd.factorize(values, sort=True)[::-1]
    # Sorting values with their index packed into the low bits is several times faster than argsort.
    packed = np.sort(values << index_bits | np.arange(len(values)))
    sorted_values = packed >> index_bits
    inverse = np.empty(len(values), np.int64)
    is_start = is_run_start(sorted_values)
    inverse[packed & (1 << index_bits) - 1] = is_start.cumsum() - 1
    return sorted_values[is_start], inverse


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two columns of small non-negative integers."""
    stride = int(right.max(initial=0)) + 1
    return np.divmod(distinct(left.astype(np.int64) * stride + right), stride)


def number_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Factorize pairs of small non-negative integers into 0-based ids. Equal pairs share an id."""
    return pd.factorize(
        left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    )[0]


def sum_by_key(keys: list[np.ndarray], values: np.ndarray) -> list[np.ndarray]:
    """Group by the key columns and return the distinct keys, followed by each group's sum.

    The first key column may hold any integers; the others must be non-negative and below 2 ** 36.
    """
    group_ids = pd.factorize(keys[0])[0]
    for key in keys[1:]:
        group_ids = number_pairs(group_ids, key)
    representative_idx = np.empty(group_ids.max(initial=-1) + 1, np.intp)
    representative_idx[group_ids] = np.arange(len(group_ids))
    sums = np.zeros(len(representative_idx), values.dtype)
    np.add.at(sums, group_ids, values)
    return [*(key[representative_idx] for key in keys), sums]


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_partition(values: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return the 0-based hash partition id of each value."""
    return (splitmix64_hash(values) % num_partitions).astype(np.int64)
