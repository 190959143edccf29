"""Bottom-k sketches of word shingle sets, with estimated and exact Jaccard similarity.

Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than the
shingle width yields a single shingle of all its words, and a text without words yields none.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tastemesh.kernels.arrays import spans
from tastemesh.llm.corpus import Columns
from tastemesh.llm.numbering import (
    sizes_to_offsets,
    distinct,
    distinct_pairs,
    number_pairs,
    is_run_start,
    offsets_to_run_ids,
    splitmix64_hash,
)
from tastemesh.llm.words import WHITE_SPACE, hash_words, tokenize_texts

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_ESTIMATES_PER_BATCH = 4096


def sketch_texts(texts: pa.Array, width: int, k: int) -> Columns:
    """Return the size, 128-bit digest and ``k`` smallest hashes of each text's shingle set."""
    vocabulary, ids, offsets = tokenize_texts(texts, WHITE_SPACE)
    word_hashes = hash_words(vocabulary).view(np.uint64)[ids]
    keys, offsets = _compute_shingle_keys(
        word_hashes, offsets, width, lambda acc, word: splitmix64_hash(acc) + word
    )
    hashes = (splitmix64_hash(keys) >> 1).view(np.int64)
    hash_sets = [distinct(hashes[start:end]) for start, end in pairwise(offsets)]
    sizes = np.array([len(hash_set) for hash_set in hash_sets])
    bottom_k = np.concatenate([hash_set[:k] for hash_set in hash_sets])
    sketches = pa.ListArray.from_arrays(
        sizes_to_offsets(np.minimum(sizes, k)), bottom_k
    )
    return sizes, [xxhash.xxh3_128_digest(hash_set) for hash_set in hash_sets], sketches


def estimate_test(sketches: pa.Array, k: int, floor: float) -> PairPredicate:
    """Build a predicate for pairs whose estimated Jaccard similarity is at least ``floor``.

    The estimate is the fraction of the union's ``k`` smallest hashes that occur in both sets.
    """
    sizes = pc.list_value_length(sketches).to_numpy()
    padded = pc.list_slice(sketches, 0, k, return_fixed_size_list=True)
    values = padded.flatten().to_numpy(zero_copy_only=False).reshape(-1, k)

    def check_batch(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merged = np.sort(np.hstack([values[left], values[right]]))
        is_duplicate = merged[:, 1:] == merged[:, :-1]
        duplicate_counts = is_duplicate.cumsum(1, dtype=np.int16)
        in_bottom_k = np.arange(2, 2 * k + 1, dtype=np.int16) - duplicate_counts <= k
        union_sizes = np.minimum(
            sizes[left] + sizes[right] - duplicate_counts[:, -1], k
        )
        return (is_duplicate & in_bottom_k).sum(1) >= floor * union_sizes

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        splits = range(_ESTIMATES_PER_BATCH, len(left), _ESTIMATES_PER_BATCH)
        return np.concatenate(
            list(map(check_batch, np.split(left, splits), np.split(right, splits)))
        )

    return is_similar


def jaccard_test(texts: pa.Array, width: int, percent: int) -> PairPredicate:
    """Build a predicate for pairs whose exact Jaccard similarity is at least ``percent`` percent.

    Shingles are assigned unique ids here rather than hashed.
    """
    _, ids, offsets = tokenize_texts(texts, WHITE_SPACE)
    shingle_ids, offsets = _compute_shingle_keys(ids + 1, offsets, width, number_pairs)
    text_indices, shingles = distinct_pairs(offsets_to_run_ids(offsets), shingle_ids)
    sizes = np.bincount(text_indices, minlength=len(texts))
    starts = sizes_to_offsets(sizes)
    in_left = np.zeros(shingles.max(initial=0) + 1, bool)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.zeros(len(left), np.int64)
        for start, end in pairwise([*np.flatnonzero(is_run_start(left)), len(left)]):
            left_shingles = shingles[starts[left[start]] : starts[left[start] + 1]]
            candidates = right[start:end]
            in_left[left_shingles] = True
            in_both = in_left[shingles[spans(starts[candidates], sizes[candidates])]]
            overlap[start:end] = np.diff(
                sizes_to_offsets(in_both)[sizes_to_offsets(sizes[candidates])]
            )
            in_left[left_shingles] = False
        return (overlap > 0) & (
            100 * overlap >= percent * (sizes[left] + sizes[right] - overlap)
        )

    return is_similar


def _compute_shingle_keys(
    words: np.ndarray,
    offsets: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return one key per shingle and each text's key offsets. Word 0 is reserved for padding."""
    lengths = np.diff(offsets)
    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    padded = np.insert(words, offsets[1:].repeat(width - 1), 0)
    starts = spans(offsets[:-1] + (width - 1) * np.arange(len(lengths)), shingle_counts)
    keys = padded[starts]
    for shift in range(1, width):
        keys = combine(keys, padded[starts + shift])
    return keys, sizes_to_offsets(shingle_counts)
