"""Elias-Fano encoding of non-decreasing integers, searchable without decompression.

Each value takes about ``2 + log2(largest / count)`` bits. The low bits are bit-packed. The high
bits are unary-coded: a 0 starts each bucket, followed by a 1 for each value in that bucket
(Elias, 1974; Fano, 1971).
"""

import numpy as np

from tastemesh.llm.numbering import sizes_to_offsets

# The low bits of a value must fit within one unaligned 64-bit load.
_MAX_LOW_BITS = 56

# Lookup table of the set bit positions in each byte value, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BIT_POSITIONS = np.argsort(1 - _BYTE_TO_BITS, axis=1, kind="stable").ravel()


def encode_monotone(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, sorted, non-negative array as bytes: header, low bits, high bits."""
    count, max_value = len(values), int(values[-1])
    width = min(max((max_value // count).bit_length() - 1, 0), _MAX_LOW_BITS)
    value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    low = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    high = np.zeros(count + (max_value >> width) + 2, bool)
    high[(values >> width) + np.arange(1, count + 1)] = True
    header = np.array([count, max_value, width], "<i8").view(np.uint8)
    low_bytes, high_bytes = (
        np.packbits(bits, bitorder="little") for bits in (low, high)
    )
    return np.concatenate([header, low_bytes, np.zeros(8, np.uint8), high_bytes])


class MonotoneSequence:
    """Zero-copy view of an Elias-Fano encoded sequence that supports vectorized lookups."""

    def __init__(self, encoded: np.ndarray):
        self._count, self._largest, self._width = encoded[:24].view("<i8").tolist()
        low_bytes = (self._count * self._width + 7) // 8
        self._loads = np.ndarray(low_bytes + 1, "<i8", encoded, offset=24, strides=1)
        self._high = encoded[24 + low_bytes + 8 :]
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._high))
        self._zeros_before = 8 * np.arange(len(self._ones_before)) - self._ones_before

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        high = self._select(indices, self._ones_before, 0) - indices - 1
        return high << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high, low = np.divmod(np.minimum(targets, self._largest), 1 << self._width)
        left = self._select(high, self._zeros_before, 0xFF) - high
        bucket_end = self._select(high + 1, self._zeros_before, 0xFF) - high - 1
        right = bucket_end.copy()
        active = np.flatnonzero(left < bucket_end)
        while len(active):
            mid = (left[active] + right[active]) >> 1
            is_below = self._low(mid) < low[active]
            left[active[is_below]], right[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[left[active] < right[active]]
        exceeds_max = targets > self._largest
        is_exact = (left < bucket_end) & (self._low(left) == low) & ~exceeds_max
        return np.where(exceeds_max, self._count, left), is_exact

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._loads[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1
        )

    def _select(
        self, ranks: np.ndarray, prefix_counts: np.ndarray, xor_mask: int
    ) -> np.ndarray:
        """Locate the set bits with the given ranks in the high bits XORed with ``xor_mask``."""
        byte = prefix_counts.searchsorted(ranks, "right") - 1
        return (
            8 * byte
            + _SET_BIT_POSITIONS[
                (self._high[byte] ^ xor_mask) * np.intp(8) + ranks - prefix_counts[byte]
            ]
        )
