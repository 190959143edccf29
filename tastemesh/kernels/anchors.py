"""Target-user similarity search with per-target thresholds, indexed by rarest shared movie.

Each vector's ratings are sorted by movie frequency, rarest first. A suffix is one rating plus all
later ones in its vector. The anchor of a target-user pair is their rarest shared movie: the
suffixes starting there determine the whole dot product, and their norms give an upper bound on it.
Rare anchors have few raters, while common anchors have suffix norms small enough to prune, so each
target suffix is compared with few user suffixes. Candidates are filtered using weights quantized
to small integers, rounded up, and only the pairs that pass are scored exactly.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tastemesh.kernels import arrays

# Maximum number of an anchor's raters multiplied in one block.
_BLOCK = 512

# Quantization scales for the maximum user weight and for the sum of a target suffix.
_USER_BUCKETS = 100
_TARGET_BUCKETS = 500

# Ratings per batch, and the memory cost of a target rating relative to a user rating.
_RATINGS = 1 << 17
_TARGET_COST = 6

# Number of block weight rows per multiplication.
_ROWS = 384

# Size of the hash table used for row lookups. Collisions only add false-positive candidates.
_SLOTS = 1 << 20

# Table size over the golden ratio, which spreads offsets evenly for any number of blocks.
_BLOCK_STRIDE = 648_055

# Widen bounds by this factor so that float32 rounding cannot cause false negatives.
_TOLERANCE_FACTOR = 1 + 1e-5


class _Suffixes:
    """Ratings sorted by owner and ascending movie frequency, each with its suffix ``size``."""

    def __init__(self, ratings: tuple[np.ndarray, ...], ranks: np.ndarray):
        owner, movie, values = ratings
        keys = owner << 32 | ranks[movie]
        order = keys.argsort(kind="stable")
        self.keys, self.stars = keys[order], values[order]
        self.owner, self.rank = self.keys >> 32, self.keys.astype(np.int32)
        self.counts = np.bincount(self.owner)
        self.size = (self.counts.cumsum()[self.owner] - np.arange(len(order))).astype(
            np.int32
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-rating values over each suffix, padded upwards to cover rounding error."""
        prefix_sums = np.append(0, values).cumsum()
        ends = np.arange(len(values)) + self.size
        return (
            prefix_sums[ends]
            - prefix_sums[:-1]
            + self.size.max() * np.spacing(prefix_sums[-1])
        )


class _Blocks(NamedTuple):
    """Per-block ranges of an anchor's ``raters`` and the target suffixes (``askers``) to match."""

    first_rater: np.ndarray
    raters: np.ndarray
    first_asker: np.ndarray
    askers: np.ndarray


class AnchorIndex:
    """Suffix index over target and user ratings, both given as (owner, movie, rating) arrays.

    A pair qualifies if its dot product divided by both norms exceeds the target's threshold.
    ``thresholds`` may be raised in place while iterating over the pairs.
    """

    def __init__(
        self,
        targets: tuple[np.ndarray, ...],
        users: tuple[np.ndarray, ...],
        target_norms: np.ndarray,
        user_norms: np.ndarray,
        thresholds: np.ndarray,
    ):
        ranks = (
            np.bincount(users[1], minlength=targets[1].max() + 1).argsort().argsort()
        )
        self._own, self._users = target, user = _Suffixes(targets, ranks), _Suffixes(
            users, ranks
        )
        norms = (user_norms / _TOLERANCE_FACTOR)[user.owner]
        min_dots = thresholds * target_norms
        step = (user.stars / norms).max() * _TOLERANCE_FACTOR / _USER_BUCKETS
        self._weights = np.ceil(user.stars / norms / step).astype(np.uint8)
        self._floors = thresholds
        self._full_products = target_norms / step
        self._totals = target.sums(target.stars)
        self._table = np.zeros(_SLOTS, np.int32)

        queries = np.flatnonzero(
            self._totals * (step * _USER_BUCKETS) > min_dots[target.owner]
        )
        min_norms = min_dots[target.owner[queries]] / np.sqrt(
            target.sums(target.stars**2)[queries]
        )
        anchor_min_norms = np.full(len(ranks), np.inf)
        np.minimum.at(anchor_min_norms, target.rank[queries], min_norms)
        suffix_norms = np.sqrt(user.sums(user.stars**2)) / norms
        raters = np.flatnonzero(suffix_norms >= anchor_min_norms[user.rank])
        self._askers, query_keys = _sort_by_anchor_and_strength(
            queries, target.rank[queries], min_norms
        )
        self._raters, rater_keys = _sort_by_anchor_and_strength(
            raters, user.rank[raters], suffix_norms[raters]
        )
        self._blocks = _blocks(query_keys, rater_keys)

    def pairs(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (target, user, dot product) for qualifying pairs, each batch sorted by target."""
        blocks, candidates, count = self._blocks, [], 0
        costs = _range_sums(
            self._users.size[self._raters], blocks.first_rater, blocks.raters
        )
        query_costs = _range_sums(
            self._own.size[self._askers], blocks.first_asker, blocks.askers
        )
        for chunk in arrays.chunks(
            np.arange(len(costs)), costs + _TARGET_COST * query_costs, _RATINGS
        ):
            for queries, raters in self._multiply(
                blocks._make(column[chunk] for column in blocks)
            ):
                candidates.append(raters << 32 | queries)
                count += len(queries)
                if count >= _RATINGS:
                    yield from self._score(candidates)
                    candidates, count = [], 0
        if count:
            yield from self._score(candidates)

    def _multiply(self, blocks: _Blocks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the target and user suffixes whose quantized dot product exceeds the threshold."""
        targets = self._own
        queries = self._askers[arrays.spans(blocks.first_asker, blocks.askers)]
        by_size = targets.size[queries].argsort(kind="stable")
        queries = queries[by_size]
        block = _segment_ids(blocks.askers)[by_size]
        sizes = targets.size[queries]
        scale = _TARGET_BUCKETS / self._totals[queries]
        target_idx = arrays.spans(queries, sizes)
        offsets = np.append(0, sizes).cumsum()
        dtype = np.min_scalar_type(_USER_BUCKETS * (_TARGET_BUCKETS + int(sizes[-1])))
        target_weights = np.ceil(
            targets.stars[target_idx] * scale.repeat(sizes)
        ).astype(dtype)
        min_dots = (
            self._floors[targets.owner[queries]]
            * self._full_products[targets.owner[queries]]
            * scale
        )
        min_dots = np.minimum(min_dots, _USER_BUCKETS * _TARGET_BUCKETS).astype(dtype)[
            :, None
        ]
        weights, rows = self._rows(
            blocks, _assign_slots(block, sizes, targets.rank[target_idx]), dtype
        )

        splits = np.flatnonzero(
            np.diff(sizes + offsets[1:] // _ROWS, prepend=0, append=0)
        ).tolist()
        for start, end in zip(splits, splits[1:]):
            batch = slice(offsets[start], offsets[end])
            shape = (end - start, -1)
            user_weights = weights.take(rows[batch].reshape(shape), axis=0)
            products = np.einsum(
                "tm,tmu->tu", target_weights[batch].reshape(shape), user_weights
            )
            (cells,) = (products > min_dots[start:end]).ravel().nonzero()
            if len(cells):
                query, position = np.divmod(cells + start * _BLOCK, _BLOCK)
                in_bounds = position < blocks.raters[block[query]]
                query = query[in_bounds]
                position = position[in_bounds]
                yield queries[query], self._raters[
                    blocks.first_rater[block[query]] + position
                ]

    def _rows(
        self, blocks: _Blocks, slots: np.ndarray, dtype: np.dtype
    ) -> tuple[np.ndarray, ...]:
        """Return a user weight matrix with a row per (block, movie) slot, and each slot's row.

        Row 0 collects the movies that are not in ``slots``.
        """
        users = self._users
        table = self._table
        indices = np.arange(len(slots))
        table[slots] = indices
        unique_slots = slots[table[slots] == indices]
        table[unique_slots] = np.arange(len(unique_slots)) + 1

        rater_idx = arrays.spans(blocks.first_rater, blocks.raters)
        block = _segment_ids(blocks.raters)
        raters = self._raters[rater_idx]
        position = rater_idx - blocks.first_rater[block]
        sizes = users.size[raters]
        user_idx = arrays.spans(raters, sizes)
        cells = (
            table.take(_assign_slots(block, sizes, users.rank.take(user_idx))) * _BLOCK
        )
        weights = np.zeros((len(unique_slots) + 1) * _BLOCK, dtype)
        np.maximum.at(
            weights,
            cells + position.repeat(sizes),
            self._weights.take(user_idx).astype(dtype),
        )
        rows, table[unique_slots] = table[slots], 0
        return weights.reshape(-1, _BLOCK), rows

    def _score(self, candidates: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield exact dot products for candidates, batching targets with similar pair counts."""
        suffix_pairs = np.sort(np.concatenate(candidates))
        costs = self._own.counts[self._own.owner[suffix_pairs & 0xFFFFFFFF]]
        results = map(self._dots, arrays.chunks(suffix_pairs, costs, _RATINGS))
        target, user, dots = map(np.concatenate, zip(*results))
        order = target.argsort()
        size_buckets = np.frexp(np.bincount(target))[1][target[order]] // 3
        for bucket in np.flatnonzero(np.bincount(size_buckets)):
            indices = order[size_buckets == bucket]
            for batch in np.array_split(indices, len(indices) * 8 // _RATINGS + 1):
                yield target[batch], user[batch], dots[batch]

    def _dots(self, suffix_pairs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (target, user, dot product), skipping pairs that belong to a rarer anchor."""
        targets = self._own
        users = self._users
        query = suffix_pairs & 0xFFFFFFFF
        target = targets.owner[query]
        user = users.owner[suffix_pairs >> 32]
        counts = targets.counts[target]
        target_idx = arrays.spans(query + targets.size[query] - counts, counts)
        pair = _segment_ids(counts)
        keys = user[pair] << 32 | targets.rank[target_idx]
        user_idx = users.keys.searchsorted(keys)
        matches = np.flatnonzero(users.keys.take(user_idx, mode="clip") == keys)
        target_idx = target_idx[matches]
        user_idx = user_idx[matches]
        pair = pair[matches]
        dots = np.bincount(
            pair, targets.stars[target_idx] * users.stars[user_idx], len(query)
        )
        is_anchor = np.bincount(pair, target_idx < query[pair], len(query)) == 0
        return target[is_anchor], user[is_anchor], dots[is_anchor]


def _sort_by_anchor_and_strength(
    suffixes: np.ndarray, anchors: np.ndarray, norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by anchor and relative norm, and return them with their composite sort keys."""
    keys = anchors.astype(np.int64) << 32 | norms.astype(np.float32).view(np.int32)
    order = keys.argsort()
    return suffixes[order], keys[order]


def _blocks(query_keys: np.ndarray, rater_keys: np.ndarray) -> _Blocks:
    """Split each anchor's raters into blocks.

    A target suffix only queries blocks whose largest suffix norm reaches its required minimum.
    """
    rater_counts = np.bincount(rater_keys >> 32)
    block_counts = -(-rater_counts // _BLOCK)
    ends = rater_counts.cumsum()
    anchor = _segment_ids(block_counts)
    end = ends[anchor] - _BLOCK * arrays.spans(
        np.zeros_like(block_counts), block_counts
    )
    start = np.maximum(end - _BLOCK, (ends - rater_counts)[anchor])
    query_start = query_keys.searchsorted(anchor << 32)
    query_counts = query_keys.searchsorted(rater_keys[end - 1], "right") - query_start
    return _Blocks(start, end - start, query_start, query_counts)


def _assign_slots(
    block: np.ndarray, sizes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Hash the movies of each suffix to lookup table slots, given the suffix's block."""
    return ((block * _BLOCK_STRIDE).repeat(sizes) + ranks) & (_SLOTS - 1)


def _segment_ids(sizes: np.ndarray) -> np.ndarray:
    return np.arange(len(sizes)).repeat(sizes)


def _range_sums(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    prefix_sums = np.append(0, values).cumsum()
    return prefix_sums[starts + sizes] - prefix_sums[starts]
