"""Prefix filtering: match users to targets of any length on their two rarest shared movies.

Movies are ordered rarest first. If a target and a user share several, the first two form a pair
that both have, and all other shared movies follow it on both sides. The ratings of the pair and its
suffix therefore bound the dot product. Rare pairs match few users and common pairs have short
suffixes, so there are few candidates that cannot reach the similarity threshold. Matches on a
single shared movie are looked up separately.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from tastemesh.kernels import arrays

# Batch sizes for generating pairs, filtering matches and scoring target ratings.
_STEPS = 1 << 16
_MEETINGS = 1 << 16
_RATINGS = 1 << 17

# Maximum number of bits of a pair's hash used to index the prefilter table.
_TABLE_BITS = 21

# Tolerance factor applied to weights, so that float32 rounding never prunes a valid candidate.
_SLACK = 1 + 1e-4

# Odd multipliers that hash the first and second movie of a pair to 32 bits.
_HASHES = 0x9E3779B1, 0x85EBCA6B


class _RatingPairs(NamedTuple):
    """Pairs of ratings by the same owner. ``strength`` is the norm of a pair and its suffix.

    ``name`` is a 31-bit hash of the two movies. Hash collisions only add extra candidates.
    """

    first: np.ndarray
    second: np.ndarray
    name: np.ndarray
    strength: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterator[Self]) -> Self:
        empty = *np.empty((3, 0), np.int32), np.empty(0, np.float32)
        columns = zip(empty, *chunks)
        return cls._make(
            np.concatenate(parts, dtype=parts[0].dtype) for parts in columns
        )

    def at(self, indices: np.ndarray) -> Self:
        return self._make(column.take(indices) for column in self)


class _MatchRanges(NamedTuple):
    """Matched indices (``met``), each with its range of the other side's entries in ``order``."""

    met: np.ndarray
    start: np.ndarray
    count: np.ndarray
    order: np.ndarray


class _RatingLists:
    """Ratings sorted by owner and then rarest movie first, each with statistics of its suffix.

    ``marks`` holds two 64-bit sketches of the movies in the suffix, and ``hidden`` counts the bit
    collisions in each sketch.
    """

    def __init__(self, owner: np.ndarray, rank: np.ndarray, weight: np.ndarray):
        order = np.argsort(owner << 32 | rank)
        self.owner = owner[order]
        self.rank = rank[order]
        weight = weight[order]
        self.weight = weight.astype(np.float32)
        self.later = (
            np.bincount(self.owner).cumsum()[self.owner] - np.arange(len(order)) - 1
        )
        bits = np.uint64(1) << np.stack([self.rank % 64, self.rank % 61]).astype(
            np.uint64
        )
        total, squares, max_weight = np.zeros((3, len(order)))
        self.marks, idx = np.zeros_like(bits), np.flatnonzero(self.later == 0)
        while len(next_idx := idx[self.later[idx - 1] > 0]):
            idx, added = next_idx - 1, weight[next_idx]
            total[idx], squares[idx] = (
                total[next_idx] + added,
                squares[next_idx] + added**2,
            )
            max_weight[idx] = np.maximum(max_weight[next_idx], added)
            for sketch, movie_bits in zip(self.marks, bits):
                sketch[idx] = sketch[next_idx] | movie_bits[next_idx]
        self.total, self.squares, self.top = np.float32([total, squares, max_weight])
        self.hidden = (self.later - np.bitwise_count(self.marks)).astype(np.float32)

    def pairs(self) -> Iterator[_RatingPairs]:
        """Yield all pairs of ratings with the same owner, in chunks."""
        hash1, hash2 = (
            self.rank.astype(np.uint32) * np.uint32(factor) for factor in _HASHES
        )
        squares = self.weight**2
        suffix_squares = squares + self.squares
        for chunk in arrays.chunks(
            np.arange(len(self.rank), dtype=np.int32), self.later, _STEPS
        ):
            counts = self.later[chunk]
            second = arrays.spans(chunk + 1, counts)
            pair_hash = (hash1[chunk].repeat(counts) + hash2[second] >> 1).view(
                np.int32
            )
            norm = np.sqrt(squares[chunk].repeat(counts) + suffix_squares[second])
            yield _RatingPairs(
                chunk.repeat(counts), second.astype(np.int32), pair_hash, norm
            )


class PrefixIndex:
    """An index of each target's movie pairs. ``movie_counts`` gives the frequency of each movie."""

    def __init__(self, ratings: tuple[np.ndarray, ...], movie_counts: np.ndarray):
        target, movie, stars = ratings
        self._ranks = movie_counts.argsort().argsort()
        self._totals = np.bincount(target, stars)
        self._own = targets = _RatingLists(target, self._ranks[movie], stars)
        pairs = _RatingPairs.joined(targets.pairs())
        target = targets.owner.astype(np.int32)[pairs.first]
        stars = (
            targets.weight[pairs.first] + (targets.weight + targets.total)[pairs.second]
        )
        by_hash = _fast_argsort(pairs.name)
        self._by_movie = _fast_argsort(targets.rank)
        self._pairs = pairs.at(by_hash)
        self._target = target[by_hash]
        self._stars = stars[by_hash]

    def meet(
        self,
        ratings: tuple[np.ndarray, ...],
        norms: np.ndarray,
        min_dot: np.ndarray,
        budget: int,
    ) -> "Meetings | None":
        """Find all pairs whose dot product may exceed the target's ``min_dot`` times the user's norm.

        ``ratings`` holds user, movie and stars. Returns None if the users need more pair lookups
        than ``budget`` allows, in which case the caller should use another search strategy.
        """
        user, movie, stars = ratings
        targets = self._own
        min_dot = min_dot.astype(np.float32)
        rank = self._ranks[movie]
        weight = stars / norms[user] * _SLACK
        min_stars = min_dot / float(weight.max())
        is_feasible = self._totals > min_stars[: len(self._totals)]
        is_relevant = (
            np.bincount(targets.rank, is_feasible[targets.owner], len(self._ranks)) > 0
        )
        relevant = np.flatnonzero(is_relevant[rank])
        if (np.bincount(user[relevant]) ** 2).sum() // 2 > budget:
            return None
        users = _RatingLists(user[relevant], rank[relevant], weight[relevant])

        single_idx = self._by_movie[
            (targets.weight > min_stars[targets.owner])[self._by_movie]
        ]
        min_norms = min_dot[targets.owner[single_idx]] / targets.weight[single_idx]
        singles = _find_match_ranges(
            targets.rank[single_idx], min_norms, users.rank, users.weight
        )
        singles = singles._replace(met=single_idx[singles.met])

        pair_idx = np.flatnonzero(self._stars > min_stars.take(self._target))
        min_norms = (
            min_dot.take(self._target[pair_idx]) / self._pairs.strength[pair_idx]
        )
        pairs, user_pairs = _look_up(self._pairs.name[pair_idx], min_norms, users)
        join_sides = self._pairs.at(pair_idx[pairs.met]), user_pairs.at(pairs.order)
        return Meetings(targets, users, min_dot, singles, pairs, join_sides)


class Meetings:
    """Prefix index matches: a range of candidate users for each target movie and movie pair."""

    def __init__(
        self,
        targets: _RatingLists,
        users: _RatingLists,
        min_dot: np.ndarray,
        singles: _MatchRanges,
        pairs: _MatchRanges,
        join_sides: tuple[_RatingPairs, _RatingPairs],
    ):
        self._own = targets
        self._users = users
        self._needed = min_dot
        self._singles = singles
        self._single_target = targets.owner[singles.met]
        self._single_users = users.owner[singles.order]
        by_target = _fast_argsort(join_sides[0].first)
        self._mine = join_sides[0].at(by_target)
        self._theirs = join_sides[1]
        self._start = pairs.start[by_target]
        self._count = pairs.count[by_target]
        self._target = targets.owner[self._mine.first]
        self._top_weight = users.weight.max(initial=0)
        self._their_marks = users.marks[0][self._theirs.second]
        self.by_single = np.bincount(self._single_target, singles.count, len(min_dot))
        self.by_pair = np.bincount(self._target, self._count, len(min_dot))

    def pairs(self, target_idx: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the given targets' distinct candidates, grouping targets by similar candidate count."""
        costs = (self.by_single + self.by_pair)[target_idx] + 8
        by_target = _fast_argsort(self._single_target)
        sorted_targets = self._single_target[by_target]
        sizes = np.bincount(self._own.owner)
        for chunk in arrays.chunks(target_idx, costs, 8 * _MEETINGS):
            rows = by_target[_find_matching_rows(sorted_targets, chunk)]
            counts = self._singles.count[rows]
            users = self._single_users[arrays.spans(self._singles.start[rows], counts)]
            keys = [self._single_target[rows].repeat(counts) << 32 | users]
            rows = _find_matching_rows(self._target, chunk)
            keys += map(self._sift, arrays.chunks(rows, self._count[rows], _MEETINGS))
            keys = np.sort(np.concatenate(keys))
            keys = keys[np.diff(keys, prepend=-1) > 0]
            buckets = np.frexp(np.bincount(keys >> 32))[1][keys >> 32] // 3
            for bucket in np.flatnonzero(np.bincount(buckets)):
                bucket_keys = keys[buckets == bucket]
                for batch in arrays.chunks(
                    bucket_keys, sizes[bucket_keys >> 32], _RATINGS
                ):
                    yield batch >> 32, batch & 0xFFFFFFFF

    def _sift(self, pair_idx: np.ndarray) -> np.ndarray:
        """Return packed target-user keys for matches whose suffix overlap may reach the threshold."""
        targets = self._own
        users = self._users
        counts = self._count[pair_idx]
        first = self._mine.first[pair_idx]
        second = self._mine.second[pair_idx].astype(np.int64)
        min_dot = self._needed[self._target[pair_idx]]
        deficit = (
            min_dot
            - (targets.weight[first] + targets.weight[second]) * self._top_weight
        )
        user_pair = arrays.spans(self._start[pair_idx], counts)
        may_overlap = (
            targets.marks[0][second].repeat(counts) & self._their_marks[user_pair] != 0
        )
        valid = np.flatnonzero(may_overlap | (deficit < 0).repeat(counts))
        row = np.arange(len(pair_idx)).repeat(counts)[valid]
        user_pair = user_pair[valid]

        target_pos = second[row]
        user_pos = self._theirs.second[user_pair].astype(np.int64)
        deficit = (
            min_dot[row]
            - targets.weight[first][row] * users.weight[self._theirs.first[user_pair]]
        )
        deficit -= targets.weight[target_pos] * users.weight[user_pos]
        for sketch in range(2):
            overlap = np.bitwise_count(
                targets.marks[sketch][target_pos] & users.marks[sketch][user_pos]
            )
            collisions = np.minimum(
                targets.hidden[sketch][target_pos], users.hidden[sketch][user_pos]
            )
            valid = np.flatnonzero(
                (overlap + collisions) * targets.top[target_pos] * users.top[user_pos]
                > deficit
            )
            target_pos = target_pos[valid]
            user_pos = user_pos[valid]
            deficit = deficit[valid]
        return targets.owner[target_pos] << 32 | users.owner[user_pos]


def _look_up(
    names: np.ndarray, min_norms: np.ndarray, users: _RatingLists
) -> tuple[_MatchRanges, _RatingPairs]:
    """Find the user rating pairs that match each hash in ``names`` and reach its minimum norm.

    A prefilter table on the leading hash bits drops most entries on both sides before sorting.
    """
    bits = min((2 * len(names)).bit_length(), _TABLE_BITS)
    slots = (names >> 31 - bits).astype(np.int64)
    table = np.full(1 << bits, np.inf, np.float32)
    np.minimum.at(table, slots, min_norms)
    user_pairs = _RatingPairs.joined(
        chunk.at(np.flatnonzero(chunk.strength >= table.take(chunk.name >> 31 - bits)))
        for chunk in users.pairs()
    )
    table.fill(-1)
    np.maximum.at(table, user_pairs.name >> 31 - bits, user_pairs.strength)
    hits = np.flatnonzero(table[slots] >= min_norms)
    ranges = _find_match_ranges(
        names[hits], min_norms[hits], user_pairs.name, user_pairs.strength
    )
    return ranges._replace(met=hits[ranges.met]), user_pairs


def _find_match_ranges(
    names: np.ndarray,
    min_norms: np.ndarray,
    other_keys: np.ndarray,
    other_norms: np.ndarray,
) -> _MatchRanges:
    """Find the entries that match each join key in ``names`` and reach its minimum norm."""
    keys = other_keys.astype(np.int64) << 32 | other_norms.view(np.int32)
    names = names.astype(np.int64)
    order = keys.argsort()
    keys = keys[order]
    start = keys.searchsorted(names << 32 | min_norms.view(np.int32))
    join_keys = np.append(keys >> 32, -1)
    matched = np.flatnonzero(join_keys[start] == names)
    ends = np.flatnonzero(np.diff(join_keys)) + 1
    end = ends.repeat(np.diff(ends, prepend=0))[start[matched]]
    return _MatchRanges(matched, start[matched], end - start[matched], order)


def _fast_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort 31-bit integers. Several times faster than ``argsort``."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF


def _find_matching_rows(ascending: np.ndarray, values: np.ndarray) -> np.ndarray:
    starts = ascending.searchsorted(values)
    return arrays.spans(starts, ascending.searchsorted(values, "right") - starts)
