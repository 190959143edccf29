"""Match users to targets with few ratings by indexing subsets of their shared movies.

A dot product is bounded by the product of both vectors' norms over the shared movies. Every subset
of a target's movies is therefore indexed once, and each user's subsets are looked up in that index.
A user is paired with the targets containing a subset only if their relative norm on it is large
enough. The number of lookups per user does not depend on how many targets share a subset.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from tastemesh.kernels import arrays

# Batch sizes for generating subsets and for enumerating matches.
_STEPS = 1 << 16
_MATCHES_PER_BATCH = 1 << 17

# Relative norms are scaled up by this factor so that float32 rounding never prunes a valid user.
_TOLERANCE_FACTOR = 1 + 1e-5


class _SubsetLevel(NamedTuple):
    """Subsets of one size, each with its ``last`` rating, key (``name``) and sum of squares."""

    last: np.ndarray
    name: np.ndarray
    squares: np.ndarray

    @classmethod
    def joined(cls, batches: list[Self]) -> Self:
        return cls._make(map(np.concatenate, zip(*batches)))

    def among(self, key_index: pd.Index) -> Self:
        """Keep the subsets found in ``key_index``, replacing each key with its index position."""
        positions = key_index.get_indexer(self.name)
        matched = np.flatnonzero(positions >= 0)
        return self._make(
            (self.last[matched], positions[matched], self.squares[matched])
        )


class _RatingLists:
    """Ratings sorted by owner, then by movie rank."""

    def __init__(
        self, owner: np.ndarray, movie: np.ndarray, stars: np.ndarray, ranks: np.ndarray
    ):
        order = np.argsort(owner * len(ranks) + ranks[movie])
        self.owner = owner[order].astype(np.int32)
        self._movie = ranks[movie[order]]
        self._squares = stars[order] ** 2
        self._num_movies = len(ranks)
        self._marks = _movie_bit_mask(self._movie)
        positions = np.arange(len(order))
        self.later = np.bincount(self.owner).cumsum()[self.owner] - positions - 1
        self.singles = _SubsetLevel(positions, self._movie, self._squares)

    def extend(
        self, level: _SubsetLevel, extension_masks: np.ndarray | None = None
    ) -> Iterator[_SubsetLevel]:
        """Extend each subset with every subsequent movie of its owner, yielding batches.

        If per-subset ``extension_masks`` are given, movies whose bit is not set are skipped.
        """
        remaining = self.later[level.last]
        for chunk in arrays.chunks(np.arange(len(remaining)), remaining, _STEPS):
            last = arrays.spans(level.last[chunk] + 1, remaining[chunk])
            parent = chunk.repeat(remaining[chunk])
            if extension_masks is not None:
                allowed_bits = extension_masks[level.name[chunk]].repeat(
                    remaining[chunk]
                )
                selected = np.flatnonzero(allowed_bits & self._marks[last] != 0)
                last, parent = last[selected], parent[selected]
            keys = level.name[parent] * self._num_movies + self._movie[last]
            yield _SubsetLevel(last, keys, level.squares[parent] + self._squares[last])


class Matches(NamedTuple):
    """Targets in ascending order, each with a range of ``users``. May contain duplicate pairs."""

    target: np.ndarray
    start: np.ndarray
    count: np.ndarray
    users: np.ndarray

    def pairs(self, targets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct (target, user) pairs, batching ``targets`` with similar match counts."""
        range_counts = np.bincount(self.target)
        totals = np.bincount(self.target, self.count).astype(np.int64)
        offsets = range_counts.cumsum() - range_counts
        size_buckets = np.frexp(totals[targets])[1] // 2
        for bucket in np.unique(size_buckets):
            bucket_targets = targets[size_buckets == bucket]
            for chunk in arrays.chunks(
                bucket_targets, totals[bucket_targets] + 8, _MATCHES_PER_BATCH
            ):
                rows = arrays.spans(offsets[chunk], range_counts[chunk])
                users = self.users[arrays.spans(self.start[rows], self.count[rows])]
                keys = np.sort(
                    _composite_sort_key(
                        self.target[rows].repeat(self.count[rows]), users
                    )
                )
                keys = keys[np.diff(keys, prepend=-1) > 0]
                yield keys >> 32, keys & 0xFFFFFFFF


class SubsetIndex:
    """Index of every non-empty subset of each target's movies, built from individual ratings."""

    def __init__(
        self, target: np.ndarray, movie: np.ndarray, stars: np.ndarray, num_movies: int
    ):
        # Build subsets starting from the rarest movie so that most users are pruned early.
        self._ranks = np.bincount(movie, minlength=num_movies).argsort().argsort()
        self._names = []
        self._sequels = []
        self._asked = []
        rating_lists = _RatingLists(target, movie, stars, self._ranks)
        level = rating_lists.singles
        while len(level.last):
            subset, unique_keys = pd.factorize(level.name)
            norms = np.sqrt(level.squares).astype(np.float32)
            self._names.append(pd.Index(unique_keys))
            self._asked.append(
                (rating_lists.owner[level.last], subset.astype(np.int32), norms)
            )
            level = _SubsetLevel.joined(
                list(rating_lists.extend(level._replace(name=subset)))
            )
            parent, added_movie = np.divmod(level.name, num_movies)
            self._sequels.append(np.zeros(len(unique_keys), np.int64))
            np.bitwise_or.at(self._sequels[-1], parent, _movie_bit_mask(added_movie))

    def match(
        self,
        ratings: tuple[np.ndarray, ...],
        user_norms: np.ndarray,
        thresholds: np.ndarray,
        budget: int,
    ) -> Matches | None:
        """Find all pairs whose dot product may exceed the target's threshold times the user's norm.

        ``ratings`` is a (user, movie, stars) tuple. Returns None if the number of lookups would
        exceed ``budget``, in which case the caller should fall back to another strategy.
        """
        rating_lists = _RatingLists(*ratings, self._ranks)
        thresholds = thresholds.astype(np.float32)
        batches, results, offset = [rating_lists.singles], [], 0
        for key_index, extension_masks, target_subsets in zip(
            self._names, self._sequels, self._asked
        ):
            target, subset, subset_norms = target_subsets
            level = _SubsetLevel.joined([batch.among(key_index) for batch in batches])
            budget -= rating_lists.later[level.last].sum()
            if budget < 0:
                return None
            user = rating_lists.owner[level.last]
            norm_ratios = (
                np.sqrt(level.squares) / user_norms[user] * _TOLERANCE_FACTOR
            ).astype(np.float32)
            max_ratios = np.zeros(len(key_index), np.float32)
            np.maximum.at(max_ratios, level.name, norm_ratios)
            feasible = np.flatnonzero(
                max_ratios.take(subset) * subset_norms > thresholds.take(target)
            )
            target = target[feasible]
            subset = subset[feasible]
            required_ratios = thresholds[target] / subset_norms[feasible]

            min_required = np.full(len(key_index), np.inf, np.float32)
            np.minimum.at(min_required, subset, required_ratios)
            candidates = np.flatnonzero(norm_ratios >= min_required[level.name])
            sort_keys = _composite_sort_key(
                level.name[candidates], norm_ratios[candidates]
            )
            order = sort_keys.argsort()
            start = sort_keys[order].searchsorted(
                _composite_sort_key(subset, required_ratios)
            )
            end = np.bincount(
                level.name[candidates], minlength=len(key_index)
            ).cumsum()[subset]
            results.append(
                (target, start + offset, end - start, user[candidates[order]])
            )
            batches, offset = rating_lists.extend(level, extension_masks), offset + len(
                candidates
            )
            if not len(user):
                break
        target, start, count, users = map(np.concatenate, zip(*results))
        order = target.argsort(kind="stable")
        return Matches(target[order], start[order], count[order], users)


def _movie_bit_mask(movie: np.ndarray) -> np.ndarray:
    """Hash each movie to one bit of a 64-bit mask."""
    return np.int64(1) << (movie & 63)


def _composite_sort_key(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack two values into one sort key. ``low`` must be a non-negative 32-bit integer or float."""
    return high.astype(np.int64) << 32 | low.view(np.int32)
