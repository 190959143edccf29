"""Exact k-nearest-neighbour search for a batch of targets within one shard of the user pool.

Similarity is the Pearson correlation, computed from ``size``, ``total`` and ``squares``. With a
size of 1 and totals of 0 it reduces to cosine similarity. In both cases it is at most the dot
product divided by the two norms (``lengths``).

Users are searched in slices of similar norm, in ascending order. Each target has a threshold
(``floor``): the similarity of its current k-th best user. To reach it, a user in the slice must
share a minimum number of movies with the target. Per-movie bitsets of raters find these users 64 at
a time, and only they are scored. Targets for which this prunes too few users fall back to a matrix
multiplication with the whole slice.

Bitsets have a small cost for every target-user pair. When many targets are short (have few
ratings), each user's movies are looked up in the ``subsets`` index instead, which returns only the
targets whose threshold the user may reach. In large batches, the ``prefixes`` index matches users
to targets of any length on their rarest shared movies.

Large batches of short targets with initial thresholds skip slicing and search the whole shard with
the ``anchors`` index.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tastemesh.functions.scores import SCORE_SCALE
from tastemesh.kernels import arrays
from tastemesh.kernels.anchors import AnchorIndex
from tastemesh.kernels.prefixes import Meetings, PrefixIndex
from tastemesh.kernels.subsets import Matches, SubsetIndex

RESULT = "target_id bigint, other_id bigint, similarity double"

# Slices start small and double in width up to the maximum, so that thresholds rise early.
_FIRST_SLICE = 256
_WIDEST_SLICE = 16384

# Targets with initial thresholds need no warm-up, so slices start at the shard size divided by this.
_FEWEST_SLICES = 12

# Maximum total bits in a slice's bitsets. Limits the slice width when there are very many movies.
_MOST_BITS = 1 << 28

# Movies rated by at least this fraction of a slice's users go into the dense matrix multiplication.
_COMMON_SHARE = 1 / 16

# Approximate cost of one lookup, in matrix product cells.
_LOOKUP_COST = 8

# Approximate cost of a matrix product in bitset intersections, and minimum cost of one intersection
# in matrix product cells.
_MOST_INTERSECTIONS = 48
_INTERSECTION_COST = 256

# A target is short if the shard has at least this many users per subset of its movies. Targets are
# indexed shortest first, up to the limit on total subsets.
_USERS_PER_SUBSET = 256
_MOST_SUBSETS = 1 << 21

# Approximate cost of one subset lookup, in intersected bitset words. A slice that exceeds the lookup
# limit falls back to bitsets, which bounds the memory used by its subsets.
_SUBSET_COST = 4
_MOST_SUBSET_LOOKUPS = 1 << 22

# Limits for the prefix index of movie pairs: the minimum number of targets that justifies it, the
# maximum total pairs indexed (shortest targets first), and the maximum pair lookups per slice.
_MANY_TARGETS = 2048
_MOST_PAIRS = 1 << 21
_MOST_PAIR_LOOKUPS = 1 << 22

# Approximate per-slice cost of each pair in the prefix index, in lookups.
_PAIR_COST = 8

# The anchor index is worthwhile while a target's rating is followed by at most this many on average.
_MEAN_TAIL = 10

# Number of dot products computed per chunk.
_CELLS = 1 << 20

# Tolerance factor that widens bounds, so that rounding errors never prune a valid candidate.
_SLACK = 1 + 1e-6

# A ranking key holds the comparable similarity in its high bits, and this value minus the user index
# in its low 32 bits.
_LAST_USER = 2**32 - 1


class _CandidatePairs(NamedTuple):
    """Target-user pairs with their dot products, sorted by target."""

    target: np.ndarray
    user: np.ndarray
    dot: np.ndarray


class _Ratings(NamedTuple):
    """Ratings of a chunk of targets or a slice of users. ``row`` is the owner's index within it."""

    row: np.ndarray
    movie: np.ndarray
    stars: np.ndarray


def nearest_in_tile(
    batch: pa.Table, shard: pa.Table, k: int, others_only: bool
) -> pa.Table:
    """Return each target's ``k`` most similar users, excluding those below its ``floor``.

    Each input row is a packed vector or a single rating. Users are unpacked one slice at a time.
    """
    if not batch.num_rows or not shard.num_rows:
        return _build_result_table(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        )
    shard = arrays.to_packed_vectors(shard)
    targets = _Targets(arrays.to_packed_vectors(batch), num_users=len(shard))
    pool = _UserPool(shard, smallest_size=targets.sizes.min())
    top_k = _TopNeighbours(targets.given_floors, k)
    has_floors = np.median(targets.given_floors) > 0
    is_large = len(targets.ids) >= _MANY_TARGETS
    has_short_tails = (targets.counts**2).sum() <= 2 * _MEAN_TAIL * targets.counts.sum()
    use_anchors = has_floors and is_large and has_short_tails
    search = (
        pool.by_anchors
        if use_anchors
        else partial(pool.by_slices, has_floors, is_large)
    )
    for target, user, dot in search(targets, top_k.floors):
        size = targets.sizes[target]
        totals = pool.totals[user]
        var_product = targets.spreads[target] * arrays.scaled_variance(
            size, totals, pool.squares[user]
        )
        similarity = (size * dot - targets.totals[target] * totals) / np.sqrt(
            var_product
        )
        valid = (arrays.comparable(similarity) > 0) & (
            similarity >= top_k.floors[target]
        )
        if others_only:
            valid &= pool.ids[user] != targets.ids[target]
        top_k.offer(target[valid], user[valid], similarity[valid])
    target_ids, user_ids = targets.ids, pool.ids
    # Free the subset index and the unpacked shard before allocating the result.
    targets = pool = search = None
    return top_k.winners(target_ids, user_ids)


class _UserPool:
    """A shard's users, indexed in id order."""

    def __init__(self, rows: pa.Table, smallest_size: float):
        by_id = np.argsort(np.asarray(rows["user_id"]))
        columns = arrays.columns(rows, "user_id", "total", "squares")
        self.ids, self.totals, self.squares = (column[by_id] for column in columns)
        self.lengths = np.sqrt(
            np.maximum(self.squares - self.totals**2 / smallest_size, 1e-30)
        )
        counts, self._movie_ids, self._stars = arrays.unpack_vectors(rows)
        self._counts = counts[by_id]
        self._starts = (counts.cumsum() - counts)[by_id]

    def by_anchors(
        self, targets: "_Targets", floors: np.ndarray
    ) -> Iterator[_CandidatePairs]:
        """Find every pair that may reach its target's threshold, searching all users at once."""
        ratings = self._ratings(np.arange(len(self.ids)), targets.movie_ids)
        if not len(ratings.row):
            return iter(())
        target_ratings = _Ratings(targets.owner, targets.movie, targets.stars)
        anchors = AnchorIndex(
            target_ratings, ratings, targets.lengths, self.lengths, floors
        )
        return map(_CandidatePairs._make, anchors.pairs())

    def by_slices(
        self, has_floors: bool, is_large: bool, targets: "_Targets", floors: np.ndarray
    ) -> Iterator[_CandidatePairs]:
        """Yield every pair that may reach its target's threshold, which can rise between slices."""
        use_prefixes = is_large and targets.is_paired.all()
        for user_slice in self.slices(targets.movie_ids, has_floors, use_prefixes):
            yield from user_slice.candidates(targets, floors)

    def slices(
        self, movie_ids: pd.Index, has_floors: bool, use_prefixes: bool
    ) -> Iterator["_Slice"]:
        """Yield slices of users in ascending norm order, with their ratings of the given movies.

        With ``use_prefixes``, the target index is scanned once per slice, so slices are as wide as
        the lookup limit allows.
        """
        by_norm = self.lengths.argsort(kind="stable")
        start = 0
        max_width = min(
            max(_MOST_BITS // (len(movie_ids) + 1), _FIRST_SLICE), 8 * _WIDEST_SLICE
        )
        lookups = (self._counts[by_norm] ** 2 // 2).cumsum()
        min_width = max(len(self.ids) // _FEWEST_SLICES * has_floors, _FIRST_SLICE)
        while start < len(self.ids):
            width = min(max(start, min_width), _WIDEST_SLICE)
            if use_prefixes:
                capacity = (
                    lookups.searchsorted(lookups[start] + _MOST_PAIR_LOOKUPS) - start
                )
                width = max(width, capacity if has_floors else min(capacity, start))
            members = by_norm[start : start + min(width, max_width)]
            start += len(members)
            ratings = self._ratings(members, movie_ids)
            if len(ratings.row):
                order = np.argsort(ratings.movie * len(members) + ratings.row)
                ratings = _Ratings._make(column[order] for column in ratings)
                yield _Slice(self, members, ratings, len(movie_ids))

    def _ratings(self, members: np.ndarray, movie_ids: pd.Index) -> _Ratings:
        rows = arrays.spans(self._starts[members], self._counts[members])
        rater = np.arange(len(members)).repeat(self._counts[members])
        movie = movie_ids.get_indexer(self._movie_ids[rows])
        matched = np.flatnonzero(movie >= 0)
        return _Ratings(rater[matched], movie[matched], self._stars[rows[matched]])


class _Targets:
    """The targets and their ratings, highest first. Ratings of zero-variance targets are dropped."""

    def __init__(self, rows: pa.Table, num_users: int):
        self.ids, self.sizes, self.totals, squares, self.given_floors = arrays.columns(
            rows, "target_id", "size", "total", "squares", "floor"
        )
        self.spreads = arrays.scaled_variance(self.sizes, self.totals, squares)
        self.lengths = np.sqrt(self.spreads / self.sizes)
        counts, movie_ids, stars = arrays.unpack_vectors(rows)
        owner = np.arange(len(counts)).repeat(counts)
        valid_idx = np.flatnonzero(self.spreads[owner] > 0)
        valid_idx = valid_idx[np.lexsort((-stars[valid_idx], owner[valid_idx]))]
        self.movie, self.movie_ids = pd.Index(movie_ids[valid_idx]).factorize()
        self.owner = owner[valid_idx]
        self.stars = stars[valid_idx]
        self.counts = np.bincount(self.owner, minlength=len(self.ids))
        self.starts = self.counts.cumsum() - self.counts
        self.precision = _select_lossless_dtype(self.stars, squares)

        # Running sum and norm of each target's stars, including the current rating.
        grouped = pd.DataFrame({"sum": self.stars, "squares": self.stars**2}).groupby(
            self.owner
        )
        self.sum_so_far = grouped["sum"].cumsum().to_numpy()
        self.length_so_far = np.sqrt(grouped["squares"].cumsum().to_numpy())

        by_count = self.counts.argsort(kind="stable")
        subsets = np.exp2(np.minimum(self.counts[by_count], 64))
        fits = (subsets * _USERS_PER_SUBSET <= num_users) & (
            subsets.cumsum() <= _MOST_SUBSETS
        )
        self.is_short = np.zeros(len(self.ids), bool)
        self.is_short[by_count[fits]] = True

        pair_counts = self.counts[by_count] * (self.counts[by_count] - 1) // 2
        self.is_paired = np.zeros(len(self.ids), bool)
        self.is_paired[by_count[pair_counts.cumsum() <= _MOST_PAIRS]] = True
        self.num_pairs = pair_counts[self.is_paired[by_count]].sum()

    @cached_property
    def prefixes(self) -> PrefixIndex:
        """The index of movie pairs for the targets flagged by ``is_paired``."""
        mask = self.is_paired[self.owner]
        ratings = _Ratings(self.owner[mask], self.movie[mask], self.stars[mask])
        return PrefixIndex(ratings, np.bincount(self.movie))

    @cached_property
    def subsets(self) -> SubsetIndex:
        """The index of movie subsets for the targets flagged by ``is_short``."""
        mask = self.is_short[self.owner]
        return SubsetIndex(
            self.owner[mask], self.movie[mask], self.stars[mask], len(self.movie_ids)
        )


class _RatingSubset:
    """A selection of the targets' ratings, indexed by target."""

    def __init__(self, targets: _Targets, rating_idx: np.ndarray, dtype: np.dtype):
        self._owner = targets.owner[rating_idx]
        self._movie = targets.movie[rating_idx]
        self._stars = targets.stars[rating_idx].astype(dtype)
        self.counts = np.bincount(self._owner, minlength=len(targets.ids))
        self._starts = self.counts.cumsum() - self.counts

    def of(self, chunk: np.ndarray) -> _Ratings:
        rating_idx = arrays.spans(self._starts[chunk], self.counts[chunk])
        row = np.arange(len(chunk)).repeat(self.counts[chunk])
        return _Ratings(row, self._movie[rating_idx], self._stars[rating_idx])

    def sum_per_target(self, movie_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._owner, movie_values[self._movie], len(self.counts))


class _TopNeighbours:
    """Each target's current top-k users, and the threshold that a new candidate must reach."""

    def __init__(self, initial_floors: np.ndarray, k: int):
        self.floors = _tie_inclusive_threshold(initial_floors)
        self._k = k
        self._keys = np.zeros((len(initial_floors), k), np.int64)
        self._values = np.zeros(self._keys.shape)

    def offer(
        self, target: np.ndarray, user: np.ndarray, similarity: np.ndarray
    ) -> None:
        """Merge new candidates into the top k. The input must be sorted by target."""
        starts = np.flatnonzero(np.diff(target, prepend=-1))
        updated = target[starts]
        counts = np.diff(starts, append=len(target))
        k = self._k
        keys = np.zeros((len(updated), counts.max(initial=0) + k), np.int64)
        values = np.zeros(keys.shape)
        keys[:, -k:], values[:, -k:] = self._keys[updated], self._values[updated]

        slots = np.arange(len(starts)).repeat(counts), np.arange(
            len(target)
        ) - starts.repeat(counts)
        keys[slots] = arrays.comparable(similarity).astype(np.int64) << 32 | (
            _LAST_USER - user
        )
        values[slots] = similarity

        # argpartition puts the k-th best in the first of the selected columns.
        top_idx = keys.argpartition(-k, axis=1)[:, -k:]
        self._keys[updated] = np.take_along_axis(keys, top_idx, axis=1)
        self._values[updated] = np.take_along_axis(values, top_idx, axis=1)
        new_floors = _tie_inclusive_threshold(self._values[updated, 0])
        self.floors[updated] = np.maximum(self.floors[updated], new_floors)

    def winners(self, target_ids: np.ndarray, user_ids: np.ndarray) -> pa.Table:
        """Return the target, user and similarity of every filled slot.

        This overwrites the internal state, so the instance cannot be reused.
        """
        filled = self._keys != 0
        self._keys = self._keys[filled].astype(np.uint32)
        self._values = self._values[filled]
        neighbour_ids = user_ids[_LAST_USER - self._keys]
        return _build_result_table(
            target_ids.repeat(filled.sum(axis=1)), neighbour_ids, self._values
        )


class _Slice:
    """Users of similar norm in ascending order, with each movie's raters as a list and a bitset."""

    def __init__(
        self, pool: _UserPool, members: np.ndarray, ratings: _Ratings, num_movies: int
    ):
        self._members = members
        self._width = len(members)
        self._lengths = pool.lengths[members]
        self._raters, self._movie, self._stars = ratings
        self._precision = _select_lossless_dtype(self._stars, pool.squares[members])
        self._counts = np.bincount(self._movie, minlength=num_movies)
        self._starts = self._counts.cumsum() - self._counts
        self._top_weight = (self._stars / self._lengths[self._raters]).max() * _SLACK
        self._top_norm = (np.sqrt(pool.squares[members]) / self._lengths).max() * _SLACK

        self._words = -(-self._width // 64)
        word = self._movie * self._words + (self._raters >> 6)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        self._bits = np.zeros((len(self._counts), self._words), np.uint64)
        self._bits.ravel()[word[starts]] = np.bitwise_or.reduceat(
            _bit_mask(self._raters), starts
        )
        self._first_of_word = np.empty(self._bits.size, np.int32)
        self._first_of_word[word[starts]] = starts

    def candidates(
        self, targets: _Targets, floors: np.ndarray
    ) -> Iterator[_CandidatePairs]:
        """Yield every target-user pair in this slice that may reach the target's threshold."""
        min_dot = floors * targets.lengths
        upper_bound = np.minimum(
            targets.sum_so_far * self._top_weight,
            targets.length_so_far * self._top_norm,
        )
        below_min = targets.owner[upper_bound <= min_dot.repeat(targets.counts)]
        min_overlap = np.bincount(below_min, minlength=len(min_dot)) + 1
        intersections = min_overlap * (targets.counts - min_overlap + 1)
        use_matmul = intersections > min(
            _MOST_INTERSECTIONS, self._width // _INTERSECTION_COST
        )
        if prefix_matches := self._meet(targets, min_dot, intersections):
            lookups = (
                prefix_matches.by_single * targets.counts + prefix_matches.by_pair / 2
            )
            use_matmul = np.where(
                targets.is_paired, lookups * _LOOKUP_COST > self._width, use_matmul
            )
            intersections[targets.is_paired] = 0
            for target, rater in prefix_matches.pairs(
                np.flatnonzero((lookups > 0) & ~use_matmul)
            ):
                yield self._hopeful(
                    target, rater, self._dots(targets, target, rater), min_dot
                )
        elif matches := self._match(targets, min_dot, intersections):
            lookups = (
                np.bincount(matches.target, matches.count, len(min_dot))
                * targets.counts
            )
            use_matmul = np.where(
                targets.is_short, lookups * _LOOKUP_COST > self._width, use_matmul
            )
            intersections[targets.is_short] = 0
            for target, rater in matches.pairs(
                np.flatnonzero((lookups > 0) & ~use_matmul)
            ):
                yield self._hopeful(
                    target, rater, self._dots(targets, target, rater), min_dot
                )
        bitset_targets = np.flatnonzero((intersections > 0) & ~use_matmul)
        for overlap in np.flatnonzero(np.bincount(min_overlap[bitset_targets])):
            group = bitset_targets[min_overlap[bitset_targets] == overlap]
            memory = np.full(len(group), 2 * (overlap + 2) * self._words)
            for chunk in arrays.chunks(group, memory, _CELLS):
                bits = self._sharing(
                    targets, chunk, overlap, min_dot[chunk] / self._top_weight
                )
                lookups = (
                    np.bitwise_count(bits).sum(axis=1, dtype=np.int32)
                    * targets.counts[chunk]
                )
                use_matmul[chunk] = lookups * _LOOKUP_COST > self._width
                bits[use_matmul[chunk]] = 0
                yield self._hopeful(*self._look_up(targets, chunk, bits), min_dot)
        if use_matmul.any():
            yield from self._multiply(targets, np.flatnonzero(use_matmul), min_dot)

    def _meet(
        self, targets: _Targets, min_dot: np.ndarray, intersections: np.ndarray
    ) -> Meetings | None:
        """Return prefix index candidates for the paired targets, or None if bitsets are cheaper."""
        intersections = np.minimum(
            intersections[targets.is_paired], _MOST_INTERSECTIONS
        )
        bitset_cost = intersections.sum() * self._words // _SUBSET_COST
        budget = min(bitset_cost - _PAIR_COST * targets.num_pairs, _MOST_PAIR_LOOKUPS)
        if budget <= 0 or np.count_nonzero(intersections) < _MANY_TARGETS:
            return None
        ratings = _Ratings(self._raters, self._movie, self._stars)
        return targets.prefixes.meet(ratings, self._lengths, min_dot, budget)

    def _match(
        self, targets: _Targets, min_dot: np.ndarray, intersections: np.ndarray
    ) -> Matches | None:
        """Return subset index candidates for the short targets, or None if bitsets are cheaper."""
        num_words = intersections[targets.is_short].sum() * self._words
        budget = min(num_words // _SUBSET_COST, _MOST_SUBSET_LOOKUPS)
        # A user's larger subsets need about as many lookups as their movie pairs.
        if (np.bincount(self._raters) ** 2).sum() > budget:
            return None
        ratings = _Ratings(self._raters, self._movie, self._stars)
        return targets.subsets.match(ratings, self._lengths, min_dot, budget)

    def _sharing(
        self, targets: _Targets, chunk: np.ndarray, shared: int, min_stars: np.ndarray
    ) -> np.ndarray:
        """Return a bitset per target of the users who rated at least ``shared`` of its movies.

        A match is ignored if the user has missed so many earlier movies that the target's stars on
        the shared movies cannot add up to ``min_stars``.
        """
        starts = targets.starts[chunk]
        counts = targets.counts[chunk]
        max_missed = targets.sum_so_far[starts + counts - 1] - min_stars
        matched = np.zeros((shared, len(chunk), self._words), np.uint64)
        for pos in range(counts.max()):
            rows = np.flatnonzero(counts > pos)
            for num_prior in reversed(range(min(pos + 1, shared))):
                rating_idx = starts[rows] + pos
                first_missed = starts[rows] + num_prior
                missed = targets.sum_so_far[rating_idx] - targets.stars[rating_idx]
                missed -= targets.sum_so_far[first_missed] - targets.stars[first_missed]
                feasible = (missed <= max_missed[rows]) & (
                    counts[rows] - pos >= shared - num_prior
                )
                rows = rows[feasible]
                if not len(rows):
                    break
                raters = self._bits.take(targets.movie[rating_idx[feasible]], axis=0)
                active = slice(None) if len(rows) == len(chunk) else rows
                if num_prior:
                    raters &= matched[num_prior - 1, active]
                matched[num_prior, active] |= raters
        return matched[-1]

    def _look_up(
        self, targets: _Targets, chunk: np.ndarray, bits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the target, rater and dot product for each set bit."""
        nonzero_words = np.flatnonzero(bits != 0)
        word_bytes = (
            bits.ravel()[nonzero_words].astype("<u8", copy=False).view(np.uint8)
        )
        set_bits = np.flatnonzero(
            np.unpackbits(word_bytes, bitorder="little").view(bool)
        )
        row, column = np.divmod(nonzero_words[set_bits >> 6], self._words)
        target = chunk[row]
        rater = column * 64 + (set_bits & 63)
        return target, rater, self._dots(targets, target, rater)

    def _dots(
        self, targets: _Targets, target: np.ndarray, rater: np.ndarray
    ) -> np.ndarray:
        """Compute the dot product of each target-rater pair."""
        counts = targets.counts[target]
        column = rater >> 6
        target_rows = arrays.spans(targets.starts[target], counts)
        pair = np.arange(len(target)).repeat(counts)
        word = targets.movie[target_rows] * self._words + column[pair]
        bit = _bit_mask(rater)[pair]
        raters = self._bits.ravel()[word]
        hits = np.flatnonzero(raters & bit != 0)
        user_rows = self._first_of_word[word[hits]] + np.bitwise_count(
            raters[hits] & (bit[hits] - 1)
        )
        products = targets.stars[target_rows[hits]] * self._stars[user_rows]
        return np.bincount(pair[hits], products, len(target))

    def _multiply(
        self, targets: _Targets, target_idx: np.ndarray, min_dot: np.ndarray
    ) -> Iterator[_CandidatePairs]:
        """Score the whole slice by matrix multiplication, for targets with many candidates."""
        dtype = np.promote_types(self._precision, targets.precision)
        user_stars = self._stars.astype(dtype)
        is_common = self._counts >= _COMMON_SHARE * self._width
        dense_row = is_common.cumsum() - 1
        in_dense = is_common[self._movie]
        dense = np.zeros((is_common.sum(), self._width), dtype)
        dense[dense_row[self._movie[in_dense]], self._raters[in_dense]] = user_stars[
            in_dense
        ]

        target_rows = arrays.spans(
            targets.starts[target_idx], targets.counts[target_idx]
        )
        common_mask = is_common[targets.movie[target_rows]]
        common = _RatingSubset(targets, target_rows[common_mask], dtype)
        rare = _RatingSubset(targets, target_rows[~common_mask], dtype)
        memory = (
            self._width + len(dense) + rare.sum_per_target(self._counts)[target_idx]
        )
        cutoff = (min_dot * self._lengths[0] / _SLACK).astype(dtype)
        dots = np.empty(_CELLS + self._width, dtype)
        for chunk in arrays.chunks(target_idx, memory, _CELLS):
            row, movie, stars = common.of(chunk)
            weights = np.zeros((len(chunk), len(dense)), dtype)
            weights[row, dense_row[movie]] = stars
            block = dots[: len(chunk) * self._width].reshape(len(chunk), self._width)
            np.matmul(weights, dense, out=block)

            row, movie, stars = rare.of(chunk)
            counts = self._counts[movie]
            user_rows = arrays.spans(self._starts[movie], counts)
            cells = (row * self._width).repeat(counts) + self._raters[user_rows]
            np.add.at(dots, cells, stars.repeat(counts) * user_stars[user_rows])

            cells = np.flatnonzero(block > cutoff[chunk, None])
            row, rater = np.divmod(cells, self._width)
            yield self._hopeful(chunk[row], rater, dots[cells].astype(float), min_dot)

    def _hopeful(
        self,
        target: np.ndarray,
        rater: np.ndarray,
        dots: np.ndarray,
        min_dot: np.ndarray,
    ) -> _CandidatePairs:
        valid_idx = np.flatnonzero(dots > min_dot[target] * self._lengths[rater])
        return _CandidatePairs(
            target[valid_idx], self._members[rater[valid_idx]], dots[valid_idx]
        )


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    """Return the bit mask for each position within its 64-bit word."""
    return np.uint64(1) << (positions & 63).astype(np.uint64)


def _select_lossless_dtype(stars: np.ndarray, squares: np.ndarray) -> type:
    """Return float32 if it is lossless for these ratings, otherwise float64.

    float32 represents every multiple of 0.25 below 2 ** 22 exactly.
    """
    halves = 2 * stars
    return (
        np.float32
        if squares.max() < 2**22 and (halves == halves.round()).all()
        else np.float64
    )


def _tie_inclusive_threshold(similarity: np.ndarray) -> np.ndarray:
    """Return a threshold just low enough to include all ties with this similarity."""
    return np.maximum(similarity - 2 / SCORE_SCALE, 0)


def _build_result_table(
    target_ids: np.ndarray, user_ids: np.ndarray, similarities: np.ndarray
) -> pa.Table:
    return pa.table(
        {"target_id": target_ids, "other_id": user_ids, "similarity": similarities}
    )
