"""Build and binary-search a suffix array over the words of one corpus shard."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tastemesh.llm.numbering import is_run_start


class SuffixMatches(NamedTuple):
    """Query suffixes whose first ``length`` symbols match, each at ``suffix_array[low:high]``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling and sorts only suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    suffix_array = np.arange(len(symbols))
    ranks = np.append(symbols, 0)
    radix = max(len(symbols), int(ranks.max()) + 1)
    tied, prefix_length = suffix_array.copy(), 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * radix + ranks[suffixes + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_group_start = is_run_start(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        prefix_length = 2 * prefix_length
    return suffix_array


def match_suffixes(
    symbols: np.ndarray, suffix_array: np.ndarray, query: np.ndarray
) -> Iterator[SuffixMatches]:
    """Search for all suffixes of ``query`` at once, extending the matches by one symbol per step.

    Negative query symbols never match, and ``query`` must end with one as a sentinel.
    """

    def lower_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_below = symbols[suffix_array[mid] + length] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
        return low

    starts, length = np.flatnonzero(query >= 0), 0
    low, high = np.zeros_like(starts), np.full_like(starts, len(suffix_array))
    while len(starts):
        targets = query[starts + length]
        low = lower_bound(targets, low, high)
        high = lower_bound(targets + 1, low, high)
        starts, low, high = (values[low < high] for values in (starts, low, high))
        length += 1
        yield SuffixMatches(length, starts, low, high)
