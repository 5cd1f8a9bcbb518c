"""A suffix array over word ids, with vectorized search for multiple patterns."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Sentinel that matches nothing, not even itself, and sorts before every word.
SEPARATOR = -1


class MatchRanges(NamedTuple):
    """Suffix array ranges ``[low, high)`` that match ``length`` pattern words from ``starts``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """An index of ``text`` whose ``order`` holds every word position, sorted by suffix.

    ``text`` must end with a ``SEPARATOR``.
    """

    def __init__(self, text: np.ndarray) -> None:
        self.text = text
        self.order = _sort_suffixes(text)

    def search(self, pattern: np.ndarray, starts: np.ndarray) -> Iterator[MatchRanges]:
        """Match the suffixes of ``pattern`` at ``starts``, extending by one word per step.

        Each step narrows every range with two binary searches and yields the non-empty ranges, so
        the last step that includes a suffix gives its longest match. ``pattern`` must end with a
        ``SEPARATOR``.
        """
        length = 0
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        while len(starts):
            targets = pattern[starts + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            has_match = (targets != SEPARATOR) & (low < high)
            length = length + 1
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
            yield MatchRanges(length, starts, low, high)

    def positions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the text positions of the suffixes in each range, concatenated in range order."""
        sizes = high - low
        return self.order[
            np.repeat(high - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        ]

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.text[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    size = len(text)
    rank = np.arange(size) - size
    order = np.flatnonzero(text != SEPARATOR)
    tied = np.arange(len(order))
    keys = text[order].astype(np.int64)
    prefix_length = 1
    while len(tied):
        key_order = keys.argsort()
        suffixes = order[tied[key_order]]
        keys = keys[key_order]
        order[tied] = suffixes
        is_run_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * 2 * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
