"""Enhanced suffix arrays of integer sequences, built with numpy.

Several sequences share one array: a sentinel that occurs once closes each of
them, so no match crosses from one sequence to the next.
"""

from __future__ import annotations

import numpy as np


def closed(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense symbols with a sentinel of its own after each sequence, and each symbol's source index.

    ``bounds`` are the sequences' limits in ``codes``; a sentinel's source is -1.
    """
    _, dense = np.unique(codes, return_inverse=True)
    pieces = len(bounds) - 1
    owner = np.repeat(np.arange(pieces), np.diff(bounds))
    symbols = np.empty(len(codes) + pieces, dtype=np.int64)
    source = np.full(len(symbols), -1, dtype=np.int64)
    at = np.arange(len(codes)) + owner
    symbols[at] = dense + pieces
    source[at] = np.arange(len(codes))
    symbols[bounds[1:] + np.arange(pieces)] = np.arange(pieces)
    return symbols, source


class SuffixArray:
    """Suffixes in order (``order``) and common prefixes of neighbours (``common``).

    ``common[i]`` is the length shared by ``order[i - 1]`` and ``order[i]``
    (0 at the front).  Built by prefix doubling; after each round only the
    suffixes that are still tied are sorted again.  Lengths come from the
    ranks kept per round, so each neighbour pair costs one look per round.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        order = np.argsort(symbols, kind="stable")
        rank = np.empty(size, dtype=np.int64)
        ordered = symbols[order]
        heads = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:size]
        rank[order] = np.maximum.accumulate(np.where(heads, np.arange(size), 0))
        levels, width = [rank.copy()], 1
        while True:
            tied = ~heads
            tied[:-1] |= ~heads[1:]
            slots = np.flatnonzero(tied)
            if not len(slots):
                break
            held = order[slots]
            beyond = held + width
            following = np.where(beyond < size, rank[np.minimum(beyond, size - 1)] + 1, 0)
            key = rank[held] * (size + 1) + following
            by_key = np.argsort(key, kind="stable")
            held, key = held[by_key], key[by_key]
            order[slots] = held
            fresh = np.concatenate([[True], key[1:] != key[:-1]])
            heads[slots] = fresh
            rank[held] = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(slots)), 0))]
            width *= 2
            levels.append(rank.copy())
        self.order = order
        self.common = self._common(levels, size)

    def _common(self, levels: list[np.ndarray], size: int) -> np.ndarray:
        common = np.zeros(size, dtype=np.int64)
        if size < 2:
            return common
        pairs = np.flatnonzero(levels[0][self.order[1:]] == levels[0][self.order[:-1]]) + 1
        left, right = self.order[pairs - 1].copy(), self.order[pairs].copy()
        length = np.zeros(len(pairs), dtype=np.int64)
        for level in range(len(levels) - 1, -1, -1):
            ranks = levels[level]
            inside = (left < size) & (right < size)
            same = np.zeros(len(pairs), dtype=bool)
            same[inside] = ranks[left[inside]] == ranks[right[inside]]
            step = np.where(same, 1 << level, 0)
            left, right, length = left + step, right + step, length + step
        common[pairs] = length
        return common

    def longest_repeats(self) -> np.ndarray:
        """For each position, the length of the longest substring from there that occurs elsewhere too."""
        best = np.zeros(len(self.order), dtype=np.int64)
        best[self.order] = np.maximum(self.common, np.append(self.common[1:], 0)[: len(self.order)])
        return best


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the ranges."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + lengths, -1)
    return np.cumsum(steps[:-1]) > 0
