"""An FM-index over a sequence of whole numbers, for finding many phrases at once.

The Burrows-Wheeler transform of the sequence is kept in a wavelet tree: one
level of bits per binary digit of the symbols, with running counts, so that the
rank of any symbol takes one look-up per level. Backward search narrows a range
of suffixes symbol by symbol. Positions are kept for every ``sample``-th place
of the sequence only; others are found by stepping back to such a place. All
steps are taken for many phrases together.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order. ``text`` ends in its only 0.

    The first sort compares as many symbols as fit a 64-bit number. Suffixes
    that are still alike are sorted again by the order of what follows, which
    doubles the compared length each time.
    """
    n, bits = len(text), max(1, int(text.max()).bit_length())
    alike = max(1, 62 // bits)
    key = np.zeros(n, np.int64)
    for i in range(alike):
        key <<= bits
        key[:max(0, n - i)] |= text[i:]
    order = np.argsort(key)
    key = key[order]
    rank = np.empty(n, np.int64)
    slots = np.arange(n)  # of suffixes whose place is still open
    while True:
        new = np.r_[True, key[1:] != key[:-1]]
        group = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        rank[order[slots]] = group
        still = ~(new & np.r_[new[1:], True])
        slots, group = slots[still], group[still]
        if not len(slots):
            return order
        starts = order[slots]
        key = group * n + rank[starts + alike]
        again = np.argsort(key)
        order[slots], key = starts[again], key[again]
        alike *= 2


class FMIndex:
    """Index of ``text``, whose symbols are from 1 to ``most``."""

    def __init__(self, text: np.ndarray, most: int, sample: int = 16):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_array(text)
        self.sampled = np.flatnonzero(order % sample == 0)
        self.positions = order[self.sampled]
        symbols = text[order - 1].astype(np.int32)
        self.levels: list[tuple[int, int, np.ndarray]] = []  # digit, zeros, ones before each place
        for digit in reversed(range(max(1, most.bit_length()))):
            ones = (symbols >> digit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((digit, len(ones) - int(before[-1]), before))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        # Suffixes that start with a symbol begin at ``first``; the tree's last
        # level orders symbols otherwise, which ``shift`` makes up for.
        every = np.arange(most + 1)
        first = np.r_[0, np.cumsum(np.bincount(text, minlength=most + 1))[:-1]]
        self.shift = first - self._descend(every, np.zeros(most + 1, np.int64))
        self.size = len(text)

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for digit, zeros, before in self.levels:
            ones = before[places]
            places = np.where(symbols >> digit & 1, zeros + ones, places - ones)
        return places

    def _step_back(self, places: np.ndarray) -> np.ndarray:
        """From suffixes to those that start one symbol earlier."""
        symbols = np.zeros(len(places), np.int64)
        for digit, zeros, before in self.levels:
            ones = before[places]
            one = before[places + 1] > ones
            symbols |= one.astype(np.int64) << digit
            places = np.where(one, zeros + ones, places - ones)
        return places + self.shift[symbols]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of all phrases: (row in ``phrases``, position).

        A phrase is a row of symbols; shorter ones start with zeros.
        """
        rows = np.arange(len(phrases))
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), self.size)
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[rows, column]
            more = symbols > 0
            for end in (low, high):
                end[more] = self._descend(symbols[more], end[more]) + self.shift[symbols[more]]
            there = low < high
            rows, low, high = rows[there], low[there], high[there]
        counts = high - low
        found = np.repeat(rows, counts)
        places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(found))
        position, steps = np.empty(len(found), np.int64), 0
        open_ = np.arange(len(found))
        while len(open_):
            at = np.minimum(np.searchsorted(self.sampled, places), len(self.sampled) - 1)
            known = self.sampled[at] == places
            position[open_[known]] = self.positions[at[known]] + steps
            open_, places = open_[~known], self._step_back(places[~known])
            steps += 1
        return found, position
