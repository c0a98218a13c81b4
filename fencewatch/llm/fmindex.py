"""An FM-index over integer sequences: finds all places where many patterns occur.

The index holds the Burrows-Wheeler transform of the text as a wavelet matrix,
one bit vector with running counts per bit of the symbols, and every eighth
suffix position.  Patterns are searched side by side, last symbol first.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank, size, n = text.astype(np.int64), 1, len(text)
    while True:
        following = np.zeros(n, np.int64)
        following[: max(n - size, 0)] = rank[size:] + 1
        key = rank * (max(int(rank.max(initial=0)), n) + 2) + following
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])[:n]
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if n == 0 or fresh[-1] == n - 1:
            return order
        size *= 2


class FmIndex:
    """Index of a text of symbols from 1 on."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)  # the end, smaller than every symbol
        order = suffix_array(text)
        last = text[order - 1]
        self.size, self.symbols = len(text), int(text.max()) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.symbols))])
        self.levels = []
        for bit in reversed(range(self.symbols.bit_length())):
            ones = last >> bit & 1
            counts = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, ones, counts, len(last) - int(counts[-1])))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.sampled = order % SAMPLE == 0
        self.position = order

    def _before(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start = np.zeros_like(row)
        for bit, _, counts, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            row = np.where(one, zeros + counts[row], row - counts[row])
            start = np.where(one, zeros + counts[start], start - counts[start])
        return row - start

    def _previous(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one symbol earlier."""
        at, symbol = row, np.zeros_like(row)
        for bit, ones, counts, zeros in self.levels:
            one = ones[at] == 1
            symbol = symbol | np.where(one, 1 << bit, 0)
            at = np.where(one, zeros + counts[at], at - counts[at])
        return self.first[symbol] + self._before(symbol, row)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, start) of every occurrence; each row of ``patterns`` holds ``lengths`` symbols."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for step in range(int(lengths.max(initial=0))):
            on = np.flatnonzero((lengths > step) & (low < high))
            symbol = patterns[on, lengths[on] - 1 - step]
            absent = symbol >= self.symbols
            symbol = np.where(absent, 0, symbol)
            low[on] = np.where(absent, 0, self.first[symbol] + self._before(symbol, low[on]))
            high[on] = np.where(absent, 0, self.first[symbol] + self._before(symbol, high[on]))
        found = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(patterns)), found)
        row = np.repeat(low, found) + np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found)
        walked = np.zeros(len(row), np.int64)
        while len(open_rows := np.flatnonzero(~self.sampled[row])):
            row[open_rows] = self._previous(row[open_rows])
            walked[open_rows] += 1
        return which, self.position[row] + walked
