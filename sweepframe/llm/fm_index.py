"""FM-index over a sequence of small integers: find all occurrences of many phrases at once."""

from __future__ import annotations

import numpy as np


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order, by prefix doubling. The last symbol must be below all others."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank, reach = symbols, 1
    while True:
        changed = np.zeros(n, np.int64)
        changed[1:] = rank[order[1:]] != rank[order[:-1]]
        place = np.empty(n, np.int64)
        place[order] = np.cumsum(changed)
        if place[order[-1]] == n - 1:
            return order
        rank = place * (n + 1)
        rank[:n - reach] += place[reach:] + 1
        order = np.argsort(rank, kind="stable")
        reach *= 2


class WaveletTree:
    """Counts symbols before any place of a sequence, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place."""
        start = np.zeros_like(place)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            place = np.where(one, zeros + before[place], place - before[place])
            start = np.where(one, zeros + before[start], start - before[start])
        return place - start


class FmIndex:
    """Index of ``symbols`` (0 or more).

    Positions are kept for every ``step``-th symbol; others are found by walking
    back through the text to the nearest of these.
    """

    def __init__(self, symbols: np.ndarray, step: int = 8) -> None:
        # One end mark below all symbols closes the text.
        text = np.append(symbols.astype(np.int64) + 1, 0)
        order = sorted_suffixes(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last, max(1, int(text.max()).bit_length()))
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = order % step == 0
        self.sample_at = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of sorted suffixes that start with each phrase (rows of equal length), searched from its end."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[:, column] + 1
            inside = symbol < len(self.below) - 1
            known = np.where(inside, symbol, 0)
            low, high = (self.below[known] + self.tree.rank(known, low), self.below[known] + self.tree.rank(known, high))
            high = np.where(inside, high, low)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each sorted suffix."""
        found, walked = np.full(len(rows), -1), np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        rows = rows.copy()
        while len(open_):
            done = self.sampled[rows[open_]]
            ready = open_[done]
            found[ready] = self.samples[self.sample_at[rows[ready]]] + walked[ready]
            open_ = open_[~done]
            symbol = self.last[rows[open_]]
            rows[open_] = self.below[symbol] + self.tree.rank(symbol, rows[open_])
            walked[open_] += 1
        return found
