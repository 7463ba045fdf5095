"""A compressed full-text index over integer symbols: backward search on a wavelet tree of the sorted rotations."""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of the ``depth`` symbols from each on, by prefix doubling."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        after = np.zeros_like(rank)
        after[:-length] = rank[length:] + 1
        key = rank * (len(text) + 2) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        length *= 2
        if length >= min(depth, len(text)) or rank[order[-1]] == len(text) - 1:
            return order


class WaveletTree:
    """Counts how often a symbol occurs before a position, in one bit per symbol and level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1
            packed = np.packbits(bits.astype(np.uint8), bitorder="little")
            packed = np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed)))[:-1].astype(np.int64)
            zeros = len(bits) - int(bits.sum())
            self.levels.append((shift, packed, before, zeros))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the occurrences of ``symbol`` in ``start:end`` lie after sorting, up to a shift by symbol."""
        for shift, packed, before, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            moved = []
            for at in (start, end):
                word, bit = at >> 6, (at & 63).astype(np.uint64)
                ones = before[word] + np.bitwise_count(packed[word] & ((ONE << bit) - ONE))
                moved.append(np.where(one, zeros + ones, at - ones))
            start, end = moved
        return start, end


class FMIndex:
    """Finds which runs of a text occur in it elsewhere. ``depth`` bounds the length of a search."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text = np.unique(text, return_inverse=True)[1].astype(np.int64)
        self.order = suffix_order(self.text, depth + 1)
        last = self.text[self.order - 1]
        self.tree = WaveletTree(last)
        counts = np.bincount(self.text)
        self.smaller = np.cumsum(counts) - counts
        everywhere = np.arange(len(counts))
        #: The tree's own place of each symbol's first occurrence.
        self.base = self.tree.rank(everywhere, np.zeros_like(everywhere), np.zeros_like(everywhere))[0]

    def repeats(self, end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search of the runs of ``length`` symbols before each ``end``.

        Returns which of them occur more than once, and the range in ``order`` of their occurrences.
        """
        alive = np.arange(len(end))
        low, high = np.zeros(len(end), np.int64), np.full(len(end), len(self.text))
        for step in range(1, length + 1):
            symbol = self.text[end[alive] - step]
            low, high = self.tree.rank(symbol, low, high)
            shift = self.smaller[symbol] - self.base[symbol]
            low, high = low + shift, high + shift
            several = high - low > 1
            alive, low, high = alive[several], low[several], high[several]
        return alive, low, high
