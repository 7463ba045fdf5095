"""Cutting-stock patterns by column generation over a histogram of item lengths.

The linear program covers the demand for every length with as few bins as possible. Its
columns are patterns, meaning how many items of each length share one bin. An unbounded
knapsack, solved by dynamic programming over the capacity, prices the lengths' dual values
and supplies the next pattern. The program's size depends on the capacity, never on the
number of items.
"""

from __future__ import annotations

import numpy as np


def best_pattern(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of one bin, as its value and the number of items of each length."""
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    usable = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if usable[room]:
            worth = best[room - lengths[: usable[room]]] + values[: usable[room]]
            k = int(worth.argmax())
            if worth[k] > best[room] + 1e-12:
                best[room], taken[room] = worth[k], k
    counts = np.zeros(len(lengths), np.int64)
    room = capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            counts[taken[room]] += 1
            room -= lengths[taken[room]]
    return float(best[capacity]), counts


def first_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> np.ndarray:
    """Pack single items, longest first, each into the first bin with room; one row of counts per bin."""
    items = np.repeat(np.arange(len(lengths)), counts)[::-1]
    room = np.full(len(items), capacity)
    bins = np.zeros((len(items), len(lengths)), np.int32)
    for k in items:
        b = int((room >= lengths[k]).argmax())
        room[b] -= lengths[k]
        bins[b, k] += 1
    return bins[bins.any(axis=1)]


def cut(lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 0.002) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, together holding exactly ``demand`` items of each length.

    ``lengths`` are distinct, ascending and at most ``capacity``. Generation ends when the
    program is within ``gap`` of its lower bound; rounding down leaves fewer items than a few
    per length, which are packed by first fit.
    """
    m = len(lengths)
    if not m:
        return []
    basis = np.diag(capacity // lengths).astype(np.int64)
    inverse = np.diag(1.0 / np.diag(basis))
    use = demand * np.diag(inverse)
    while True:
        duals = inverse.sum(axis=0)
        value, pattern = best_pattern(lengths, np.maximum(duals, 0), capacity)
        # The duals divided by the best pattern's value are feasible: a bound on any solution.
        if value <= 1 + 1e-9 or use.sum() <= (1 + gap) * (duals @ demand) / value:
            break
        enter = inverse @ pattern
        ratio = np.where(enter > 1e-9, np.maximum(use, 0) / np.where(enter > 1e-9, enter, 1), np.inf)
        leave = int(ratio.argmin())
        step = ratio[leave]
        use -= step * enter
        use[leave] = step
        row = inverse[leave] / enter[leave]
        inverse -= np.outer(enter, row)
        inverse[leave] = row
        basis[:, leave] = pattern
    times = np.floor(np.maximum(use, 0) + 1e-9).astype(np.int64)
    left = demand - basis @ times
    while (left < 0).any():  # a pattern may hold more of a length than is asked for
        worst = int(left.argmin())
        drop = int(np.flatnonzero((times > 0) & (basis[worst] > 0))[0])
        times[drop] -= 1
        left += basis[:, drop]
    found = [(basis[:, p], int(times[p])) for p in np.flatnonzero(times)]
    return found + [(b.astype(np.int64), 1) for b in first_fit(lengths, left, capacity)]
