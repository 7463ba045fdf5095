"""Stretches of a text that repeat themselves word by word, found on a grammar of the text.

Neighbouring symbols that occur more than once are replaced by a new symbol, round after round
(Re-Pair, many pairs at a time). A stretch that repeats itself lies across the boundary between the
two halves of some symbol. So the runs across each symbol's boundary are computed once, where the
symbol occurs first, and copied to every place it was put. What remains when no pair repeats is
joined in balanced pairs. Runs cut off by the end of a symbol are part of a longer one, which
some larger symbol gives; only the longest of each period stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.text import U64, Texts, Words, byte_hashes, mix, ragged, slices, split_words

#: Words that a run has at least, besides two periods.
SHORTEST = 12
#: Pairs of boundary and period looked at together.
CHUNK = 1 << 21
#: Pairs are replaced while they take more than one symbol in so many.
RARE = 64
_BASE = U64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start:long,length:long,period:long>>"


class Sequence:
    """A sequence of hashed words in which equal stretches are found by prefix hashes."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.power = np.full(len(values) + 1, _BASE, U64)
        self.power[0] = 1
        np.cumprod(self.power, out=self.power)
        self.total = np.zeros(len(values) + 1, U64)
        np.cumsum(values * self.power[:-1], out=self.total[1:])

    def equal(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``at`` also follow ``at + shift``."""
        here, there = self.total[at + length] - self.total[at], self.total[at + shift + length] - self.total[at + shift]
        return here * self.power[shift] == there

    def agreement(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words, ``most`` at most, agree with those ``shift`` later, from ``at`` on or, going ``back``, before it."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            same = self.equal(at - half if back else at, shift, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def crossing_runs(words: Sequence, start: np.ndarray, middle: np.ndarray, end: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """Runs of the stretches ``start:end`` that reach ``middle``: number of the stretch, start, end and period.

    A run of two periods or more has a whole period on one side of ``middle``. That period is
    compared with its neighbour, and the agreement is followed in both directions.
    """
    found: list[tuple[np.ndarray, ...]] = []
    periods = (end - start) // 2
    group = np.cumsum(periods) // CHUNK
    for part in np.split(np.arange(len(start)), np.flatnonzero(np.diff(group)) + 1) if len(start) else []:
        node = np.repeat(part, periods[part])
        period = ragged(np.ones(len(part), np.int64), periods[part])
        for left in (True, False):
            side = middle - start if left else end - middle
            fits = period <= side[node]
            k, p = node[fits], period[fits]
            # Words from ``at`` on are compared with those one period later.
            at = middle[k] - p if left else middle[k]
            ahead, behind = end[k] - p - at, at - start[k]
            need = np.maximum(p, shortest - p)
            # One of the directions has to bring half of what is needed.
            half = (need + 1) // 2
            hit = np.zeros(len(k), bool)
            for back, room in ((False, ahead), (True, behind)):
                near = np.minimum(at - back, len(words.values) - 1 - p)
                able = np.flatnonzero((room >= half) & (words.values[near] == words.values[near + p]))
                hit[able] |= words.equal(at[able] - half[able] if back else at[able], p[able], half[able])
            k, p, at, ahead, behind, need = (x[hit] for x in (k, p, at, ahead, behind, need))
            after, before = words.agreement(at, p, ahead, False), words.agreement(at, p, behind, True)
            long = after + before >= need
            found.append((k[long], (at - before)[long], (at + p + after)[long], p[long]))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    # A multiple of the smallest period gives the same stretch again.
    node, low, high, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((period, high, low, node))
    node, low, high, period = node[order], low[order], high[order], period[order]
    new = np.append(True, (node[1:] != node[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]))[: len(node)]
    return node[new], low[new], high[new], period[new]


def repeated_pairs(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which neighbours to replace, none overlapping, and the number of each pair.

    Only pairs that occur twice or more are taken; where they overlap, the more frequent one is.
    ``joined`` tells which symbols have their successor in the same text.
    """
    at = np.flatnonzero(joined)
    codes = symbols[at] * (int(symbols.max()) + 1) + symbols[at + 1]
    _, number, count = np.unique(codes, return_inverse=True, return_counts=True)
    pair = np.full(len(symbols) + 2, -1)
    rank = np.zeros(len(symbols) + 2, U64)
    often = count[number] > 1
    pair[at[often] + 1] = number[often]
    level = np.log2(count[number[often]]).astype(U64)
    rank[at[often] + 1] = level << U64(57) | mix(number[often].astype(U64) + U64(1)) >> U64(7)
    here, before, after = pair[1:-1], pair[:-2], pair[2:]
    free = (here >= 0) & ((before == here) | (rank[:-2] < rank[1:-1])) & ((after == here) | (rank[2:] < rank[1:-1]))
    # Of equal neighbours, as in "a a a a", every second pair is taken.
    first = np.maximum.accumulate(np.where(here != before, np.arange(len(here)), 0))
    chosen = np.flatnonzero(free & ((np.arange(len(here)) - first) % 2 == 0))
    return chosen, here[chosen]


def find_runs(hashes: np.ndarray, first: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs in texts of hashed words, by start and period.

    ``first`` holds where each text begins, and the end. A run has at least ``shortest`` words and two
    periods, and no neighbouring word of its text continues it.
    """
    words = Sequence(hashes)
    symbols = np.unique(hashes, return_inverse=True)[1].astype(np.int64)
    start = np.arange(len(hashes))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found: list[tuple[np.ndarray, ...]] = []
    repeats = True
    while True:
        joined = np.append(text[1:] == text[:-1], False) if len(text) else np.zeros(0, bool)
        if not joined.any():
            break
        end = np.append(start[1:], len(hashes))
        end[~joined] = first[text[~joined] + 1]
        if repeats:
            chosen, number = repeated_pairs(symbols, joined)
            # Once few symbols have a partner, balanced pairs are cheaper; they give the same runs.
            repeats = len(chosen) > len(symbols) // RARE
        if not repeats:
            place = np.arange(len(text)) - np.searchsorted(text, text)
            chosen = np.flatnonzero(joined & (place % 2 == 0))
            number = np.arange(len(chosen))
        _, where, group = np.unique(number, return_index=True, return_inverse=True)
        a, b, c = start[chosen[where]], end[chosen[where]], end[chosen[where] + 1]
        large = np.flatnonzero(c - a >= shortest)
        node, low, high, period = crossing_runs(words, a[large], b[large], c[large], shortest)
        if len(node):
            # Each run is copied to all places of its symbol.
            node = large[node]
            places = np.argsort(group, kind="stable")
            count = np.bincount(group, minlength=len(where))
            of = places[ragged((np.cumsum(count) - count)[node], count[node])]
            run = np.repeat(np.arange(len(node)), count[node])
            moved = start[chosen[of]] - a[node[run]]
            found.append((low[run] + moved, high[run] + moved, period[run]))
        new = symbols.max() + 1 + group
        symbols[chosen] = new
        keep = np.ones(len(text), bool)
        keep[chosen + 1] = False
        symbols, start, text = symbols[keep], start[keep], text[keep]
        symbols = np.unique(symbols, return_inverse=True)[1].astype(np.int64) if repeats else symbols
    if not found:
        return (np.zeros(0, np.int64),) * 3
    low, high, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((-high, low, period))
    low, high, period = low[order], high[order], period[order]
    reach = np.maximum.accumulate(high + period * (len(hashes) + 1))
    whole = np.append(True, high[1:] + period[1:] * (len(hashes) + 1) > reach[:-1])
    low, high, period = low[whole], high[whole], period[whole]
    # A multiple of the smallest period gives the same stretch again.
    order = np.lexsort((period, high, low))
    low, high, period = low[order], high[order], period[order]
    smallest = np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
    low, high, period = low[smallest], high[smallest], period[smallest]
    order = np.lexsort((period, low))
    return low[order], high[order], period[order]


def collapsed(texts: Texts, words: Words, low: np.ndarray, high: np.ndarray, period: np.ndarray) -> pa.Array:
    """The texts with one period left of each run, words joined by single spaces."""
    change = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(change, low + period, 1)
    np.add.at(change, high, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    text = np.searchsorted(words.first, kept, side="right") - 1
    inside = np.zeros(len(texts.data) + 1, np.int8)
    inside[words.start[kept]] += 1
    inside[words.end[kept]] -= 1
    mask = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    data = texts.data.copy()
    # The byte before a word that isn't the first one separates words.
    gaps = words.start[kept[1:][text[1:] == text[:-1]]] - 1
    data[gaps], mask[gaps] = 32, True
    ends = np.append(0, np.cumsum(mask))[texts.offsets]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(data[mask])).cast(pa.string())


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """The runs of each row's whole ``text``, and the text with one period left of each.

    Words are separated by ASCII white space. A run is a stretch of at least ``shortest`` words and two
    periods whose words repeat after ``period`` words, and that can't be extended. Returns one row
    for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``runs`` (``start`` and ``length`` in
    words and the smallest ``period``, by start and period) and ``collapsed``. Null and empty texts have
    no runs and collapse to an empty text; repeated rows are treated alike, further columns are
    ignored, and an empty table gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            words = split_words(texts)
            low, high, period = find_runs(byte_hashes(texts.data, words.start, words.end), words.first, shortest)
            text = np.searchsorted(words.first, low, side="right") - 1
            runs = pa.StructArray.from_arrays([low - words.first[text], high - low, period], ["start", "length", "period"])
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), runs),
                    "collapsed": collapsed(texts, words, low, high, period),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = periodic_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("r"), listed.alias("listed"), "collapsed")
    return found.select(
        "doc_id",
        "n_runs",
        (-F.col("r.start")).alias("start"),
        F.col("r.length").alias("length"),
        (-F.col("r.period")).alias("period"),
        F.expr("1000 * r.length div -r.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
