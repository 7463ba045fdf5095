"""Whole-batch text handling on Arrow buffers: slicing, word splitting, hashing and encoding caches.

The helpers work on the UTF-8 bytes of many texts at once, so a task never builds a
Python object per word. Batches are cut into slices of about a megabyte to bound memory;
a text longer than that forms a slice of its own and is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.session import scratch_path

U64 = np.uint64
#: Gives freed memory back to the system, where the C library can.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)
SLICE_BYTES = 1 << 20
#: Rows up to which a table of ids is broadcast; larger ones are joined by shuffling.
BROADCAST_ROWS = 500_000

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def materialize(df: DataFrame, tag: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, so that lost executors cost no recomputation."""
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, tag)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_id(docs: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """Join the materialized table ``other`` of plain ids to texts on ``doc_id`` without moving the texts if it is small."""
    return docs.join(F.broadcast(other) if other.count() <= BROADCAST_ROWS else other, "doc_id", how)


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, ends, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[offsets[0] : offsets[-1]], offsets - offsets[0])


_shared: dict[tuple, tuple[int, object]] = {}


def _task() -> int:
    context = TaskContext.get()
    return context.taskAttemptId() if context else -1


def shared(make: Callable, *args: object) -> object:
    """``make(*args)``, made once for successive tasks of a Python worker.

    It is dropped when ``slices`` starts a task that hasn't asked for it, so that a large vocabulary
    doesn't take memory from later operators.
    """
    key = make, *args
    _shared[key] = _task(), _shared[key][1] if key in _shared else make(*args)
    return _shared[key][1]


def _give_back_memory() -> None:
    """Return memory that was freed to the system; the allocators of a reused worker would keep it."""
    pa.default_memory_pool().release_unused()
    if _TRIM is not None:
        _TRIM(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of whole rows holding about ``max_bytes`` of text."""
    task = _task()
    for key in [key for key, (last, _) in _shared.items() if last != task]:
        del _shared[key]
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                part = batch.slice(a, b - a)
                yield part, texts_of(part.column(column))
        _give_back_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(_STEP))
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            table = np.full(size, base, U64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs ``values[start:end]``; equal runs get equal hashes wherever they lie."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(U64) * U64(_STEP))


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte runs."""
    return run_hashes(_BYTE_VALUES[data], start, end)


@dataclass
class Words:
    """Byte ranges of words; text ``i`` holds words ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def split_words(texts: Texts, separators: np.ndarray = WHITE) -> Words:
    """Maximal runs of bytes that are not separators, never across texts."""
    inside = ~separators[texts.data]
    first = inside.copy()
    last = inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = texts.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(start, texts.offsets))


def ragged(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Indices of all runs ``begin[i] .. begin[i] + count[i]``, one after the other."""
    total = int(count.sum())
    return np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(total)


class PieceCache:
    """Token ids of text pieces seen before, in tables of bounded size.

    ``encode`` maps a list of byte strings to one list of ids each. A piece is looked up by
    its 64-bit hash; pieces not found are encoded once per call and replace what shared
    their slot, so forgetting costs time and never changes a result.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], slots: int = 1 << 20, pool: int = 1 << 22):
        self.encode = encode
        self.keys = np.zeros(slots, U64)
        self.begin = np.zeros(slots, np.int32)
        self.count = np.zeros(slots, np.int32)
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0
        self.limit = pool

    def ids(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces ``data[start:end]`` in order, and the number of ids of each piece."""
        if self.used > self.limit:
            self.keys[:] = 0
            self.used = 0
        key = byte_hashes(data, start, end)
        slot = (key & U64(len(self.keys) - 1)).astype(np.int64)
        begin, count = self.begin[slot].astype(np.int64), self.count[slot].astype(np.int64)
        missing = np.flatnonzero(self.keys[slot] != key)
        if len(missing):
            new, where, back = np.unique(key[missing], return_index=True, return_inverse=True)
            raw = data.tobytes()
            at = missing[where]
            lists = self.encode([raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())])
            counts = np.fromiter(map(len, lists), np.int64, len(lists))
            total = int(counts.sum())
            while len(self.pool) < self.used + total:
                self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
            self.pool[self.used : self.used + total] = np.fromiter(chain.from_iterable(lists), np.uint32, total)
            begins = self.used + np.cumsum(counts) - counts
            self.used += total
            begin[missing], count[missing] = begins[back], counts[back]
            slot = slot[at]
            self.keys[slot], self.begin[slot], self.count[slot] = new, begins, counts
        return self.pool[ragged(begin, count)], count
