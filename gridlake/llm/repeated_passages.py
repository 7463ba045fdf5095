"""Removing passages that repeat an earlier document, found with an FM-index per shard.

Every window of words is assigned to its smallest n-gram hash, so equal windows of different
documents meet in one shard. Neighbouring windows with the same n-gram form a segment. Equal
segments are indexed once; where segments around one n-gram differ, each shard's index tells by
backward search which of their windows occur in a document with a smaller id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.fm_index import FMIndex
from gridlake.llm.text import U64, byte_hashes, materialize, run_hashes, slices, split_words
from gridlake.sources.tables import read_table

WINDOW = 50
#: Words of an n-gram that windows are assigned by.
GRAM = 10
#: Windows in a segment at most; longer runs are cut.
SEGMENT = 64
#: Segments indexed together, about, and segments around one n-gram from which windows are matched by hash instead.
SHARD, CROWDED = 3_000, 3_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    length = 1
    while length * 2 <= width:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[: len(values) - (width - length)], values[width - length :]) if width > length else values


def segments(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Segments of each text: first word, number of windows, the n-gram's hash and the words' hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            words = split_words(texts)
            n = len(words.start)
            if n < window:
                continue
            hashes = byte_hashes(texts.data, words.start, words.end)
            at = np.arange(n - GRAM + 1)
            least = sliding_minimum(run_hashes(hashes, at, at + GRAM), window - GRAM + 1)
            row = np.repeat(np.arange(len(texts)), np.diff(words.first))
            start = np.flatnonzero(row[: n - window + 1] == row[window - 1 :])
            if not len(start):
                continue
            new = np.append(True, (np.diff(start) > 1) | (np.diff(row[start]) > 0) | (least[start][1:] != least[start][:-1]))
            opened = np.flatnonzero(new)
            place = np.arange(len(start)) - np.repeat(opened, np.diff(np.append(opened, len(start))))
            opened = np.flatnonzero(place % SEGMENT == 0)
            count = np.diff(np.append(opened, len(start)))
            first = start[opened]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()).take(pa.array(row[first])),
                    "start": (first - words.first[row[first]]).astype(np.int32),
                    "windows": count.astype(np.int32),
                    "gram": least[first].view(np.int64),
                    "content": run_hashes(hashes, first, first + count + window - 1).view(np.int64),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start int, windows int, gram long, content long")


def segment_words(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The word hashes of the ``wanted`` segments (``doc_id``, ``start``, ``windows`` and more columns)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            words = split_words(texts)
            hashes = byte_hashes(texts.data, words.start, words.end)
            asked = batch.column("asked")
            row = np.repeat(np.arange(len(texts)), asked.value_lengths().to_numpy())
            asked = pa.RecordBatch.from_struct_array(asked.flatten())
            start = words.first[row] + asked.column("start").to_numpy()
            end = start + asked.column("windows").to_numpy() + window - 1
            values = pa.array([hashes[a:b].tobytes() for a, b in zip(start, end)], pa.binary())
            ids = batch.column("doc_id").cast(pa.int64()).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([ids, asked.column("gram"), asked.column("content"), asked.column("crowded"), values], ["doc_id", "gram", "content", "crowded", "words"])

    lists = materialize(wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "gram", "content", "crowded")).alias("asked")), "asked")
    # Lists can be of any length, so they are never broadcast.
    return docs.select("doc_id", "text").join(lists.hint("merge"), "doc_id").mapInArrow(run, "doc_id long, gram long, content long, crowded boolean, words binary")


def ranges(segment: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, first word and end of the words covered by matching windows, given in order."""
    new = np.append(True, (segment[1:] != segment[:-1]) | (at[1:] > at[:-1] + 1))[: len(at)]
    opened = np.flatnonzero(new)
    closed = np.append(opened[1:], len(at)) - 1 if len(opened) else opened
    return segment[opened], at[opened], at[closed] + window


def match_shard(table: pa.Table, window: int = WINDOW) -> pa.Table:
    """Which words of a shard's segments are covered by windows that a smaller ``doc_id`` has too."""
    words = [np.frombuffer(w.as_buffer(), U64) for w in table["words"]]
    docs = table["doc_id"].to_numpy()
    size = np.array([len(w) for w in words]) + 1
    first = np.cumsum(size) - size
    # A symbol of its own ends each segment.
    symbols = np.unique(np.concatenate(words), return_inverse=True)[1].astype(np.int64) + len(words)
    text = np.insert(symbols, np.cumsum(size - 1), np.arange(len(words)))
    index = FMIndex(text, window)
    segment = np.repeat(np.arange(len(words)), size - window)
    at = np.arange(len(segment)) - np.repeat(np.cumsum(size - window) - (size - window), size - window)
    found, low, high = index.repeats(first[segment] + at + window, window)
    owner = docs[np.repeat(np.arange(len(words)), size)[index.order]]
    # Equal windows share a range and different ones lie apart, so each range is reduced once.
    low, which = np.unique(low, return_inverse=True)
    high = np.append(high, 0)[np.unique(which, return_index=True)[1]] if len(which) else high
    bounds = np.stack([low, np.minimum(high, len(owner) - 1)], axis=1).ravel()
    smallest = np.minimum.reduceat(owner, bounds)[::2] if len(bounds) else low
    if len(high) and high[-1] == len(owner):
        smallest[-1] = owner[low[-1] :].min()
    earlier = found[smallest[which] < docs[segment[found]]]
    covered, begin, end = ranges(segment[earlier], at[earlier], window)
    return pa.table({"doc_id": docs[covered], "content": table["content"].to_numpy()[covered], "begin": begin, "end": end})


def match_crowded(rows: DataFrame, window: int) -> DataFrame:
    """The same for segments around very common n-grams, whose windows are spread by their own hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, content, words in zip(*(batch.column(c) for c in ("doc_id", "content", "words"))):
                words = np.frombuffer(words.as_buffer(), U64)
                at = np.arange(len(words) - window + 1)
                keys = run_hashes(words, at, at + window).view(np.int64)
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([doc.as_py()] * len(at), pa.int64()), "content": pa.array([content.as_py()] * len(at), pa.int64()), "begin": at, "key": keys})

    windows = materialize(rows.mapInArrow(run, "doc_id long, content long, begin long, key long"), "windows")
    first = windows.groupBy("key").agg(F.min("doc_id").alias("first"))
    return windows.join(first, "key").where("first < doc_id").select("doc_id", "content", "begin", (F.col("begin") + window).alias("end"))


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``removed``, the word ranges covered by windows that also start in a smaller ``doc_id``."""
    found = materialize(segments(docs, window), "segments")
    grams = found.groupBy("gram").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.min("content").alias("c"), F.max("content").alias("d"))
    grams = materialize(grams.where("a < b").select("gram", (F.col("c") != F.col("d")).alias("varied")), "grams")
    shared = materialize(found.join(grams, "gram"), "shared")
    # Of equal segments, the one in the smallest document speaks for all; the others are repeats as a whole.
    contents = shared.groupBy("gram", "content").agg(F.min(F.struct("doc_id", "start", "windows")).alias("s"), F.first("varied").alias("varied"))
    contents = materialize(contents.select("gram", "content", "s.*", "varied"), "contents")
    varied = contents.where("varied")
    crowded = varied.groupBy("gram").count().where(F.col("count") > CROWDED).select("gram", F.lit(True).alias("crowded"))
    varied = varied.join(crowded, "gram", "left").fillna(False, ["crowded"])
    words = materialize(segment_words(docs, varied, window), "segment-words")
    shards = 1 + words.count() // SHARD
    plain = words.where("NOT crowded").withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(shards)))
    matched = plain.groupBy("shard").applyInArrow(lambda t: match_shard(t, window), "doc_id long, content long, begin long, end long")
    matched = matched.union(match_crowded(words.where("crowded"), window))

    leaders = contents.select("content", "gram", F.col("doc_id").alias("leader"))
    placed = shared.join(leaders, ["gram", "content"])
    copies = placed.where("doc_id > leader").select("doc_id", F.col("start").cast("long").alias("begin"), (F.col("start") + F.col("windows") + window - 1).cast("long").alias("end"))
    partly = placed.where("doc_id = leader AND varied").select("doc_id", "content", "start").join(matched, ["doc_id", "content"])
    partly = partly.select("doc_id", F.expr("start + begin").alias("begin"), F.expr("start + end").alias("end"))
    return copies.union(partly).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("removed"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, with_text: bool = False) -> DataFrame:
    """What is left of each row of ``docs`` (``doc_id``, unique; ``text``) without repeated passages.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the digest of the kept words joined by
    single spaces, with these words as ``text`` if ``with_text``. Null counts as a text without words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            raw, offsets = texts.data.tobytes(), texts.offsets.tolist()
            total, kept = [], []
            for a, b, removed in zip(offsets, offsets[1:], batch.column("removed").to_pylist()):
                words = raw[a:b].split()
                total.append(len(words))
                if removed:
                    keep = np.ones(len(words), bool)
                    for r in removed:
                        keep[r["begin"] : r["end"]] = False
                    words = [words[i] for i in np.flatnonzero(keep).tolist()]
                kept.append((len(words), b" ".join(words)))
            columns = {
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_words": pa.array(total, pa.int64()),
                "n_removed": pa.array([n - k for n, (k, _) in zip(total, kept)], pa.int64()),
                "kept_sha256": [hashlib.sha256(t).hexdigest() for _, t in kept],
            }
            if with_text:
                columns["text"] = pa.array([t.decode() for _, t in kept], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    removed = materialize(repeated_ranges(docs, window), "removed")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + (", text string" if with_text else "")
    return docs.select("doc_id", "text").join(removed.hint("merge"), "doc_id", "left").mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that repeat an earlier one."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
