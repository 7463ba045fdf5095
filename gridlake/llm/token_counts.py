"""Counting the tokens of whole texts with a compiled transducer.

Texts are cut into chunks that all run through the transducer side by side, each from the state
at a text's start. Most cuts lie at a word's start, where that is likely to be right. Chunks whose
predecessor was left in another state are run again from that one, until all states fit together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.text import SLICE_BYTES, Texts, slices
from gridlake.llm.transducer import SPACE_MARK, CountingTransducer
from gridlake.sources.tables import read_table

CHUNK = 512


def run_chunks(t: CountingTransducer, chars: np.ndarray, begin: np.ndarray, end: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exit state and the count of each chunk ``chars[begin:end]`` entered with ``entry``."""
    order = np.argsort(begin - end, kind="stable")
    length = (end - begin)[order]
    at, state, count = begin[order], entry[order].copy(), np.zeros(len(order), np.int64)
    running = np.searchsorted(-length, -np.arange(int(length.max(initial=0))), side="left")
    for step, lanes in enumerate(running.tolist()):
        state[:lanes], emitted = t.next_states(state[:lanes], chars[at[:lanes] + step])
        count[:lanes] += emitted
    exits, counts = np.empty_like(state), np.empty_like(count)
    exits[order], counts[order] = state, count
    return exits, counts


def chunk_starts(chars: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Cuts about every ``size`` characters, each after the nearest following word start if one is near."""
    mark = chars == ord(SPACE_MARK)
    word = np.flatnonzero(mark[1:] & ~mark[:-1]) + 2
    at = np.concatenate([np.arange(a + size, b, size) for a, b in zip(first[:-1], first[1:])] or [first[:0]])
    if len(word) and len(at):
        near = word[np.minimum(np.searchsorted(word, at), len(word) - 1)]
        at = np.where((near >= at) & (near < at + size), near, at)
    return np.unique(np.concatenate([first[:-1][np.diff(first) > 0], at[at < first[-1]]]).astype(np.int64))


def count_tokens(t: CountingTransducer, texts: Texts, size: int = CHUNK) -> np.ndarray:
    """The number of tokens of each text; an empty text has none."""
    if len(t.states) > t.max_states:
        t.reset()
    chars = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.int32).copy()
    chars[chars == 32] = ord(SPACE_MARK)
    leads = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
    first = leads[texts.offsets]
    begin = chunk_starts(chars, first, size)
    end = np.append(begin[1:], len(chars))
    doc = np.searchsorted(first, begin, side="right") - 1
    entry = np.full(len(begin), t.start, np.int32)
    exits, counts = run_chunks(t, chars, begin, end, entry)
    follows = np.flatnonzero(np.diff(doc) == 0) + 1
    while len(wrong := follows[entry[follows] != exits[follows - 1]]):
        entry[wrong] = exits[wrong - 1]
        exits[wrong], counts[wrong] = run_chunks(t, chars, begin[wrong], end[wrong], entry[wrong])
    total = np.bincount(doc, counts, len(texts)).astype(np.int64)
    return total + np.where(np.diff(first) > 0, t.start_count, 0)


@lru_cache(maxsize=1)
def transducer(path: str) -> CountingTransducer:
    """One transducer per process, so that the tasks of a Python worker share its tables."""
    return CountingTransducer(path)


def token_counts(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of each row of ``docs`` (null text: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", 4 * SLICE_BYTES):
            ids = batch.column("doc_id").cast(pa.int64())
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "n_bytes": texts.sizes, "n_tokens": count_tokens(transducer(model), texts)})

    counted = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which of them exceed 4,096 tokens."""
    return token_counts(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
