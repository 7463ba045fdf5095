"""Language identification by span: script ranges, per-word scores and a Viterbi path.

A word's script decides which learned languages can claim it; its letter trigrams score it
under each of them. The best path through all words of a text, at a price for each change of
language, gives spans of one language each. Models are learned from labelled rows; their size
depends on the number of languages only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.text import LOWER, SLICE_BYTES, Texts, Words, slices, split_words
from gridlake.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Labelled rows per language that a model is fitted on, about.
SAMPLE_ROWS = 5_000
#: Log-likelihood that a change of language must gain.
SWITCH = 12.0

#: Bytes that end a word: all ASCII characters but letters.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: UTF-8 lead bytes of each script's letters.
SCRIPTS = {
    "latin": [*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": range(0xD0, 0xD4),
    "hebrew": [0xD6, 0xD7],
    "arabic": range(0xD8, 0xDC),
    "indic": [0xE0],
    "han or kana": range(0xE3, 0xEA),
    "hangul": range(0xEA, 0xEE),
}
SCRIPT_BIT = np.zeros(256, np.uint8)
for _i, _leads in enumerate(SCRIPTS.values()):
    SCRIPT_BIT[list(_leads)] = 1 << _i


@dataclass
class Model:
    """Trigram scores and scripts of each language."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def trigram_buckets(texts: Texts) -> np.ndarray:
    """A bucket for each byte and its two neighbours; whatever ends a word counts as a space."""
    data = np.where(NOT_LETTER[texts.data], np.uint8(32), LOWER[texts.data]).astype(np.uint32)
    before, after = np.full_like(data, 32), np.full_like(data, 32)
    before[1:], after[:-1] = data[:-1], data[1:]
    inner = texts.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    before[inner] = after[inner - 1] = 32
    return ((before << 16 | data << 8 | after) * np.uint32(2654435761)) >> np.uint32(16)


def word_scripts(texts: Texts, words: Words) -> np.ndarray:
    """The script bits of each word's letters."""
    if not len(words.start):
        return np.zeros(0, np.uint8)
    return np.bitwise_or.reduceat(SCRIPT_BIT[np.where(NOT_LETTER[texts.data], 0, texts.data)], words.start)


def learn(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit a model on about ``sample_rows`` rows of each language in ``docs`` (``doc_id``, ``text``, ``lang``).

    Rows without a language are left out. The sample is chosen by a hash of ``doc_id``.
    """
    docs = docs.where("lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((0, BUCKETS), np.float32), np.zeros(0, np.uint8))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_rows / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch, texts in slices(batches, "text"):
            labels = np.array(batch.column("lang").to_pylist(), object)
            words = split_words(texts, NOT_LETTER)
            bucket, letter = trigram_buckets(texts), ~NOT_LETTER[texts.data]
            row = np.repeat(np.arange(len(texts)), texts.sizes)
            row_of_word = np.repeat(np.arange(len(texts)), np.diff(words.first))
            script = word_scripts(texts, words)
            for lang in set(labels.tolist()):
                own = labels == lang
                seen = totals.setdefault(lang, np.zeros(BUCKETS + 256, np.int64))
                seen[:BUCKETS] += np.bincount(bucket[letter & own[row]], minlength=BUCKETS)
                seen[BUCKETS:] += np.bincount(script[own[row_of_word]], minlength=256)
        for lang, seen in totals.items():
            found = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "bucket": found, "n": seen[found]})

    counts = docs.where(drawn).mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # At most BUCKETS + 256 rows for each language.
    table = counts.toPandas()
    languages = sorted(sizes)
    seen = np.zeros((len(languages), BUCKETS + 256))
    seen[table["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), table["bucket"].to_numpy(int)] = table["n"]
    grams, scripts = seen[:, :BUCKETS] + 0.5, seen[:, BUCKETS:]
    common = scripts >= 0.01 * scripts.sum(axis=1, keepdims=True)
    bits = [np.bitwise_or.reduce(np.flatnonzero(row & (n > 0)), initial=0) for row, n in zip(common, scripts)]
    return Model(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32), np.array(bits, np.uint8))


def score_words(model: Model, texts: Texts, words: Words) -> np.ndarray:
    """Log-likelihood of each word (rows) under each language (columns), script mismatches ruled out."""
    bucket, script = trigram_buckets(texts), word_scripts(texts, words)
    out = np.empty((len(words.start), len(model.languages)), np.float32)
    for k, table in enumerate(model.scores):
        total = np.append(0, np.cumsum(table[bucket], dtype=np.float64))
        out[:, k] = total[words.end] - total[words.start]
    fits = (script[:, None] & model.scripts[None, :]) != 0
    out[~fits & fits.any(axis=1)[:, None]] -= 50
    return out


def best_paths(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of each word, texts side by side; ``first`` holds each text's first word."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    longest = int(length.max(initial=0))
    running = np.searchsorted(-length, -np.arange(longest), side="left").tolist()
    stay = np.ones(scores.shape, bool)
    leave = np.zeros(len(scores), np.int16)
    best = np.zeros((len(length), scores.shape[1]), np.float32)
    for t in range(longest):
        n = running[t]
        at, value = begin[:n] + t, best[:n]
        if t:
            top = value.max(axis=1, keepdims=True)
            leave[at] = value.argmax(axis=1)
            stay[at] = value >= top - switch
            value = np.maximum(value, top - switch) - top
        best[:n] = value + scores[at]
    now = best.argmax(axis=1).astype(np.int16)
    path = np.zeros(len(scores), np.int16)
    for t in range(longest - 1, -1, -1):
        n = running[t]
        at = begin[:n] + t
        path[at] = now[:n]
        now[:n] = np.where(stay[at, now[:n]], now[:n], leave[at])
    return path


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Predict the language of each row's ``text``.

    Returns ``doc_id``, ``lang_pred``, ``score`` (share of the letters in spans of that language) and
    ``spans``, the text's stretches of one language with character offsets. Texts that are null or
    hold no letter, and all texts under a model without languages, get ``und``, 0 and no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", 4 * SLICE_BYTES):
            parts = []
            for part, inner in slices(iter([batch]), "text"):
                words = split_words(inner, NOT_LETTER)
                leads = np.append(0, np.cumsum((inner.data & 0xC0) != 0x80))
                ascii_letter = np.append(0, np.cumsum(~NOT_LETTER[inner.data] & (inner.data < 128)))
                lettered = np.diff(ascii_letter[inner.offsets]) > 0
                for i in np.flatnonzero(~lettered & (np.diff(words.first) > 0)):
                    lettered[i] = any(map(str.isalpha, part.column("text")[i].as_py()))
                base = np.repeat(leads[inner.offsets[:-1]], np.diff(words.first))
                parts.append((np.diff(words.first), lettered, score_words(model, inner, words), *(x.astype(np.int32) for x in (words.end - words.start, leads[words.start] - base, leads[words.end] - base))))
            n_words, lettered, scores, size, start, end = (np.concatenate(x) for x in zip(*parts))
            first = np.append(0, np.cumsum(n_words))
            path = best_paths(scores, first)
            row = np.repeat(np.arange(len(texts), dtype=np.int32), n_words)
            k = len(model.languages)
            weight = np.bincount(row * k + path, size, len(texts) * k).reshape(-1, k)
            known = lettered & (n_words > 0)
            best = weight.argmax(axis=1)
            names = np.append(np.array(model.languages, object), UNKNOWN)
            keep = known[row]
            opens = keep.copy()
            opens[1:] &= (row[1:] != row[:-1]) | (path[1:] != path[:-1])
            at = np.flatnonzero(opens)
            closes = np.append(at[1:], len(row)) - 1 if len(at) else at
            # A span ends with the last word before the next span or, in its text, the last word.
            closes = np.minimum(closes, first[row[at] + 1] - 1)
            spans = pa.StructArray.from_arrays(
                [pa.array(start[at], pa.int64()), pa.array(end[closes], pa.int64()), pa.array(names[path[at]], pa.string())], ["start", "end", "lang"]
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "lang_pred": pa.array(names[np.where(known, best, k)], pa.string()),
                    "score": np.where(known, weight.max(axis=1) / np.maximum(weight.sum(axis=1), 1), 0.0),
                    "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(row[at], np.arange(len(texts) + 1)), pa.int32()), spans),
                }
            )

    rows = docs.select("doc_id", "text")
    if not model.languages:
        return rows.select(F.col("doc_id").cast("long"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.expr("CAST(array() AS array<struct<start:long,end:long,lang:string>>)").alias("spans"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>")


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs, learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
