"""Language-model scores of texts by online logistic mixing of context predictors.

A word is coded by the leading bits of its hash, its leaf, and then by its share of the leaf's count in
the training texts. Each bit is predicted by several hashed contexts: the training texts' word counts,
the word before and the one before that, and what the text itself held so far, with and without
the word before. A logistic mixer combines the predictions with weights chosen by how well the text's own
contexts are known; the weights learn after every bit, and a last table corrects the mix by how it
fared so far. All of these adapt within a stretch of a text and start anew with the next one, so
stretches are scored side by side.

Counts cover all training words. The most frequent ones are broadcast, up to a fixed number; texts
meet the counts of all others by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.text import LOWER, SLICE_BYTES, U64, Texts, byte_hashes, materialize, ragged, slices, split_words
from gridlake.sources.tables import read_table

#: Bits that name a word's leaf.
BITS = 10
LEAVES = 1 << BITS
#: Hashed contexts of each predictor learned from the training texts.
CONTEXTS = 1 << 10
#: How far back the words lie that serve as these contexts.
BACK = (1, 2)
#: Training words whose counts are broadcast, at most.
FREQUENT_WORDS = 1 << 18
#: Tokens after which the adaptive parts start anew.
STRETCH = 256
#: Slots for what a stretch held after each word.
SLOTS = 1 << 12
#: Counts that a context borrows from the word counts.
BORROWED = 8.0
RATE = 0.02
#: Stands for the end of a text among the words' hashes.
END = U64(0x5851F42D4C957F2D)


@dataclass
class Model:
    """Counts of all training words, and the bounded tables that every task holds."""

    vocabulary: DataFrame
    tokens: int
    words: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    leaf_mass: np.ndarray
    nodes: np.ndarray
    contexts: np.ndarray


def tokens_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-case words and its end, and where each text's begin."""
    words = split_words(texts)
    hashes = byte_hashes(LOWER[texts.data], words.start, words.end)
    return np.insert(hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def leaf_of(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> U64(64 - BITS)).astype(np.int64)


def context_of(tokens: np.ndarray, first: np.ndarray, back: int) -> np.ndarray:
    """The hashed context of each token: the one ``back`` before it, or none."""
    context = np.zeros(len(tokens), np.int64)
    context[back:] = ((tokens[:-back] >> U64(20)) & U64(CONTEXTS - 1)).astype(np.int64)
    for step in range(back):
        starts = first[:-1] + step
        context[np.minimum(starts, first[1:] - 1)[starts < first[1:]]] = 0
    return context


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all tokens of ``docs``, summed up in each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches, "text", 4 * SLICE_BYTES):
            word, n = np.unique(tokens_of(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "n": n})

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_contexts(docs: DataFrame) -> np.ndarray:
    """How often each leaf follows each context, for every step in ``BACK``.

    Every task sends its counts as one row for each context, whatever its number of texts.
    """
    shape = len(BACK) * CONTEXTS, LEAVES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shape[0] * LEAVES, np.uint32)
        for _, texts in slices(batches, "text"):
            tokens, first = tokens_of(texts)
            for k, back in enumerate(BACK):
                cell, n = np.unique((k * CONTEXTS + context_of(tokens, first, back)) * LEAVES + leaf_of(tokens), return_counts=True)
                seen[cell] += n.astype(np.uint32)
        yield from rows(seen.reshape(shape))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shape, np.int64)
        for batch in batches:
            for context, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen[context] += np.frombuffer(counts.as_buffer(), np.uint32)
        # Counts beyond 32 bits keep their proportions well enough at the limit.
        yield from rows(np.minimum(seen, (1 << 32) - 1).astype(np.uint32))

    def rows(seen: np.ndarray) -> Iterator[pa.RecordBatch]:
        for context in np.flatnonzero(seen.any(axis=1)).tolist():
            yield pa.RecordBatch.from_pydict({"context": [context], "counts": pa.array([seen[context].tobytes()], pa.binary())})

    schema = "context long, counts binary"
    found = docs.select("text").mapInArrow(count, schema).repartition("context").mapInArrow(add, schema)
    out = np.zeros(shape)
    for r in found.collect():
        out[r["context"]] += np.frombuffer(r["counts"], np.uint32)
    return out


def node_counts(leaves: np.ndarray) -> np.ndarray:
    """Sums of ``leaves`` (last axis) below each node of a binary tree; node 1 is the root."""
    levels = [leaves]
    while levels[0].shape[-1] > 1:
        levels.insert(0, levels[0].reshape(*leaves.shape[:-1], -1, 2).sum(axis=-1))
    return np.concatenate([np.zeros_like(levels[0]), *levels], axis=-1)


def stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def learn(docs: DataFrame) -> Model:
    """Count the words and contexts of all ``docs`` (``text``)."""
    vocabulary = materialize(count_words(docs), "vocabulary")
    leaf = F.shiftrightunsigned("word", 64 - BITS).cast("int").alias("leaf")
    leaves = vocabulary.groupBy(leaf).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    mass, tokens, words = np.full(LEAVES, 0.5), 0, 0
    for r in leaves:
        mass[r["leaf"]] += r["n"] + 0.5 * r["words"]
        tokens, words = tokens + r["n"], words + r["words"]

    # The lowest power of two that few enough words reach.
    level = F.floor(F.log2("n"))
    sizes = {r["level"]: r["count"] for r in vocabulary.groupBy(level.alias("level")).count().collect()}
    least = max(sizes, default=0) + 1
    while least > 0 and sum(n for k, n in sizes.items() if k >= least - 1) <= FREQUENT_WORDS:
        least -= 1
    frequent = vocabulary.where(F.col("n") >= 2**least).orderBy("word").toArrow()
    hashes = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)

    nodes = node_counts(mass)
    share = nodes[3::2] / nodes[1:LEAVES]
    seen = node_counts(count_contexts(docs))
    contexts = (seen[:, 3::2] + BORROWED * share) / (seen[:, 1:LEAVES] + BORROWED)
    tables = [np.insert(stretch(np.clip(p, 1e-6, 1 - 1e-6)), 0, 0, axis=-1).astype(np.float32) for p in (share, contexts)]
    return Model(vocabulary, tokens, words, hashes[order], frequent["n"].to_numpy()[order], mass, *tables)


def mixed_bits(nodes: np.ndarray, contexts: np.ndarray, leaf: np.ndarray, context: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log-probability of the tokens' leaves, for each stretch of tokens.

    ``context`` holds each token's row in ``contexts`` for every predictor; ``first`` holds where each
    stretch begins, and the end.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    running = np.searchsorted(-length, -np.arange(int(length.max(initial=0))), side="left").tolist()
    size, inputs = len(length), 3 + len(context)
    start = np.where(np.arange(LEAVES) > 0, 1 / (1 + np.exp(-nodes)), 0.5).astype(np.float32)
    own, own_seen = np.tile(start, size), np.zeros(size * LEAVES, np.uint8)
    after, after_seen = np.full(size * SLOTS, 0.5, np.float32), np.zeros(size * SLOTS, np.uint8)
    # One set of weights for each number of times that the slot after the last word was seen, up to 3.
    sets = np.array([[0.1, *[0.35] * len(context), 0.35, w] for w in (0, 0.15, 0.25, 0.35)], np.float32)
    weights = np.repeat(sets, size, axis=0)
    corrected = np.tile((1 / (1 + np.exp(-(np.arange(25) - 12) / 1.5))).astype(np.float32), size)
    fast = (1 / (np.arange(256) + 1.6)).astype(np.float32)
    slow = np.maximum(fast * 0.5, 0.02).astype(np.float32)
    every, table = np.arange(size), contexts.ravel()
    total = np.zeros(size)
    for t, n in enumerate(running):
        at, k = begin[:n] + t, every[:n]
        code, rows = leaf[at], [c[at] * LEAVES for c in context]
        key, k_own, k_after, k_corrected = rows[0] * 40503, k * LEAVES, k * SLOTS, k * 25 + 12
        node = np.ones(n, np.int64)
        x = np.empty((n, inputs), np.float32)
        chance = np.ones(n)
        for depth in range(BITS):
            bit = code >> (BITS - 1 - depth) & 1
            is_one = bit.astype(np.float32)
            in_own, in_after = k_own + node, k_after + ((key + node * 2531) & (SLOTS - 1))
            p_own, p_after, seen = own.take(in_own), after.take(in_after), after_seen.take(in_after)
            x[:, 0] = nodes.take(node)
            for j, row in enumerate(rows):
                x[:, 1 + j] = table.take(row + node)
            x[:, -2], x[:, -1] = stretch(p_own), stretch(p_after)
            chosen = np.minimum(seen, 3) * np.int64(size) + k
            w = weights.take(chosen, axis=0)
            raw = np.einsum("ij,ij->i", w, x).clip(-7.9, 7.9)
            p = 1 / (1 + np.exp(-raw))
            w += (np.float32(RATE) * (is_one - p))[:, None] * x
            weights[chosen] = w
            bucket = k_corrected + np.rint(raw * np.float32(1.5)).astype(np.int64)
            fared = corrected.take(bucket)
            corrected[bucket] = fared + np.float32(0.02) * (is_one - fared)
            p = np.float32(0.75) * p + np.float32(0.25) * fared
            chance *= np.abs(1 - is_one - p)
            times = own_seen.take(in_own)
            own[in_own] = (p_own + slow.take(times) * (is_one - p_own)).clip(1e-4, 1 - 1e-4)
            own_seen[in_own] = np.minimum(times, 254) + 1
            after[in_after] = (p_after + fast.take(seen) * (is_one - p_after)).clip(0.01, 0.99)
            after_seen[in_after] = np.minimum(seen, 254) + 1
            node = 2 * node + bit
        total[:n] += np.log(chance)
    out = np.zeros(size)
    out[order] = total
    return out


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score each row's whole ``text`` by ``model``.

    Returns one row for each row of ``docs`` (``doc_id``, ``text``), repeated ones too: ``doc_id``, ``n_tokens``
    (words and one end), ``n_known`` (those that occur in the training texts), ``base_score`` (log10 probability
    by word counts alone), ``score`` (by the mixed predictions) and ``bits_per_byte``. Upper-case ASCII letters
    count as lower-case ones. Null and empty texts consist of their end. An empty table gives none.
    """
    tables = docs.sparkSession.sparkContext.broadcast((model.frequent, model.frequent_counts, np.log10(model.leaf_mass), model.nodes, model.contexts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts, leaf_mass, nodes, contexts = tables.value
        row = TaskContext.get().partitionId() << 33
        for batch, texts in slices(batches, "text", 4 * SLICE_BYTES):
            tokens, first = tokens_of(texts)
            leaf = leaf_of(tokens)
            context = [k * CONTEXTS + context_of(tokens, first, back) for k, back in enumerate(BACK)]
            pieces = -(-np.diff(first) // STRETCH)
            text = np.repeat(np.arange(len(texts)), pieces)
            cuts = np.append(first[text] + ragged(np.zeros(len(texts), np.int64), pieces) * STRETCH, len(tokens))
            bits = np.bincount(text, np.concatenate([mixed_bits(nodes, contexts, leaf, context, cuts[i : i + 4097]) for i in range(0, len(text), 4096)]), len(texts))
            owner = np.repeat(np.arange(len(texts)), np.diff(first))
            place = np.minimum(np.searchsorted(frequent, tokens), max(len(frequent) - 1, 0))
            known = frequent[place] == tokens if len(frequent) else np.zeros(len(tokens), bool)
            rare_of, rare = owner[~known], tokens[~known]
            order = np.lexsort((rare, rare_of))
            rare_of, rare = rare_of[order], rare[order]
            new = np.flatnonzero(np.append(True, (rare[1:] != rare[:-1]) | (rare_of[1:] != rare_of[:-1]))[: len(rare)])
            others = pa.StructArray.from_arrays([rare[new].view(np.int64), np.diff(np.append(new, len(rare)))], ["word", "times"])
            yield pa.RecordBatch.from_pydict(
                {
                    "row": row + np.arange(len(texts)),
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "n_bytes": texts.sizes,
                    "n_tokens": np.diff(first),
                    "n_known": np.bincount(owner[known], minlength=len(texts)),
                    "known": np.bincount(owner[known], np.log10(counts[place[known]] + 0.5), len(texts)).astype(float),
                    "bits": bits / np.log(10) - np.bincount(owner, leaf_mass[leaf], len(texts)),
                    "others": pa.ListArray.from_arrays(pa.array(np.searchsorted(rare_of[new], np.arange(len(texts) + 1)), pa.int32()), others),
                }
            )
            row += len(texts)

    schema = "row long, doc_id long, n_bytes long, n_tokens long, n_known long, known double, bits double, others array<struct<word:long,times:long>>"
    rows = materialize(docs.select("doc_id", "text").mapInArrow(run, schema), "mixed")
    others = rows.select("row", F.explode("others").alias("o")).select("row", "o.*").join(model.vocabulary, "word", "left")
    weight = F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5)) * F.col("times")
    others = others.groupBy("row").agg(F.sum(weight).alias("rare"), F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("n_rare"))
    counted = F.col("known") + F.coalesce("rare", F.lit(0.0))
    space = float(np.log10(model.tokens + 0.5 * (model.words + 1)))
    found = rows.drop("others").join(others, "row", "left")
    found = found.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (counted - space * F.col("n_tokens")).alias("base_score"),
        (counted + F.col("bits")).alias("score"),
        "n_bytes",
    )
    return found.withColumn("bits_per_byte", -F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).drop("n_bytes")


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents that no model learns from, and documents without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 1, F.lit(True))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from the documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn(docs.where(~held_out()))
    found = score(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return found.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
