"""Finding secrets in whole texts: fixed forms, and hard-to-guess values where a credential is named."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.guessing import LONGEST, guesses, rank_words
from gridlake.llm.language import NOT_LETTER
from gridlake.llm.text import Texts, byte_hashes, materialize, slices, split_words
from gridlake.sources.tables import read_table

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "guess"]
#: An assignment to a name that holds secrets, in lower-case text; the value needs 6 characters.
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ASSIGN_LENGTH = 6
#: An access key id of 20 characters or more.
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
#: Lower-case hexadecimal runs of at least this length.
HEX_LENGTH = 24
NOT_HEX = np.array([chr(b) not in "0123456789abcdef" for b in range(256)])
#: Wider credential contexts, whose values are kept only if they are hard to guess.
CONTEXT = re.compile(
    rb"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api_?key|private_?key|auth_?key)["']?\x20*(?:[:=]|\x20is\x20)\x20*(?:"([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"'<>,;]{6,}))"""
)
#: Values that take fewer than ten to the power of this many guesses aren't secrets.
HARD_TO_GUESS = 10.0
#: Words of the dictionary that guesses are made with.
DICTIONARY_WORDS = 30_000

SPANS = "array<struct<kind:string,start:long,end:long,guesses:double>>"


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The words that occur in most texts of ``docs``, and in two at least, most common first.

    These are all words above the number of texts that at most ``size`` words reach. Values of named credentials don't count, so that a secret copied to many texts doesn't become a word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches, "text"):
            data = np.insert(texts.data, texts.offsets[1:], 10)
            for m in CONTEXT.finditer(data.tobytes()):
                a, b = m.span(m.lastindex)
                data[a:b] = 32
            words = split_words(Texts(data, texts.offsets + np.arange(len(texts.offsets))), NOT_LETTER)
            row = np.repeat(np.arange(len(texts)), np.diff(words.first))
            _, where, word = np.unique(byte_hashes(data, words.start, words.end), return_index=True, return_inverse=True)
            if len(where):
                n = np.bincount(np.unique(row * len(where) + word) % len(where), minlength=len(where))
                raw = data.tobytes()
                found = [raw[a:b].decode() for a, b in zip(words.start[where].tolist(), words.end[where].tolist())]
                yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": n}).filter(pa.array([3 <= len(w) <= LONGEST for w in found]))

    counts = docs.select(F.lower("text").alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Steps of a few percent in the number of texts, so the summary is small however many words there are.
    step = F.floor(F.log2("n") * 16).alias("step")
    counts = materialize(counts.where("n > 1").select("word", "n", step), "word-counts")
    least, words = 1 << 30, 0
    for r in sorted(counts.groupBy("step").count().collect(), reverse=True):
        words += r["count"]
        if words > size:
            break
        least = r["step"]
    return [r["word"] for r in sorted(counts.where(F.col("step") >= least).collect(), key=lambda r: (-r["n"], r["word"]))]


def scan(texts: Texts, ranks: dict[str, int]) -> dict[str, np.ndarray]:
    """Spans in all texts as byte ranges, by text, start and kind; ``guesses`` is a power of ten or NaN.

    Guesses are made with the dictionary ``ranks``.
    """
    # A line feed after each text keeps matches inside it.
    ends = texts.offsets[1:]
    joined = np.insert(texts.data, ends, 10).tobytes()
    lower = joined.lower()
    found: list[tuple[int, int, int, float]] = []
    covered: list[tuple[int, int]] = []
    for m in ASSIGN.finditer(lower):
        if m.end(1) - m.start(1) >= ASSIGN_LENGTH:
            found.append((m.start(), 0, m.end(), np.nan))
            covered.append(m.span())
    found += [(m.start(), 1, m.end(), np.nan) for m in ACCESS.finditer(joined)]
    runs = split_words(Texts(np.frombuffer(joined, np.uint8), np.array([0, len(joined)])), NOT_HEX)
    long = runs.end - runs.start >= HEX_LENGTH
    found += [(a, 2, b, np.nan) for a, b in zip(runs.start[long].tolist(), runs.end[long].tolist())]
    known = np.array(covered, np.int64).reshape(-1, 2)
    for m in CONTEXT.finditer(lower):
        a, b = m.span(m.lastindex)
        k = int(np.searchsorted(known[:, 0], a, side="right")) - 1
        if k >= 0 and known[k, 1] >= b:
            continue
        value = joined[a:b].decode("utf-8", "replace")
        cost = guesses(value, ranks)
        if cost >= HARD_TO_GUESS:
            found.append((a, 3, b, cost))
    found.sort()
    start, kind, end, cost = (np.array(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4
    row = np.searchsorted(ends + np.arange(len(ends)), start, side="left")
    return {"row": row, "kind": kind, "start": start - row, "end": end - row, "guesses": cost.astype(float)}


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``: the spans in each row's whole ``text``, in characters, end exclusive.

    Spans of different kinds may overlap. Null and empty texts have none.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_words(common_words(docs)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            spans = scan(texts, ranks.value)
            chars = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
            base = chars[texts.offsets[spans["row"]]]
            secrets = pa.StructArray.from_arrays(
                [
                    pa.array([KINDS[k] for k in spans["kind"].tolist()], pa.string()),
                    pa.array(chars[spans["start"]] - base, pa.int64()),
                    pa.array(chars[spans["end"]] - base, pa.int64()),
                    pa.array(spans["guesses"], pa.float64(), from_pandas=True),
                ],
                ["kind", "start", "end", "guesses"],
            )
            first = np.searchsorted(spans["row"], np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id").cast(pa.int64()), "secrets": pa.ListArray.from_arrays(pa.array(first, pa.int32()), secrets)}
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, secrets {SPANS}")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; all other columns and rows stay as they are."""
    ranks = docs.sparkSession.sparkContext.broadcast(rank_words(common_words(docs)))

    def clean(text: bytes, spans: list[tuple[int, int]]) -> str:
        parts, done = [], 0
        for a, b in spans:
            if a >= done:
                parts += [text[done:a], mark.encode()]
            done = max(done, b)
        return b"".join([*parts, text[done:]]).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            spans = scan(texts, ranks.value)
            if len(spans["row"]):
                new, rows = batch.column("text").to_pylist(), spans["row"]
                for row in np.unique(rows).tolist():
                    a, b = np.searchsorted(rows, [row, row + 1])
                    at = texts.offsets[row]
                    own = zip((spans["start"][a:b] - at).tolist(), (spans["end"][a:b] - at).tolist())
                    new[row] = clean(texts.data[at : texts.offsets[row + 1]].tobytes(), list(own))
                k = batch.schema.get_field_index("text")
                batch = batch.set_column(k, batch.schema.field(k), pa.array(new, batch.schema.field(k).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    fixed = F.expr("filter(secrets, s -> s.kind != 'guess')")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"CAST(size(filter(secrets, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
