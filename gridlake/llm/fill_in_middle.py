"""Rearranging texts for fill-in-the-middle training, assembled by a secondary sort.

Each text is cut into pieces of whole units. A piece carries its text's row and its position in the
output; one shuffle by row, sorted by position, puts the pieces side by side, so that a task streams
them and never gathers a text. Restoring the original reads the output's pieces alone, tells the
parts by their marks, and sorts them once more where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.text import Texts, slices
from gridlake.sources.tables import read_table

#: Marks before the parts of an output, in the order of the parts in the original.
PREFIX, MIDDLE, SUFFIX = MARKS = (b"<P>", b"<M>", b"<S>")
#: Units of a piece.
PIECE_UNITS = 8192

LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])

_TEXT_FIELDS = "row long, doc_id long, n long, form string, prefix_chars long, middle_chars long"
PIECES = f"{_TEXT_FIELDS}, position long, piece binary"


class Sink(Protocol):
    """Takes the pieces of one text in order, as the digests of ``hashlib`` do."""

    def update(self, piece: bytes) -> None: ...

    def hexdigest(self) -> str: ...


class WholeText:
    """A sink that keeps the text itself."""

    def __init__(self) -> None:
        self.pieces: list[bytes] = []

    def update(self, piece: bytes) -> None:
        self.pieces.append(piece)

    def hexdigest(self) -> str:
        return b"".join(self.pieces).decode()


def units(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where each unit starts, a run of ASCII letters or any other character, and each text's first unit."""
    letter = LETTER[texts.data]
    starts = (texts.data & 0xC0) != 0x80
    follows = letter[1:] & letter[:-1]
    cuts = texts.offsets[1:-1]
    follows[cuts[(cuts > 0) & (cuts < len(letter))] - 1] = False
    starts[1:] &= ~follows
    start = np.flatnonzero(starts)
    return start, np.searchsorted(start, texts.offsets)


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 drawn for a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12)]


def cut(docs: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20, piece_units: int = PIECE_UNITS) -> DataFrame:
    """Pieces of the rearranged texts of ``docs`` (``doc_id``, ``text``), in no order.

    Of the texts, ``rearranged`` percent are split in three at two drawn units and put as prefix, suffix and
    middle (``psm``); ``suffix_first`` percent of these start with the suffix instead (``spm``). The others,
    empty texts and those that contain a mark already stay as they are (``plain``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            start, first = units(texts)
            chars = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
            rows: list[tuple] = []
            for i, (row, doc_id) in enumerate(zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist())):
                a, b = int(texts.offsets[i]), int(texts.offsets[i + 1])
                text, n = texts.data[a:b].tobytes(), int(first[i + 1] - first[i])
                own = np.append(start[first[i] : first[i + 1]], b)
                h = draws(doc_id, seed)
                if not text or h[2] % 100 >= rearranged or any(mark in text for mark in MARKS):
                    form, parts, sizes = "plain", [(b"", 0, n)], (None, None)
                else:
                    x, y = sorted((h[0] % (n + 1), h[1] % (n + 1)))
                    prefix, middle, suffix = (PREFIX, 0, x), (MIDDLE, x, y), (SUFFIX, y, n)
                    form = "spm" if h[3] % 100 < suffix_first else "psm"
                    parts = [suffix, prefix, middle] if form == "spm" else [prefix, suffix, middle]
                    sizes = tuple(int(chars[own[v]] - chars[own[u]]) for _, u, v in (prefix, middle))
                position = 0
                for mark, u, v in parts:
                    for k in range(u, max(v, u + 1), piece_units):
                        piece = text[own[k] - a : own[min(k + piece_units, v)] - a]
                        rows.append((row, doc_id, n, form, *sizes, position, mark + piece if k == u else piece))
                        position += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] + [pa.int64()] * 3 + [pa.binary()])], names)

    names = [field.split()[0] for field in PIECES.split(", ")]
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return numbered.mapInArrow(run, PIECES)


def _streamed(sorted_pieces: DataFrame, each: Callable[[], Callable[[tuple], Iterator[tuple]]], schema: str) -> DataFrame:
    """Call a fresh ``each()`` with every row of a partition in order, and with None at its end."""
    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]] for f in schema.split(", ")]
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = each()
        for batch in batches:
            rows = [out for row in zip(*(c.to_pylist() for c in batch.columns)) for out in step(row)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
        if rows := list(step(None)):
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return sorted_pieces.mapInArrow(run, schema)


def assemble(pieces: DataFrame, sink: Callable[[], Sink] = WholeText) -> DataFrame:
    """Outputs and restored originals from the ``pieces`` of texts.

    Returns one row per text: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``, and what
    ``sink`` makes of the ``output`` and of the text ``restored`` from it: the texts themselves, or a digest.
    """
    assembled = f"{_TEXT_FIELDS}, part long, position long, piece binary, output string"

    def put_in_order() -> Callable[[tuple | None], Iterator[tuple]]:
        text: tuple | None = None
        out, part = sink(), 0

        def step(row: tuple | None) -> Iterator[tuple]:
            nonlocal text, out, part
            if text is not None and (row is None or row[0] != text[0]):
                # Sorted last, after all parts of the text.
                yield *text, len(MARKS), 0, None, out.hexdigest()
            if row is None:
                return
            *fields, position, piece = row
            if text is None or fields[0] != text[0]:
                text, out, part = tuple(fields), sink(), 0
            out.update(piece)
            if fields[3] != "plain" and piece[:3] in MARKS:
                part, piece = MARKS.index(piece[:3]), piece[3:]
            yield fields[0], None, None, None, None, None, part, position, piece, None

        return step

    def restore() -> Callable[[tuple | None], Iterator[tuple]]:
        original = sink()

        def step(row: tuple | None) -> Iterator[tuple]:
            nonlocal original
            if row is None:
                return
            if row[-2] is not None:
                original.update(row[-2])
            else:
                yield *row[1:6], row[-1], original.hexdigest()
                original = sink()

        return step

    ordered = pieces.repartition("row").sortWithinPartitions("row", "position")
    outputs = _streamed(ordered, put_in_order, assembled)
    # A text's pieces are in one partition already, so sorting again moves nothing.
    ordered = outputs.sortWithinPartitions("row", "part", "position")
    return _streamed(ordered, restore, f"{_TEXT_FIELDS.removeprefix('row long, ')}, output string, restored string")


def fill_in_middle(docs: DataFrame, **options: int) -> DataFrame:
    """The rearranged text of each row of ``docs`` (``doc_id``, ``text``), with the original restored from it.

    Takes the options of ``cut`` and returns the columns of ``assemble``, one row for each row of ``docs``,
    repeated ones too. Null and empty texts give an empty ``plain`` output; an empty table gives none.
    Further columns are ignored.
    """
    return assemble(cut(docs, **options))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cut points and digests of every document's rearranged and restored text."""
    found = assemble(cut(read_table(spark, tables_dir, "documents")), hashlib.sha256)
    return found.withColumnsRenamed({"output": "output_sha256", "restored": "restored_sha256"})
