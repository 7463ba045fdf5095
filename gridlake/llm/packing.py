"""Packing documents into fixed-size token sequences with little padding.

Each document becomes its token ids and one separator. Whole sequences are cut off from the
front; the rest, shorter than a sequence, is combined with the rests of other documents. How
many rests of which length share a sequence comes from a cutting-stock program over the
histogram of lengths (``cutting``). Documents are then ranked within their length class, and
the rank alone says which sequence a piece belongs to, so the assignment is one join with a
table whose size depends on the sequence length only.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.bpe import byte_level_encoder
from gridlake.llm.cutting import cut
from gridlake.llm.text import materialize, slices
from gridlake.sources.tables import read_table

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: Lengths are planned in steps of this many tokens; a sequence may stay that much short per piece.
GRAIN = 8
#: Pieces of one length class that are ranked together in a task.
RANKED_TOGETHER = 50_000


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 1024, separator: int = 0, with_ids: bool = False) -> DataFrame:
    """Cut each document's ids into pieces of ``size`` tokens and one shorter rest.

    ``docs`` needs columns ``doc_id`` and ``text``; null text counts as empty and gives one piece
    holding the separator. ``with_ids`` adds the ids themselves as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        for batch, texts in slices(batches, "text"):
            ids, first = encoder.encode(texts)
            ids = np.insert(ids, first[1:], separator).astype("<u4")
            first = first + np.arange(len(first))
            tokens = np.diff(first)
            pieces = -(-tokens // size)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(size, tokens[doc] - start)
            begin = first[doc] + start
            parts = [ids[a:b] for a, b in zip(begin.tolist(), (begin + length).tolist())]
            columns = {
                "doc_id": batch.column("doc_id").cast(pa.int64()).take(pa.array(doc)),
                "start": start,
                "length": length,
                "ids_crc32": np.fromiter(map(zlib.crc32, parts), np.int64, len(parts)),
                "doc_tokens": tokens[doc],
            }
            if with_ids:
                columns["ids"] = pa.array([p.tobytes() for p in parts], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES + (", ids binary" if with_ids else ""))


def sequence_slots(spark: SparkSession, classes: dict[int, int], size: int, grain: int) -> DataFrame:
    """Where the pieces of each length class go: ranks ``low`` to ``high`` fill ``each`` places of
    consecutive sequences from ``sequence`` on."""
    lengths = np.array(sorted(classes), np.int64)
    rows, sequence = [], 0
    taken = np.zeros(len(lengths), np.int64)
    for pattern, times in cut(lengths, np.array([classes[x] for x in lengths.tolist()], np.int64), size // grain):
        for k in np.flatnonzero(pattern):
            low, each = int(taken[k]), int(pattern[k])
            taken[k] += each * times
            rows.append((int(lengths[k]), low, int(taken[k]), each, sequence))
        sequence += times
    return spark.createDataFrame(rows, "class long, low long, high long, each long, sequence long")


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, separator: int = 0, with_ids: bool = False) -> DataFrame:
    """Assign every token of ``docs`` to a place in a sequence of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence, gapless from 0.
    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    grain = GRAIN if size % GRAIN == 0 else 1
    pieces = materialize(token_pieces(docs, tokenizer, size, separator, with_ids), "pieces")
    pieces = pieces.withColumn("class", F.ceil(F.col("length") / grain).cast("long"))
    # At most size / grain rows.
    classes = {r["class"]: r["count"] for r in pieces.groupBy("class").count().collect()}
    spark = docs.sparkSession
    if not classes:
        return pieces.drop("class").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    groups = F.create_map(*[F.lit(x) for k, n in classes.items() for x in (k, 1 + n // RANKED_TOGETHER)])
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), groups[F.col("class")]))
    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        pieces.groupBy("class", "part")
        .count()
        .select("class", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("class", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(parts, ["class", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    slots = F.broadcast(sequence_slots(spark, classes, size, grain))
    placed = ranked.join(slots, "class").where("rank >= low AND rank < high")
    placed = placed.withColumn("sequence_id", F.expr("sequence + (rank - low) DIV each"))
    earlier = Window.partitionBy("sequence_id").orderBy("class", "rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]
    return placed.select(*names, "sequence_id", offset)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of at most 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, tables_dir, "documents"), tokenizer)
