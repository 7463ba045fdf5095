"""Keyed tables kept current by appending deltas and reducing on read.

A keyed table (one row per key: the current job record, a job's latest
status, a window's count) is stored as a folder of *deltas*: each merge writes
only the incoming batch, already reduced to one row per key, as a new
subfolder. Reading applies the same reduction over all deltas, which gives
the winning row per key. Because the reduction picks a winner (latest
version, maximum), it is idempotent: a batch written twice, for example when
a streaming micro-batch is replayed after a restart, changes nothing.

A merge costs as much as the batch, not the table. ``compact`` rewrites the
table as one reduced delta that later reads start from; deltas it covers are
then skipped (and may be removed by the owner of the storage).

A delta counts once its write has committed (Spark's ``_SUCCESS`` marker), so
an interrupted write is never read. Deltas are numbered in write order by a
single writer.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridlake import fs
from gridlake.sinks.tables import write_table

Reducer = Callable[[DataFrame], DataFrame]

_DELTA = re.compile(r"^(d|c)(\d{9})-([0-9a-f]+)$")


def _next_seq(spark: SparkSession, root: str) -> int:
    seqs = [int(m.group(2)) for n in fs.list_dirs(spark, root) if (m := _DELTA.match(n))]
    return max(seqs, default=0) + 1


def live_parts(spark: SparkSession, root: str) -> list[str]:
    """Paths to read, in write order: the latest compaction and the deltas written after it.

    Older deltas aren't looked at, so the work doesn't grow with the table's history.
    """
    named = sorted(((int(m.group(2)), m.group(1), n) for n in fs.list_dirs(spark, root) if (m := _DELTA.match(n))), reverse=True)
    live = []
    for _, kind, name in named:
        if fs.exists(spark, fs.join(root, name, "_SUCCESS")):
            live.append(fs.join(root, name))
            if kind == "c":
                break
    return live[::-1]


# Live deltas after which ``merge`` compacts, bounding what a read has to reduce.
COMPACT_AFTER = 64


def merge(reduced: DataFrame, root: str, reduce: Reducer, compact_after: int | None = COMPACT_AFTER) -> str:
    """Append a reduced batch; compact once more than ``compact_after`` deltas are live."""
    path = append_delta(reduced, root)
    spark = reduced.sparkSession
    if compact_after is not None and len(live_parts(spark, root)) > compact_after:
        compact(spark, root, reduce)
    return path


def append_delta(reduced: DataFrame, root: str, kind: str = "d") -> str:
    """Write a batch already reduced to one row per key as the next delta; return its path."""
    spark = reduced.sparkSession
    name = f"{kind}{_next_seq(spark, root):09d}-{uuid.uuid4().hex[:12]}"
    path = fs.join(root, name)
    write_table(reduced, path, staged=False)
    return path


def read_keyed(spark: SparkSession, root: str, reduce: Reducer) -> DataFrame | None:
    """The current table: ``reduce`` over the live deltas; None before the first merge."""
    parts = live_parts(spark, root)
    if not parts:
        return None
    return reduce(spark.read.parquet(*parts))


def compact(spark: SparkSession, root: str, reduce: Reducer) -> str | None:
    """Rewrite the current table as one compaction; later reads start from it."""
    current = read_keyed(spark, root, reduce)
    if current is None:
        return None
    return append_delta(current, root, kind="c")
