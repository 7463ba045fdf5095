"""Batch folders: one slice of a dataset each, laid out as ``<root>/<folder>/data/*.parquet``.

Each folder is read and counted on its own so that a missing, unreadable or
incomplete folder is pinned to its name, reported and skipped, while the others
go on. Counting a Parquet folder reads only file footers, so it is cheap, and
it surfaces corrupt footers that schema inference alone would miss.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake import fs

REPORT_SCHEMA = "folder string, status string, rows bigint, error string"


@dataclass
class BatchScan:
    """Outcome of reading one batch folder."""

    folder: str
    status: str  # 'ok', 'empty' or 'skipped'
    rows: int | None
    error: str | None
    frame: DataFrame | None
    path: str | None = None


def batch_path(root: str, folder: str, pattern: str = "data/*.parquet") -> str:
    return fs.join(root, folder, pattern) if pattern else fs.join(root, folder)


def scan_batch(
    spark: SparkSession, root: str, folder: str, pattern: str = "data/*.parquet", schema: T.StructType | None = None
) -> DataFrame:
    """Read one batch folder, inferring its schema from the Parquet footers if none is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(batch_path(root, folder, pattern))


def _has_column(df: DataFrame, name: str) -> bool:
    return any(c.lower() == name.lower() for c in df.columns)


def _scan_one(spark, root, folder, pattern, required_column) -> BatchScan:
    path = batch_path(root, folder, pattern)
    try:
        df = scan_batch(spark, root, folder, pattern)
        rows = df.count()
    except Exception as exc:  # any read failure skips the folder and is reported
        message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        return BatchScan(folder, "skipped", None, f"{type(exc).__name__}: {message}"[:1000], None)
    if rows == 0:
        # Empty folders never join the union, so their schema is not checked.
        return BatchScan(folder, "empty", 0, None, None)
    if required_column and not _has_column(df, required_column):
        return BatchScan(folder, "skipped", None, f"column {required_column!r} is missing", None)
    return BatchScan(folder, "ok", rows, None, df, path)


def scan_batches(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    *,
    required_column: str | None = None,
    on_error: str = "skip",
    pattern: str = "data/*.parquet",
    parallelism: int = 8,
) -> list[BatchScan]:
    """Read and count each listed folder, in list order.

    A folder that is missing, unreadable or lacks ``required_column`` is
    reported as 'skipped' (or raises, with ``on_error="fail"``). Folders are
    counted concurrently: each count is a small job over footers.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scans = list(pool.map(lambda f: _scan_one(spark, root, f, pattern, required_column), folders))
    if on_error == "fail":
        bad = [s for s in scans if s.status == "skipped"]
        if bad:
            raise RuntimeError(f"batch folder {bad[0].folder!r} is unusable: {bad[0].error}")
    return scans


def scan_report(spark: SparkSession, scans: Iterable[BatchScan]) -> DataFrame:
    """Per-folder report: folder, status, rows (null when skipped), error."""
    rows = [(s.folder, s.status, s.rows, s.error) for s in scans]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def drop_empty_batches(scans: Iterable[BatchScan]) -> list[BatchScan]:
    """Keep folders that hold rows; empty ones never take part in the union."""
    return [s for s in scans if s.status == "ok"]


def batch_row_counts(spark: SparkSession, scans: Iterable[BatchScan]) -> DataFrame:
    """Rows per readable folder."""
    rows = [(s.folder, s.rows) for s in scans if s.status != "skipped"]
    return spark.createDataFrame(rows, "folder string, rows bigint")


def _align_by_position(frames: Sequence[DataFrame]) -> list[DataFrame]:
    first = frames[0]
    names = first.columns
    width = len(names)
    for df in frames[1:]:
        if len(df.columns) != width:
            raise ValueError(
                f"batches differ in column count ({width} against {len(df.columns)}); "
                "combining by position needs equal widths"
            )
    # A column whose type differs between batches becomes text everywhere,
    # so the result never depends on the session's ANSI casting rules.
    drifting = {
        i for i in range(width)
        if len({df.schema.fields[i].dataType.simpleString() for df in frames}) > 1
    }
    aligned = []
    for df in frames:
        cols = [
            (F.col(f"`{c}`").cast(T.StringType()) if i in drifting else F.col(f"`{c}`")).alias(names[i])
            for i, c in enumerate(df.columns)
        ]
        aligned.append(df.select(*cols))
    return aligned


def union_batches(frames: Sequence[DataFrame], by: str = "position") -> DataFrame:
    """Bag union of batch frames, repeated rows kept.

    ``by="position"`` matches columns by position, named by the first frame;
    ``by="name"`` matches them by name in the first frame's order and fails
    when a frame has a column the others lack.
    """
    if not frames:
        raise ValueError("no batches to combine")
    if by == "position":
        aligned = _align_by_position(frames)
        return reduce(DataFrame.union, aligned)
    if by == "name":
        names = {c.lower() for c in frames[0].columns}
        for df in frames[1:]:
            other = {c.lower() for c in df.columns}
            if other != names:
                raise ValueError(f"batches differ in columns: {sorted(names ^ other)}")
        return reduce(lambda a, b: a.unionByName(b), frames)
    raise ValueError("by must be 'position' or 'name'")


def read_alike(spark: SparkSession, scans: Sequence[BatchScan]) -> DataFrame | None:
    """One scan over all folders when they share one schema (same names and types in order).

    Then matching by name and by position agree, and a single multi-path
    read packs small files into balanced tasks instead of planning one scan
    per folder. Returns None when the schemas differ.
    """
    frames = [s.frame for s in scans]
    if not frames:
        return None
    first = frames[0].schema
    if any(f.schema != first for f in frames[1:]):
        return None
    return spark.read.schema(first).parquet(*[s.path for s in scans])
