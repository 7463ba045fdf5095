"""Replacing a whole lake table safely.

A plain Parquet overwrite deletes the old files before the new ones are
written, so a failing write leaves the table empty. ``write_table`` writes the
new table to a fresh staging folder next to the target first. Only when that
write succeeds does the new folder take the place of the old one, by renames.
The old folder is kept beside the table, and its path is returned, for its
owner to remove once no reader uses it. If a run is killed between the two
renames, the next write puts the old folder back before it starts.

Formats with a transaction log replace a table atomically themselves, so they
are overwritten in place.

Writes are rebalanced on the partition columns so each partition gets files of
a balanced size (adaptive execution splits a hot partition over several
tasks) instead of one small file per task and partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import types as T

from gridlake import fs


#: Formats whose overwrite is one atomic step.
TRANSACTIONAL_FORMATS = ("delta", "iceberg", "hudi")


@dataclass
class WriteResult:
    path: str
    partition_by: tuple[str, ...]
    metrics: dict = field(default_factory=dict)
    #: Where the replaced table now lies, if there was one.
    replaced: str | None = None


def _writer(df: DataFrame, partition_by, fmt, compression, max_rows_per_file):
    w = df.write.format(fmt).mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if compression:
        w = w.option("compression", compression)
    if max_rows_per_file:
        w = w.option("maxRecordsPerFile", int(max_rows_per_file))
    return w


def table_schema(df: DataFrame, partition_by: Sequence[str]) -> T.StructType:
    """Schema of the table as read back: data columns, then partition columns."""
    parts = [df.schema[c] for c in partition_by]
    data = [f for f in df.schema.fields if f.name not in set(partition_by)]
    return T.StructType(data + parts)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    format: str = "parquet",
    *,
    compression: str | None = "snappy",
    max_rows_per_file: int | None = None,
    target_file_mb: int | None = None,
    rebalance: bool = True,
    staged: bool = True,
    observe: Sequence[Column] = (),
) -> WriteResult:
    """Replace the whole table at ``path`` with ``df``.

    Partition values absent from ``df`` disappear from the table (static
    overwrite, never dynamic). ``observe`` takes aggregate expressions that are
    computed by the write itself, without a second scan; their values come
    back in ``WriteResult.metrics``. Files hold at most ``max_rows_per_file``
    rows and about ``target_file_mb``, whichever is less.
    """
    spark = df.sparkSession
    partition_by = tuple(partition_by)
    if target_file_mb:
        limits = [max_rows_per_file, rows_for_file_size(df, target_file_mb)]
        max_rows_per_file = min((n for n in limits if n), default=None)
    out = df
    if rebalance:
        out = out.hint("rebalance", *partition_by)
    observation = None
    if observe:
        observation = Observation()
        out = out.observe(observation, *observe)
    if not staged or format in TRANSACTIONAL_FORMATS:
        _writer(out, partition_by, format, compression, max_rows_per_file).save(path)
        return WriteResult(path, partition_by, dict(observation.get) if observation else {})

    restore(spark, path)
    staging = fs.sibling(path, "staging")
    try:
        _writer(out, partition_by, format, compression, max_rows_per_file).save(staging)
    except Exception:
        if fs.exists(spark, staging):
            fs.delete_own(spark, staging)
        raise
    metrics = dict(observation.get) if observation else {}
    return WriteResult(path, partition_by, metrics, swap(spark, staging, path))


def restore(spark: SparkSession, path: str) -> None:
    """Put back the newest replaced folder if a killed run left nothing at ``path``."""
    if fs.exists(spark, path):
        return
    parent, name = path.rstrip("/").rsplit("/", 1)
    kept = [d for d in fs.list_dirs(spark, parent) if d.startswith(f"{name}.__previous-")]
    if kept:
        newest = max(kept, key=lambda d: fs.modified(spark, fs.join(parent, d)))
        fs.rename(spark, fs.join(parent, newest), path)


def swap(spark: SparkSession, staging: str, path: str) -> str | None:
    """Put the folder ``staging`` in the place of ``path``; return where the replaced folder now lies.

    If the new folder can't take its place, the old one is put back. The replaced folder is kept for
    readers that still use it and for its owner to remove.
    """
    previous = None
    if fs.exists(spark, path):
        previous = fs.sibling(path, "previous")
        if not fs.rename(spark, path, previous):
            raise OSError(f"{path} can't be moved aside; the new table is in {staging}")
    else:
        fs.mkdirs(spark, path.rstrip("/").rsplit("/", 1)[0])
    try:
        moved = fs.rename(spark, staging, path)
    except Exception:
        moved = False
    if not moved:
        if previous:
            fs.rename(spark, previous, path)
        raise OSError(f"{staging} can't take the place of {path}")
    return previous


def rows_for_file_size(df: DataFrame, target_file_mb: int) -> int | None:
    """Rows per file that make files of about ``target_file_mb``, from the input's bytes per row.

    Uses the sizes of the files ``df`` reads and its row count; returns None
    when the input is not file-based.
    """
    spark = df.sparkSession
    files = {unquote(urlparse(f).path) for f in df.inputFiles()}
    if not files:
        return None
    folders = {f.rsplit("/", 1)[0] for f in df.inputFiles()}
    total = sum(size for folder in folders for name, size in fs.file_sizes(spark, unquote(folder)).items() if name in files)
    rows = df.count()
    if rows == 0 or total == 0:
        return None
    return max(1, int(target_file_mb * 1024 * 1024 * rows / total))
