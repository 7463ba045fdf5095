"""Merging the small files of a partitioned table into few large ones.

All partitions with more files than their size needs are rewritten by one job, into a folder inside
the table that readers don't see. Once its row counts are confirmed, each new partition folder takes
the place of the old one by a rename. The old folders are kept, under ``_replaced-...``, for readers
that still use them and for their owner to remove. A run that fails or is stopped at any point
leaves the old or the new files of each partition; if it is killed between the two renames of a
partition, ``restore`` puts the old folder back, and every compaction starts with that.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridlake import fs

_REPLACED = "_replaced-"


def partition_files(spark: SparkSession, path: str, partition_by: Sequence[str] = ("year", "month")) -> DataFrame:
    """Per partition: its folder, number of data files, bytes and rows, read from file footers."""
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"), *partition_by)
    folder = F.regexp_extract(F.min("file"), f"((?:/[^/]+){{{len(partition_by)}}})/[^/]+$", 1)
    return files.agg(F.count("*").alias("n")).groupBy(*partition_by).agg(
        folder.alias("folder"), F.count("*").alias("files"), F.sum("size").alias("bytes"), F.sum("n").alias("rows")
    )


def restore(spark: SparkSession, path: str, depth: int) -> None:
    """Put back partitions, ``depth`` folders deep, that a killed run took away and didn't replace."""

    def visit(kept: str, folder: str, level: int) -> None:
        for name in fs.list_dirs(spark, fs.join(kept, folder) if folder else kept):
            inner = f"{folder}/{name}" if folder else name
            if level < depth:
                visit(kept, inner, level + 1)
            elif not fs.exists(spark, fs.join(path, inner)):
                fs.rename(spark, fs.join(kept, inner), fs.join(path, inner))

    for name in fs.list_dirs(spark, path):
        if name.startswith(_REPLACED):
            visit(fs.join(path, name), "", 1)


def _replace(spark: SparkSession, path: str, staging: str, kept: str, folder: str) -> None:
    old, new, aside = fs.join(path, folder), fs.join(staging, folder), fs.join(kept, folder)
    fs.mkdirs(spark, aside.rsplit("/", 1)[0])
    if not fs.rename(spark, old, aside):
        raise OSError(f"{old} can't be moved aside; its files are unchanged")
    moved = False
    try:
        moved = fs.rename(spark, new, old)
    finally:
        if not moved:
            fs.rename(spark, aside, old)
    if not moved:
        raise OSError(f"{new} can't take the place of {old}, which is unchanged")


def compact(spark: SparkSession, path: str, partition_by: Sequence[str] = ("year", "month"), target_mb: int = 512) -> DataFrame:
    """Rewrite the partitions of the Parquet table at ``path`` towards files of ``target_mb``.

    Rows don't change, and partitions that have few enough files aren't touched. Returns one row per
    partition: its values, ``rows``, ``files_before`` and ``files_after``.
    """
    restore(spark, path, len(partition_by))
    # One row for each partition of the table.
    before = partition_files(spark, path, partition_by).collect()
    wanted = {r["folder"]: max(1, ceil(r["bytes"] / (target_mb << 20))) for r in before}
    many = [r for r in before if r["files"] > wanted[r["folder"]]]
    if many:
        _rewrite(spark, path, partition_by, many, wanted)
    after = partition_files(spark, path, partition_by) if many else None
    found = {r["folder"]: r for r in (after.collect() if after else before)}
    schema = spark.read.parquet(path).select(*partition_by).schema.add("rows", "long").add("files_before", "long").add("files_after", "long")
    rows = [(*(r[c] for c in partition_by), found[r["folder"]]["rows"], r["files"], found[r["folder"]]["files"]) for r in before]
    return spark.createDataFrame(rows, schema)


def _rewrite(spark: SparkSession, path: str, partition_by: Sequence[str], many: list[Row], wanted: dict[str, int]) -> None:
    tag = uuid.uuid4().hex[:12]
    staging, kept = fs.join(path, f"_compacted-{tag}"), fs.join(path, f"{_REPLACED}{tag}")
    folders = [unquote(r["folder"]).strip("/") for r in many]
    rows = spark.read.option("basePath", path).schema(spark.read.parquet(path).schema).parquet(*[fs.join(path, f) for f in folders])
    # Rows of a partition are dealt out evenly over as many tasks as it shall have files.
    sizes = spark.createDataFrame([(*(r[c] for c in partition_by), wanted[r["folder"]]) for r in many], rows.select(*partition_by).schema.add("__files", "integer"))
    same = [rows[c].eqNullSafe(sizes[c]) for c in partition_by]
    dealt = rows.join(F.broadcast(sizes), same).select(*[rows[c] for c in rows.columns], (F.monotonically_increasing_id() % F.col("__files")).alias("__file"))
    tasks = sum(wanted[r["folder"]] for r in many)
    try:
        dealt.repartition(tasks, *partition_by, "__file").drop("__file").write.partitionBy(*partition_by).parquet(staging)
        written = {unquote(r["folder"]).strip("/"): r["rows"] for r in partition_files(spark, staging, partition_by).collect()}
        if written != {f: r["rows"] for f, r in zip(folders, many)}:
            raise RuntimeError(f"the compacted files in {staging} hold other rows than the table; nothing was replaced")
        for folder in folders:
            _replace(spark, path, staging, kept, folder)
    finally:
        if fs.exists(spark, staging):
            fs.delete_own(spark, staging)
