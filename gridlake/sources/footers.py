"""Statistics of a table's data files, taken from their Parquet footers.

Every footer already holds the row count, null counts and extremes of its file. Tasks read
the footers side by side, so a table of any size costs a few kilobytes per file and no data
pages. Files whose footers lack these statistics are scanned instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators.stats import file_stats
from gridlake.session import checkpoint_dir

INTEGERS = ("tinyint", "smallint", "int", "bigint")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Footers read by one task.
FILES_PER_TASK = 256


def footer_summary(file: str, column: str) -> tuple[int, int, int | None, int | None] | None:
    """Rows, nulls, minimum and maximum of an integer column of one file; None if its footer doesn't tell."""
    try:
        system, path = pyarrow.fs.FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):  # a file system that only Spark can open
        return None
    footer = pq.read_metadata(path, filesystem=system)
    names = [footer.schema.column(i).path for i in range(footer.num_columns)]
    if column not in names:
        return None
    rows, nulls, extremes = 0, 0, []
    for i in range(footer.num_row_groups):
        group = footer.row_group(i)
        stats = group.column(names.index(column)).statistics
        if stats is None or not stats.has_null_count or not (stats.has_min_max or stats.null_count == group.num_rows):
            return None
        rows += group.num_rows
        nulls += stats.null_count
        extremes += [stats.min, stats.max] if stats.has_min_max else []
    return rows, nulls, min(extremes, default=None), max(extremes, default=None)


def footer_stats(spark: SparkSession, path: str, time_col: str, partition_cols: Sequence[str] = ("year", "month")) -> DataFrame:
    """Per data file of the table at ``path``: partition values, rows, null and min/max of the integer ``time_col``.

    The same rows as ``file_stats`` gives, which reads the whole column. Files without rows are left out.
    """
    table = spark.read.parquet(path)
    kind = table.schema[time_col].dataType.simpleString()
    if kind not in INTEGERS:
        raise ValueError(f"{time_col} is {kind}; only extremes of integer columns are exact in footers")
    files = table.inputFiles()
    values = ["rows", "null_time", "min_time", "max_time"]
    fields = pa.schema([("file", pa.string()), *[(c, pa.string()) for c in partition_cols], *[(v, pa.int64()) for v in values]])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for file in batch.column("file").to_pylist():
                folders = dict(part.split("=", 1) for part in file.split("/")[:-1] if "=" in part)
                parts = [unquote(folders[c]) for c in partition_cols]
                summary = footer_summary(file, time_col) or (None,) * len(values)
                out.append(dict(zip(fields.names, (file, *[None if p == NULL_PARTITION else p for p in parts], *summary))))
            yield pa.RecordBatch.from_pylist(out, schema=fields)

    checkpoint_dir(spark)
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(-(-len(files) // FILES_PER_TASK) or 1)
    ddl = ", ".join(["file string", *[f"`{c}` string" for c in partition_cols], *[f"{v} bigint" for v in values]])
    read_footers = listed.mapInArrow(read, ddl).checkpoint()
    stats = read_footers.where("rows > 0").select(
        "file", *[F.col(c).cast(table.schema[c].dataType) for c in partition_cols], "rows", "null_time",
        *[F.col(c).cast(kind) for c in ("min_time", "max_time")],
    )
    silent = [unquote(r["file"]) for r in read_footers.where("rows IS NULL").select("file").collect()]
    if silent:
        scanned = spark.read.schema(table.schema).option("basePath", path).parquet(*silent)
        stats = stats.unionByName(file_stats(scanned, time_col, partition_cols))
    return stats
