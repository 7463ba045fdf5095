"""Consolidation runs published as table versions, and comparisons between versions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.plans.consolidate import PARTITION_COLUMNS, combined_batches
from gridlake.sinks.versions import complete_versions, publish_version, read_version


def consolidate_snapshot(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    snapshot_root: str,
    *,
    time_col: str | None = None,
    unit: str | None = None,
    tz: str = "UTC",
    on_error: str = "skip",
) -> int | None:
    """Consolidate batch folders into a new version under ``snapshot_root``.

    Returns the version number, or None when no folder was usable (then no
    version is published).
    """
    _, combined = combined_batches(spark, root, folders, time_col=time_col, unit=unit, tz=tz, on_error=on_error)
    if combined is None:
        return None
    partition_by = PARTITION_COLUMNS if time_col is not None else ()
    return publish_version(combined, snapshot_root, partition_by=partition_by)


def month_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def version_month_counts(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """Rows per (version, year, month) over every complete version."""
    parts = [
        month_counts(read_version(spark, snapshot_root, v)).select(
            F.lit(v).cast("int").alias("version"), "year", "month", "rows"
        )
        for v in complete_versions(spark, snapshot_root)
    ]
    if not parts:
        return spark.createDataFrame([], "version int, year int, month int, rows bigint")
    return reduce(DataFrame.unionByName, parts)


def month_diff(spark: SparkSession, snapshot_root: str, v1: int, v2: int) -> DataFrame:
    """Per (year, month) in either version: rows in each and the change."""
    a = month_counts(read_version(spark, snapshot_root, v1)).withColumnRenamed("rows", "rows_v1")
    b = month_counts(read_version(spark, snapshot_root, v2)).withColumnRenamed("rows", "rows_v2")
    cond = a.year.eqNullSafe(b.year) & a.month.eqNullSafe(b.month)
    j = a.join(b, cond, "full")
    out = j.select(
        F.coalesce(a.year, b.year).alias("year"),
        F.coalesce(a.month, b.month).alias("month"),
        F.coalesce("rows_v1", F.lit(0)).alias("rows_v1"),
        F.coalesce("rows_v2", F.lit(0)).alias("rows_v2"),
    )
    return out.withColumn("delta", F.col("rows_v2") - F.col("rows_v1"))


def publish_latest(spark: SparkSession, snapshot_root: str, schema: str, name: str) -> int:
    """Point view ``schema.name`` at the latest complete version; return that version."""
    from gridlake.plans.catalog import publish_view
    from gridlake.sinks.versions import latest_version, version_path

    version = latest_version(spark, snapshot_root)
    if version is None:
        raise FileNotFoundError(f"no complete version under {snapshot_root}")
    publish_view(spark, schema, name, version_path(snapshot_root, version))
    return version
