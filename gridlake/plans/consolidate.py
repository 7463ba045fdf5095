"""Consolidation: batch folders -> one lake table, replaced whole on each run.

The three monitoring datasets arrive as lists of batch folders. A run reads
and counts each folder, skips and reports the unusable ones, leaves empty ones
out, derives the time partition columns from the dataset's epoch column (when
it has one), combines the folders by column position and replaces the target
table. When no folder is usable nothing is written and the previous table
stays as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from gridlake.functions.time import with_year_month
from gridlake.operators.stats import observed_stats, stats_aggregates
from gridlake.sinks.tables import WriteResult, write_table
from gridlake.sources.batches import (
    BatchScan,
    drop_empty_batches,
    read_alike,
    scan_batches,
    scan_report,
    union_batches,
)

PARTITION_COLUMNS = ("year", "month")

# Epoch column and unit of each monitoring dataset.
TRACE_TIME = ("finaltimestamp", "ms")
JOB_INFO_TIME = ("job_submit_timestamp", "s")


@dataclass
class ConsolidationResult:
    scans: list[BatchScan]
    written: bool
    write: WriteResult | None
    stats: DataFrame | None = None

    def report(self, spark: SparkSession) -> DataFrame:
        return scan_report(spark, self.scans)

    @property
    def rows_written(self) -> int:
        return sum(s.rows for s in self.scans if s.status == "ok")


def combined_batches(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    *,
    time_col: str | None = None,
    unit: str | None = None,
    tz: str = "UTC",
    on_error: str = "skip",
    by: str = "position",
    pattern: str = "data/*.parquet",
) -> tuple[list[BatchScan], DataFrame | None]:
    """Scan the folders and combine the usable ones; ``None`` when none is usable."""
    if time_col is not None and unit is None:
        raise ValueError("the epoch unit of the time column must be given")
    scans = scan_batches(spark, root, folders, required_column=time_col, on_error=on_error, pattern=pattern)
    usable = drop_empty_batches(scans)
    if not usable:
        return scans, None
    combined = read_alike(spark, usable)
    if combined is not None:
        frames = [combined]
    else:
        frames = [s.frame for s in usable]
    if time_col is not None:
        frames = [with_year_month(f, time_col, unit, tz) for f in frames]
    return scans, union_batches(frames, by=by)


def consolidate(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    target: str,
    *,
    time_col: str | None = None,
    unit: str | None = None,
    tz: str = "UTC",
    on_error: str = "skip",
    by: str = "position",
    pattern: str = "data/*.parquet",
    format: str = "parquet",
    compression: str | None = "snappy",
    max_rows_per_file: int | None = None,
    target_file_mb: int | None = None,
    observe: Sequence[Column] = (),
    collect_stats: bool = False,
) -> ConsolidationResult:
    """Merge batch folders into the table at ``target``.

    With ``time_col`` the table is partitioned by ``year`` and ``month`` of
    that epoch column (``unit`` 'ms' or 's', wall clock of ``tz``); without,
    it is written unpartitioned with the columns unchanged. ``format`` names any
    table format that the session has a writer for, such as ``delta``. With
    ``collect_stats`` the write also gathers column statistics of the rows
    written (exact counts and extremes, estimated distinct counts), returned
    as ``result.stats`` without reading the table again.
    """
    scans, combined = combined_batches(
        spark, root, folders, time_col=time_col, unit=unit, tz=tz, on_error=on_error, by=by, pattern=pattern
    )
    if combined is None:
        return ConsolidationResult(scans, False, None)
    partition_by = PARTITION_COLUMNS if time_col is not None else ()
    aggregates = list(observe) + (stats_aggregates(combined) if collect_stats else [])
    result = write_table(
        combined,
        target,
        partition_by=partition_by,
        format=format,
        compression=compression,
        max_rows_per_file=max_rows_per_file,
        target_file_mb=target_file_mb,
        observe=aggregates,
    )
    stats = observed_stats(spark, result.metrics, combined.schema.fields) if collect_stats else None
    return ConsolidationResult(scans, True, result, stats)


def consolidate_trace(spark: SparkSession, root: str, folders: Sequence[str], target: str, **kw) -> ConsolidationResult:
    """Trace batches -> table partitioned by UTC month of epoch-millisecond ``finaltimestamp``."""
    col, unit = TRACE_TIME
    return consolidate(spark, root, folders, target, time_col=col, unit=unit, **kw)


def consolidate_job_info(spark: SparkSession, root: str, folders: Sequence[str], target: str, **kw) -> ConsolidationResult:
    """Job-record batches -> table partitioned by UTC month of epoch-second ``job_submit_timestamp``."""
    col, unit = JOB_INFO_TIME
    return consolidate(spark, root, folders, target, time_col=col, unit=unit, **kw)


def consolidate_plain(spark: SparkSession, root: str, folders: Sequence[str], target: str, **kw) -> ConsolidationResult:
    """Parsed job-description batches -> unpartitioned table, columns unchanged."""
    return consolidate(spark, root, folders, target, **kw)
