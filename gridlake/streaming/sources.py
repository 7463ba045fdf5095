"""Batch folders read as a stream.

A file stream source picks up each new data file under the watched folders
exactly once; which files were taken is recorded in the query's checkpoint,
so a restarted query continues where it stopped. The schema is declared, never
inferred, so a stray folder cannot change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake import fs
from gridlake.functions.time import epoch_ntz

JOB_TRACE_SCHEMA = T.StructType([
    T.StructField("queue_id", T.LongType()),
    T.StructField("finaltimestamp", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("exit_code", T.IntegerType()),
    T.StructField("message", T.StringType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
    T.StructField("batch", T.StringType()),
])

JOB_INFO_SCHEMA = T.StructType([
    T.StructField("queue_id", T.LongType()),
    T.StructField("job_submit_timestamp", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("split_parent", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("final_status", T.StringType()),
    T.StructField("cpu_time", T.DoubleType()),
    T.StructField("wall_time", T.DoubleType()),
    T.StructField("max_rss_kb", T.LongType()),
    T.StructField("input_files", T.IntegerType()),
    T.StructField("input_bytes", T.LongType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("last_update", T.TimestampNTZType()),
    T.StructField("batch", T.StringType()),
])


def batch_folder_stream(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    pattern: str = "*/data",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of batch folders ``<root>/<folder>/data`` as they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(fs.join(root, pattern))


def event_time(col: str = "finaltimestamp"):
    """Event instant (``timestamp``) of an epoch-millisecond column, as streaming watermarks need."""
    return F.timestamp_millis(F.col(col))


def utc_wall_clock(ts_col) -> F.Column:
    """UTC wall clock (``timestamp_ntz``) of an instant, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts_col), epoch_ntz())
