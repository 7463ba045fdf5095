"""A job table keyed by queue_id, kept current by merging record batches.

Each merge appends the batch's winning version per queue_id as a delta of a
keyed table (see ``gridlake.sinks.keyed``); reading picks the winning version
per queue_id over all deltas: the later last_update, then the higher status
ordinal. A failed merge leaves no committed delta, and merging a batch again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators.latest import job_info_latest
from gridlake.sinks import keyed


def merge_batch(spark: SparkSession, table_root: str, batch: DataFrame, job_states: DataFrame) -> str:
    """Upsert ``batch`` into the keyed table; return the delta written. Merging a batch again changes nothing."""

    def reduce(df: DataFrame) -> DataFrame:
        return job_info_latest(df, job_states)

    return keyed.merge(reduce(batch), table_root, reduce)


def read_jobs(spark: SparkSession, table_root: str, job_states: DataFrame) -> DataFrame | None:
    """The current job table: one row per queue_id, the winning version's columns unchanged."""
    return keyed.read_keyed(spark, table_root, lambda df: job_info_latest(df, job_states))


def compact_jobs(spark: SparkSession, table_root: str, job_states: DataFrame) -> str | None:
    """Rewrite the job table as one compaction that later reads start from."""
    return keyed.compact(spark, table_root, lambda df: job_info_latest(df, job_states))
