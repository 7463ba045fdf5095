"""Reports about batch deliveries: lateness, partitions touched and redelivery overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.text import norm_key
from gridlake.functions.time import ntz_epoch_micros, year_month_columns
from gridlake.sources.tables import Tables

DAY_S = 86400


def arrival_lag_seconds(ingest_ts: str = "ingest_ts", event_ms: str = "finaltimestamp"):
    """ingest_ts (UTC wall clock) minus the epoch-millisecond event time, in seconds."""
    ingest_us = ntz_epoch_micros(ingest_ts)
    return (ingest_us - F.col(event_ms) * 1000) / F.lit(1e6)


def late_arrivals(job_trace: DataFrame, late_after_s: int = DAY_S) -> DataFrame:
    """Per batch: rows, timed rows, rows arriving over a day after their event, worst lag."""
    lag = arrival_lag_seconds()
    return job_trace.groupBy("batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("finaltimestamp").alias("timed_rows"),
        F.count(F.when(lag > late_after_s, 1)).alias("late_rows"),
        F.max(lag).alias("max_lag_s"),
    )


def late_arrivals_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arriving trace rows per batch and the worst delay."""
    return late_arrivals(Tables(spark, tables_dir).job_trace)


LATE_ARRIVALS_BY_BATCH_SQL = """
SELECT batch, count(*) AS rows, count(finaltimestamp) AS timed_rows,
  count(*) FILTER (WHERE (epoch_us(ingest_ts) - finaltimestamp * 1000) / 1e6 > 86400) AS late_rows,
  max((epoch_us(ingest_ts) - finaltimestamp * 1000) / 1e6) AS max_lag_s
FROM job_trace GROUP BY batch
"""


def partitions_touched(job_trace: DataFrame) -> DataFrame:
    """Rows per (batch, year, month) partition of the consolidated trace table."""
    ym = year_month_columns("finaltimestamp", "ms")
    return job_trace.groupBy("batch", ym["year"].alias("year"), ym["month"].alias("month")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def partitions_touched_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-month partitions each trace batch writes to."""
    return partitions_touched(Tables(spark, tables_dir).job_trace)


PARTITIONS_TOUCHED_BY_BATCH_SQL = """
SELECT batch,
  CAST(year(make_timestamp((finaltimestamp // 1000) * 1000000)) AS INTEGER) AS year,
  CAST(month(make_timestamp((finaltimestamp // 1000) * 1000000)) AS INTEGER) AS month,
  count(*) AS rows
FROM job_trace GROUP BY ALL
"""


def batch_pair_overlap(job_trace: DataFrame) -> DataFrame:
    """Events shared by each pair of batches (batch_a < batch_b).

    Events are first grouped by the set of batches that delivered them; pairs
    are generated once per distinct batch set and weighted by its event
    count. The work therefore grows with the number of distinct delivery
    patterns, not with the number of events times their copies.
    """
    events = job_trace.select(
        "batch", "queue_id", "finaltimestamp", norm_key("status").alias("status")
    ).distinct()
    sets = events.groupBy("queue_id", "finaltimestamp", "status").agg(
        F.array_sort(F.collect_set("batch")).alias("batches")
    ).where(F.size("batches") >= 2)
    patterns = sets.groupBy("batches").agg(F.count(F.lit(1)).alias("n"))
    pairs = patterns.select(
        "n",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size("batches") - 2),
                    lambda i: F.transform(
                        F.sequence(i + 1, F.size("batches") - 1),
                        lambda j: F.struct(
                            F.element_at("batches", i + 1).alias("a"), F.element_at("batches", j + 1).alias("b")
                        ),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.a").alias("batch_a"), F.col("p.b").alias("batch_b")).agg(
        F.sum("n").alias("shared_events")
    )


def batch_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered by both batches of each pair, to find redelivery."""
    return batch_pair_overlap(Tables(spark, tables_dir).job_trace)


BATCH_OVERLAP_SQL = """
WITH e AS (SELECT DISTINCT batch, queue_id, finaltimestamp, upper(trim(status)) AS status FROM job_trace)
SELECT a.batch AS batch_a, b.batch AS batch_b, count(*) AS shared_events
FROM e a JOIN e b ON a.queue_id = b.queue_id AND a.finaltimestamp IS NOT DISTINCT FROM b.finaltimestamp
  AND a.status = b.status AND a.batch < b.batch
GROUP BY 1, 2
"""
