"""Job life-cycle reports from the state trace.

Each report has a DataFrame-level function and a runnable job of
``(spark, tables_dir)`` that reads the monitoring tables from a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.time import epoch_ntz
from gridlake.operators import trace as T
from gridlake.operators.waits import QUEUE_WAITS_SQL, queue_waits, running_intervals
from gridlake.sources.tables import Tables

HOUR_MS = 3_600_000

# Instant of the point-in-time job snapshot: 2024-06-30 23:59:59.999 UTC in epoch milliseconds.
AS_OF_MS = 1719791999999


def trace_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """job_trace reduced to one row per reported event (first-arrived copy)."""
    return T.dedup_trace(Tables(spark, tables_dir).job_trace)


def job_final_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state, time and site of every traced job."""
    t = Tables(spark, tables_dir)
    return T.final_state_per_job(t.job_trace, t.job_states)


def job_lifecycle_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued and running seconds per job."""
    return T.lifecycle_durations(Tables(spark, tables_dir).job_trace)


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often jobs move from one state to the next."""
    t = Tables(spark, tables_dir)
    return T.status_transitions(t.job_trace, t.job_states)


def events_after_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs that report again after a final state, or hold several final states."""
    t = Tables(spark, tables_dir)
    return T.events_after_final(t.job_trace, t.job_states)


def job_state_as_of(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """State of every job at a given instant."""
    t = Tables(spark, tables_dir)
    return T.state_as_of(t.job_trace, t.job_states, as_of_ms)


def wait_percentiles(waits: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 95th percentile of wait_s per site and month.

    Equal waits are counted before they are ordered, so a group costs as much as it has different waits.
    """
    g = ["site", "year", "month"]
    counts = waits.groupBy(*g, "wait_s").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*g)
    upto = counts.select(*g, "wait_s", F.sum("n").over(group.orderBy("wait_s")).alias("upto"), F.sum("n").over(group).alias("jobs"))
    # Nearest rank ceil(p * jobs), in integer arithmetic so no rounding can shift it.
    return upto.groupBy(*g).agg(
        F.first("jobs").alias("jobs"),
        F.min(F.expr("IF(upto >= (jobs * 50 + 99) DIV 100, wait_s, NULL)")).alias("p50_wait_s"),
        F.min(F.expr("IF(upto >= (jobs * 95 + 99) DIV 100, wait_s, NULL)")).alias("p95_wait_s"),
    )


def queue_wait_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 95th-percentile queue wait per site and month."""
    return wait_percentiles(queue_waits(Tables(spark, tables_dir).job_trace))


QUEUE_WAIT_PERCENTILES_SQL = f"""
WITH w AS ({QUEUE_WAITS_SQL}),
r AS (SELECT site, year, month, wait_s,
        row_number() OVER (PARTITION BY site, year, month ORDER BY wait_s) AS rn,
        count(*) OVER (PARTITION BY site, year, month) AS jobs FROM w)
SELECT site, year, month, any_value(jobs) AS jobs,
  max(wait_s) FILTER (WHERE rn = ceil(jobs * 0.5)) AS p50_wait_s,
  max(wait_s) FILTER (WHERE rn = ceil(jobs * 0.95)) AS p95_wait_s
FROM r GROUP BY ALL
"""


def wait_quantiles_approx(waits: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 50/90/99% wait quantiles per site and month, with exact counts.

    ``percentile_approx`` keeps a bounded summary per group, merged map-side,
    with rank error at most jobs / accuracy.
    """
    g = ["site", "year", "month"]
    q = F.percentile_approx("wait_s", [0.5, 0.9, 0.99], accuracy)
    agg = waits.groupBy(*g).agg(F.count(F.lit(1)).alias("jobs"), q.alias("q"))
    return agg.select(
        *g, "jobs",
        F.col("q")[0].alias("q50_wait_s"), F.col("q")[1].alias("q90_wait_s"), F.col("q")[2].alias("q99_wait_s"),
    )


def queue_wait_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate queue-wait quantiles per site and month."""
    return wait_quantiles_approx(queue_waits(Tables(spark, tables_dir).job_trace))


def running_per_hour(intervals: DataFrame) -> DataFrame:
    """Jobs running at each site at every UTC hour start, from [begin, end) intervals.

    A job adds one at the first hour start at or after its begin and removes
    one at the first hour start at or after its end. Summing these changes in
    hour order per site gives the running count between change points, which
    is then spread over the hours up to the next change. The work grows with
    the number of jobs and of output rows, not with job durations.
    """
    a = F.ceil(F.col("begin_ms") / F.lit(HOUR_MS))
    b = F.ceil(F.col("end_ms") / F.lit(HOUR_MS))
    spans = intervals.select("site", a.alias("a"), b.alias("b")).where(F.col("a") < F.col("b"))
    changes = spans.select("site", F.col("a").alias("h"), F.lit(1).alias("d")).unionByName(
        spans.select("site", F.col("b").alias("h"), F.lit(-1).alias("d"))
    )
    per_hour = changes.groupBy("site", "h").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("site").orderBy("h")
    levels = per_hour.select(
        "site", "h",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"),
        F.lead("h").over(w).alias("next_h"),
    ).where((F.col("running") > 0) & F.col("next_h").isNotNull())
    hours = levels.select(
        "site", "running", F.explode(F.sequence(F.col("h"), F.col("next_h") - 1)).alias("h")
    )
    return hours.select(
        "site",
        F.timestamp_add("HOUR", F.col("h"), epoch_ntz()).alias("hour"),
        F.col("running").cast("bigint").alias("running"),
    )


def concurrent_running_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running jobs per site at the start of every hour."""
    t = Tables(spark, tables_dir)
    return running_per_hour(running_intervals(t.job_trace, t.job_states))
