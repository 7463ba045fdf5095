"""Windows in which a site was given jobs but started none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.text import norm_key
from gridlake.functions.time import epoch_millis_to_ntz, plausible_millis
from gridlake.sources.tables import Tables

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def outage_windows(job_trace: DataFrame, shortest_ms: int = HOUR_MS) -> DataFrame:
    """Per site, the stretches from an assignment to the next job that runs there, if long enough.

    Columns: site, window_start, window_end (null if no job ran afterwards) and assigned_jobs. An
    open window lasts until the last event of the trace. The next running job is looked up within
    the day first, then among the days' first running jobs, so a busy site is spread over many tasks.
    """
    rows = job_trace.where(F.col("site").isNotNull() & plausible_millis("finaltimestamp")).select(
        "queue_id", F.col("finaltimestamp").alias("ms"), norm_key("status").alias("status"), norm_key("site").alias("site")
    )
    last_ms = rows.agg(F.max("ms")).first()[0]
    running = F.when(F.col("status") == "RUNNING", F.col("ms"))
    events = rows.where(F.col("status").isin("ASSIGNED", "RUNNING")).withColumn("day", F.floor(F.col("ms") / DAY_MS))

    later_days = Window.partitionBy("site").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("site", "day").agg(F.min(running).alias("first_ms"))
    days = days.select("site", "day", F.min("first_ms").over(later_days).alias("later_ms"))

    # Latest first, so that the frame grows with the rows; events of the same instant belong to it.
    from_here = Window.partitionBy("site", "day").orderBy(F.desc("ms")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    assigned = events.withColumn("same_day_ms", F.min(running).over(from_here)).where("status = 'ASSIGNED'")
    ends = assigned.join(days, ["site", "day"]).withColumn("end_ms", F.coalesce("same_day_ms", "later_ms"))
    windows = ends.groupBy("site", "end_ms").agg(F.min("ms").alias("start_ms"), F.count_distinct("queue_id").alias("assigned_jobs"))
    return windows.where(F.coalesce("end_ms", F.lit(last_ms)) - F.col("start_ms") >= shortest_ms).select(
        "site",
        epoch_millis_to_ntz("start_ms").alias("window_start"),
        epoch_millis_to_ntz("end_ms").alias("window_end"),
        "assigned_jobs",
    )


def site_outage_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows of an hour or more in which no assigned job of a site started running."""
    return outage_windows(Tables(spark, tables_dir).job_trace)


SITE_OUTAGE_WINDOWS_SQL = """
WITH r AS (
  SELECT queue_id, finaltimestamp AS ms, upper(trim(status)) AS status, upper(trim(site)) AS site FROM job_trace
  WHERE site IS NOT NULL AND finaltimestamp >= 946684800000 AND finaltimestamp < 4102444800000
),
e AS (
  SELECT *, min(CASE WHEN status = 'RUNNING' THEN ms END) OVER (
    PARTITION BY site ORDER BY ms RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS end_ms
  FROM r
)
SELECT site, make_timestamp(min(ms) * 1000) AS window_start, make_timestamp(end_ms * 1000) AS window_end,
  count(DISTINCT queue_id) AS assigned_jobs
FROM e WHERE status = 'ASSIGNED' GROUP BY site, end_ms
HAVING coalesce(end_ms, (SELECT max(ms) FROM r)) - min(ms) >= 3600000
"""
