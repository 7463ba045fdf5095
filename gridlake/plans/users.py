"""User-level usage reports from current job records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.text import norm_key
from gridlake.functions.time import epoch_to_time
from gridlake.operators.latest import job_info_latest as latest
from gridlake.operators.lookups import state_table
from gridlake.plans.jobs import LATEST_JOBS_CTE, submit_month
from gridlake.sources.tables import Tables


def monthly_usage(job_info: DataFrame, job_states: DataFrame) -> DataFrame:
    """CPU hours and jobs per user and submit month, with the user's share of the month."""
    cur = latest(job_info, job_states, ["user_name", "job_submit_timestamp", "cpu_time"])
    per_user = cur.groupBy(F.trim("user_name").alias("user_name"), *[v.alias(k) for k, v in submit_month().items()]).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.coalesce(F.sum("cpu_time") / F.lit(3600.0), F.lit(0.0)).alias("cpu_hours"),
    )
    # The per-month total runs over per-user rows, one per active user.
    month_cpu = F.sum("cpu_hours").over(Window.partitionBy("year", "month"))
    return per_user.withColumn(
        "cpu_share", F.when(month_cpu != 0, F.col("cpu_hours") / month_cpu)
    )


def user_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU hours, job counts and CPU share per user and month."""
    t = Tables(spark, tables_dir)
    return monthly_usage(t.job_info, t.job_states)


def top_users(job_info: DataFrame, job_states: DataFrame, k: int = 5) -> DataFrame:
    """The k heaviest CPU users of each month (ties by user name)."""
    usage = monthly_usage(job_info, job_states).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    w = Window.partitionBy("year", "month").orderBy(F.col("cpu_hours").desc(), F.col("user_name").asc())
    ranked = usage.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "month", F.col("rank").cast("int").alias("rank"), "user_name", "cpu_hours")


def top_users_by_cpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five heaviest CPU users of each month."""
    t = Tables(spark, tables_dir)
    return top_users(t.job_info, t.job_states)


def rolling_activity(job_info: DataFrame, job_states: DataFrame) -> DataFrame:
    """Jobs per user and active day, and over the trailing seven calendar days."""
    cur = latest(job_info, job_states, ["user_name", "job_submit_timestamp"])
    day = F.to_date(epoch_to_time("job_submit_timestamp", "s"))
    daily = cur.select(F.trim("user_name").alias("user_name"), day.alias("day")).where(
        F.col("day").isNotNull()
    ).groupBy("user_name", "day").agg(F.count(F.lit(1)).alias("jobs"))
    day_no = F.unix_date("day")
    w = Window.partitionBy("user_name").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("jobs_7d", F.sum("jobs").over(w))


def user_rolling_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day, jobs that day and over the trailing week."""
    t = Tables(spark, tables_dir)
    return rolling_activity(t.job_info, t.job_states)


def error_hotspots(job_info: DataFrame, job_states: DataFrame, min_finished: int = 20, share: float = 0.5) -> DataFrame:
    """(user, site) pairs where at least ``share`` of at least ``min_finished`` finished jobs failed."""
    cur = latest(job_info, job_states, ["user_name", "site"]).where(F.col("site").isNotNull())
    states = state_table(job_states)
    s = cur.join(states, norm_key("final_status") == states.state_key, "left")
    per = s.groupBy(F.trim("user_name").alias("user_name"), norm_key("site").alias("site")).agg(
        F.count(F.when(F.col("state_is_final"), 1)).alias("finished"),
        F.count(F.when(F.col("state_is_error"), 1)).alias("failed"),
    )
    hot = per.where((F.col("finished") >= min_finished) & (F.col("failed") >= share * F.col("finished")))
    return hot.withColumn("failure_rate", F.col("failed") / F.col("finished"))


def user_site_error_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and site pairs where most finished jobs fail."""
    t = Tables(spark, tables_dir)
    return error_hotspots(t.job_info, t.job_states)


USER_MONTHLY_USAGE_SQL = f"""
WITH {LATEST_JOBS_CTE},
u AS (
  SELECT trim(user_name) AS user_name,
    CAST(year(make_timestamp(job_submit_timestamp * 1000000)) AS INTEGER) AS year,
    CAST(month(make_timestamp(job_submit_timestamp * 1000000)) AS INTEGER) AS month,
    count(*) AS jobs, coalesce(sum(cpu_time) / 3600.0, 0.0) AS cpu_hours
  FROM (SELECT * REPLACE (CASE WHEN job_submit_timestamp BETWEEN -62135596800 AND 253402300799
                          THEN job_submit_timestamp END AS job_submit_timestamp) FROM li)
  GROUP BY ALL
)
SELECT u.*, CASE WHEN sum(cpu_hours) OVER (PARTITION BY year, month) <> 0
  THEN cpu_hours / sum(cpu_hours) OVER (PARTITION BY year, month) END AS cpu_share
FROM u
"""

TOP_USERS_BY_CPU_SQL = f"""
WITH m AS ({USER_MONTHLY_USAGE_SQL})
SELECT year, month, CAST(rank AS INTEGER) AS rank, user_name, cpu_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY cpu_hours DESC, user_name ASC) AS rank
  FROM m WHERE year IS NOT NULL AND month IS NOT NULL
) WHERE rank <= 5
"""

USER_ROLLING_ACTIVITY_SQL = f"""
WITH {LATEST_JOBS_CTE},
d AS (
  SELECT trim(user_name) AS user_name, CAST(make_timestamp(job_submit_timestamp * 1000000) AS DATE) AS day,
    count(*) AS jobs
  FROM li WHERE job_submit_timestamp BETWEEN -62135596800 AND 253402300799 GROUP BY ALL
)
SELECT user_name, day, jobs,
  sum(jobs) OVER (PARTITION BY user_name ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS jobs_7d
FROM d
"""

USER_SITE_ERROR_HOTSPOTS_SQL = f"""
WITH {LATEST_JOBS_CTE},
p AS (
  SELECT trim(user_name) AS user_name, upper(trim(site)) AS site,
    count(*) FILTER (WHERE s.is_final) AS finished, count(*) FILTER (WHERE s.is_error) AS failed
  FROM li LEFT JOIN job_states s ON upper(trim(li.final_status)) = s.state
  WHERE site IS NOT NULL GROUP BY ALL
)
SELECT *, failed / finished AS failure_rate FROM p WHERE finished >= 20 AND failed >= 0.5 * finished
"""
