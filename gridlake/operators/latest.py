"""Latest version per key.

Choosing one row per key uses ``row_number() == 1`` over a window. Spark plans
this with a partial group limit before the shuffle, so each map task forwards
at most one row per key: a key with millions of versions costs no more
shuffle than one with a single version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.text import norm_key
from gridlake.operators.lookups import state_table


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def status_rank(status: Column, job_states: DataFrame) -> tuple[DataFrame, Column]:
    """(states lookup, rank column): ordinal of the normalised status, -1 when unknown."""
    states = state_table(job_states).select("state_key", "state_ordinal")
    return states, F.coalesce(F.col("state_ordinal"), F.lit(-1))


def job_info_latest(job_info: DataFrame, job_states: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current record per job: the version with the greatest last_update.

    Equal last_update goes to the higher life-cycle ordinal of the trimmed,
    upper-cased final_status (unknown statuses lowest); remaining ties keep
    the smallest batch name, then the smallest values of the other columns
    in table order. Columns are returned unchanged.

    ``columns`` names the columns a caller needs: only those (with the key and
    the ordering columns) are read, so a report over three columns does not
    scan the whole table.
    """
    ordering = ["queue_id", "last_update", "final_status", "batch"]
    if columns is not None:
        wanted = set(columns) | set(ordering)
        job_info = job_info.select(*[c for c in job_info.columns if c in wanted])
    cols = job_info.columns
    states, rank = status_rank(F.col("final_status"), job_states)
    ranked = job_info.join(states, norm_key("final_status") == states.state_key, "left")
    rest = [c for c in cols if c not in ("queue_id", "last_update", "batch")]
    latest = first_per_key(
        ranked,
        ["queue_id"],
        [F.col("last_update").desc_nulls_last(), rank.desc(), F.col("batch").asc_nulls_last()]
        + [F.col(c).asc_nulls_first() for c in rest],
    )
    return latest.select(*cols)


def latest_merged(job_info: DataFrame, job_states: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Current record per job, each of ``columns`` taken from all versions that tie for the latest one.

    Versions tie when last_update and the life-cycle ordinal of their status are equal; then each column
    has its greatest non-null value. final_status and site are trimmed and upper-cased, user_name trimmed.
    """
    clean = {"final_status": norm_key("final_status"), "site": norm_key("site"), "user_name": F.trim("user_name")}
    names = ["final_status", *[c for c in columns if c != "final_status"]]
    rows = job_info.select("queue_id", "last_update", *[clean.get(c, F.col(c)).alias(c) for c in names])
    states, rank = status_rank(F.col("final_status"), job_states)
    ranked = rows.join(states, rows.final_status == states.state_key, "left").select(*rows.columns, rank.alias("__rank"))
    # Equal versions count once, and the greatest values of tied ones are kept side by side.
    tied = ranked.groupBy("queue_id", "last_update", "__rank").agg(*[F.max(c).alias(c) for c in names])
    return first_per_key(tied, ["queue_id"], [F.col("last_update").desc_nulls_last(), F.col("__rank").desc()]).select("queue_id", *names)


LATEST_MERGED_SQL = """
SELECT queue_id, max(upper(trim(final_status))) AS final_status, max(upper(trim(site))) AS site,
  max(trim(user_name)) AS user_name, max(split_parent) AS split_parent, max(cpu_time) AS cpu_time
FROM (
  SELECT i.*, rank() OVER (PARTITION BY i.queue_id ORDER BY i.last_update DESC NULLS LAST, coalesce(s.ordinal, -1) DESC) AS place
  FROM job_info i LEFT JOIN job_states s ON upper(trim(i.final_status)) = s.state
) WHERE place = 1 GROUP BY queue_id
"""


# Columns that order otherwise tied versions, ascending with nulls first.
JOB_INFO_TIE_BREAK = ", ".join(
    f"i.{c} ASC NULLS FIRST" for c in (
        "job_submit_timestamp", "user_name", "split_parent", "site", "final_status", "cpu_time",
        "wall_time", "max_rss_kb", "input_files", "input_bytes", "priority",
    )
)

JOB_INFO_LATEST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT i.*, row_number() OVER (
      PARTITION BY i.queue_id
      ORDER BY i.last_update DESC NULLS LAST, coalesce(s.ordinal, -1) DESC, i.batch ASC NULLS LAST,
        {JOB_INFO_TIE_BREAK}) AS rn
  FROM job_info i LEFT JOIN job_states s ON upper(trim(i.final_status)) = upper(trim(s.state))
) WHERE rn = 1
"""


def job_info_history(job_info: DataFrame, job_states: DataFrame) -> DataFrame:
    """Version history per job with validity intervals.

    Exact repeats (ignoring the batch they came in) collapse into one version.
    Versions are numbered from 1 by last_update, then status ordinal.
    """
    versions = job_info.drop("batch").distinct()
    states, rank = status_rank(F.col("final_status"), job_states)
    ranked = versions.join(states, norm_key("final_status") == states.state_key, "left").withColumn("__rank", rank)
    data_cols = [c for c in versions.columns if c not in ("queue_id", "last_update", "final_status")]
    order = [F.col("last_update").asc_nulls_first(), F.col("__rank").asc(), F.col("final_status").asc_nulls_first(),
             *[F.col(c).asc_nulls_first() for c in data_cols]]
    in_order = Window.partitionBy("queue_id").orderBy(*order)
    return ranked.select(
        "queue_id",
        F.row_number().over(in_order).alias("version_no"),
        "final_status",
        "last_update",
        F.col("last_update").alias("valid_from"),
        F.lead("last_update").over(in_order).alias("valid_to"),
        F.lead(F.lit(1)).over(in_order).isNull().alias("is_current"),
    )


JOB_INFO_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * EXCLUDE (batch) FROM job_info),
r AS (
  SELECT v.*, coalesce(s.ordinal, -1) AS rk FROM v
  LEFT JOIN job_states s ON upper(trim(v.final_status)) = upper(trim(s.state))
),
n AS (
  SELECT queue_id, final_status, last_update,
    row_number() OVER w AS version_no,
    lead(last_update) OVER w AS valid_to,
    lead(1) OVER w IS NULL AS is_current
  FROM r
  WINDOW w AS (PARTITION BY queue_id ORDER BY last_update ASC NULLS FIRST, rk ASC,
    final_status ASC NULLS FIRST, job_submit_timestamp ASC NULLS FIRST, user_name ASC NULLS FIRST,
    split_parent ASC NULLS FIRST, site ASC NULLS FIRST, cpu_time ASC NULLS FIRST, wall_time ASC NULLS FIRST,
    max_rss_kb ASC NULLS FIRST, input_files ASC NULLS FIRST, input_bytes ASC NULLS FIRST, priority ASC NULLS FIRST)
)
SELECT queue_id, CAST(version_no AS INTEGER) AS version_no, final_status, last_update,
       last_update AS valid_from, valid_to, is_current
FROM n
"""
