"""Queue waiting and running intervals of jobs, from their trace events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.text import norm_key
from gridlake.functions.time import epoch_to_time, plausible_millis
from gridlake.operators.lookups import state_table


def queue_waits(job_trace: DataFrame) -> DataFrame:
    """Per job: inserted_ms, started_ms, site of the start, wait_s, and year/month of insertion.

    inserted_ms and started_ms are the first INSERTING and STARTED times; the
    site is that of a STARTED row at started_ms (a non-null one when there is
    one). Jobs lacking either time or a site are left out.
    """
    rows = job_trace.where(F.col("finaltimestamp").isNotNull()).select(
        "queue_id", "finaltimestamp", norm_key("status").alias("status"), norm_key("site").alias("site")
    )
    started = F.col("status") == "STARTED"
    # One aggregation per job: the first INSERTING time, and the first STARTED
    # row (earliest, a non-null site first); other rows have no ordering value.
    jobs = rows.groupBy("queue_id").agg(
        F.min(F.when(F.col("status") == "INSERTING", F.col("finaltimestamp"))).alias("inserted_ms"),
        F.min_by(
            F.when(started, F.struct("finaltimestamp", "site")),
            F.when(started, F.struct("finaltimestamp", F.col("site").isNull())),
        ).alias("s"),
    ).where(F.col("inserted_ms").isNotNull() & F.col("s").isNotNull()).select(
        "queue_id",
        "inserted_ms",
        F.col("s.finaltimestamp").alias("started_ms"),
        F.col("s.site").alias("site"),
    )
    t = epoch_to_time("inserted_ms", "ms")
    return jobs.where(F.col("site").isNotNull()).select(
        "queue_id",
        "site",
        "inserted_ms",
        "started_ms",
        ((F.col("started_ms") - F.col("inserted_ms")) / F.lit(1000.0)).alias("wait_s"),
        F.year(t).cast("int").alias("year"),
        F.month(t).cast("int").alias("month"),
    )


QUEUE_WAITS_SQL = """
WITH r AS (
  SELECT queue_id, finaltimestamp, upper(trim(status)) AS status, upper(trim(site)) AS site
  FROM job_trace WHERE finaltimestamp IS NOT NULL
),
ins AS (SELECT queue_id, min(finaltimestamp) AS inserted_ms FROM r WHERE status = 'INSERTING' GROUP BY 1),
st AS (SELECT queue_id, min(finaltimestamp) AS started_ms FROM r WHERE status = 'STARTED' GROUP BY 1),
ss AS (
  SELECT st.queue_id, st.started_ms, max(r.site) AS site FROM st
  JOIN r ON r.queue_id = st.queue_id AND r.finaltimestamp = st.started_ms AND r.status = 'STARTED'
  GROUP BY ALL
)
SELECT ss.site, ins.queue_id, inserted_ms, started_ms, (started_ms - inserted_ms) / 1000.0 AS wait_s,
  CAST(year(make_timestamp((inserted_ms // 1000) * 1000000)) AS INTEGER) AS year,
  CAST(month(make_timestamp((inserted_ms // 1000) * 1000000)) AS INTEGER) AS month
FROM ins JOIN ss USING (queue_id) WHERE ss.site IS NOT NULL
"""


def running_intervals(job_trace: DataFrame, job_states: DataFrame) -> DataFrame:
    """Per job: site, begin and end of its running period, in epoch milliseconds.

    Only events in years 2000 to 2099 count. begin is the first RUNNING time;
    end is the first final-state time at or after begin, else the job's last
    event time. The site is that of a row at begin (non-null preferred).
    """
    rows = job_trace.where(plausible_millis("finaltimestamp")).select(
        "queue_id", "finaltimestamp", norm_key("status").alias("status"), norm_key("site").alias("site")
    )
    begins = rows.groupBy("queue_id").agg(
        F.min(F.when(F.col("status") == "RUNNING", F.col("finaltimestamp"))).alias("begin_ms"),
        F.max("finaltimestamp").alias("last_ms"),
    ).where(F.col("begin_ms").isNotNull())
    states = state_table(job_states).where("state_is_final").select("state_key")
    with_begin = rows.join(begins, "queue_id")
    final_after = (
        with_begin.join(states, with_begin.status == states.state_key, "left")
        .groupBy("queue_id", "begin_ms", "last_ms")
        .agg(
            F.min(
                F.when(
                    F.col("state_key").isNotNull() & (F.col("finaltimestamp") >= F.col("begin_ms")),
                    F.col("finaltimestamp"),
                )
            ).alias("final_ms"),
            F.max(F.when(F.col("finaltimestamp") == F.col("begin_ms"), F.col("site"))).alias("site"),
        )
    )
    return final_after.where(F.col("site").isNotNull()).select(
        "queue_id",
        "site",
        "begin_ms",
        F.coalesce("final_ms", "last_ms").alias("end_ms"),
    )
