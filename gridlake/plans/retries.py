"""How often failed jobs are resubmitted until one succeeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.text import norm_key
from gridlake.operators.latest import JOB_INFO_LATEST_SQL, job_info_latest
from gridlake.operators.lookups import state_table
from gridlake.session import checkpoint_dir
from gridlake.sources.tables import Tables


def retry_chains(job_resubmits: DataFrame, job_info: DataFrame, job_states: DataFrame) -> DataFrame:
    """Per first attempt (first_id): attempts, attempts_to_success and success_id.

    Links from jobs that didn't fail are ignored. Chains may fork, join or loop: all of them are
    followed one retry at a time, together, until no new job is reached.
    """
    checkpoint_dir(job_info.sparkSession)
    status = job_info_latest(job_info, job_states, ["final_status"]).select("queue_id", norm_key("final_status").alias("status")).checkpoint()
    errors = state_table(job_states).where("state_is_error").select(F.col("state_key").alias("status"))
    failed = status.join(errors, "status", "left_semi").select(F.col("queue_id").alias("resubmit_of"))
    links = job_resubmits.where("resubmit_of != queue_id").select("resubmit_of", "queue_id").distinct()
    links = links.join(failed, "resubmit_of", "left_semi").checkpoint()

    first = links.select(F.col("resubmit_of").alias("job")).distinct().join(links.select(F.col("queue_id").alias("job")), "job", "left_anti")
    newest = reached = first.select(F.col("job").alias("first_id"), "job", F.lit(0).alias("retries")).checkpoint()
    while newest.head(1):
        retried = newest.join(links, F.col("job") == F.col("resubmit_of"))
        retried = retried.select("first_id", F.col("queue_id").alias("job"), (F.col("retries") + 1).alias("retries")).distinct()
        newest = retried.join(reached, ["first_id", "job"], "left_anti").checkpoint()
        reached = reached.unionByName(newest)

    done = status.where("status = 'DONE'").select(F.col("queue_id").alias("job"), F.lit(True).alias("done"))
    nearest = F.min(F.when(F.col("done"), F.struct("retries", "job")))
    chains = reached.join(done, "job", "left").groupBy("first_id").agg(F.count("*").alias("attempts"), nearest.alias("success"))
    return chains.select(
        "first_id", "attempts", (F.col("success.retries") + 1).alias("attempts_to_success"), F.col("success.job").alias("success_id")
    )


def job_retry_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts needed until success for every job that failed and was resubmitted."""
    t = Tables(spark, tables_dir)
    return retry_chains(t.job_resubmits, t.job_info, t.job_states)


JOB_RETRY_CHAINS_SQL = f"""
WITH RECURSIVE j AS (SELECT queue_id, upper(trim(final_status)) AS status FROM ({JOB_INFO_LATEST_SQL})),
l AS (
  SELECT DISTINCT r.resubmit_of, r.queue_id FROM job_resubmits r
  JOIN j ON j.queue_id = r.resubmit_of JOIN job_states s ON s.state = j.status AND s.is_error
  WHERE r.resubmit_of <> r.queue_id
),
c AS (
  SELECT DISTINCT resubmit_of AS first_id, resubmit_of AS job, 0 AS retries FROM l
  WHERE resubmit_of NOT IN (SELECT queue_id FROM l)
  UNION
  SELECT c.first_id, l.queue_id, c.retries + 1 FROM c JOIN l ON l.resubmit_of = c.job
  WHERE c.retries < (SELECT count(*) FROM l)
),
n AS (SELECT first_id, job, min(retries) AS retries FROM c GROUP BY ALL),
d AS (
  SELECT first_id, job, retries FROM n JOIN j ON j.queue_id = n.job WHERE j.status = 'DONE'
  QUALIFY row_number() OVER (PARTITION BY first_id ORDER BY retries, job) = 1
)
SELECT first_id, count(*) AS attempts, any_value(d.retries) + 1 AS attempts_to_success, any_value(d.job) AS success_id
FROM n LEFT JOIN d USING (first_id) GROUP BY first_id
"""
