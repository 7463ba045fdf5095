"""Why jobs fail: what failing jobs have in common, and sites measured against the work they get."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.text import norm_key
from gridlake.operators.descriptions import description_fields, with_inherited
from gridlake.operators.latest import JOB_INFO_LATEST_SQL, LATEST_MERGED_SQL, job_info_latest, latest_merged
from gridlake.operators.lookups import with_state
from gridlake.sources.tables import Tables


def factor_rates(job_info: DataFrame, jdl_parsed: DataFrame, job_states: DataFrame) -> DataFrame:
    """Finished and failed jobs per value of four factors: site, user, executable and package.

    ``lift`` is the value's failure rate over that of all finished jobs, null if none failed. A job has the
    executables and packages of all its descriptions or, without any, of its master's.
    """
    jobs = with_state(job_info_latest(job_info, job_states, ["split_parent", "site", "user_name"]), "final_status", job_states)
    jobs = jobs.where("state_is_final").withColumn("failed", F.col("state_is_error").cast("long"))
    total = jobs.agg(F.count("*").alias("jobs"), F.sum("failed").alias("failed")).first()

    own = F.array(*[F.struct(F.lit(f).alias("factor"), v.alias("value")) for f, v in (("site", norm_key("site")), ("user", F.trim("user_name")))])
    known = jobs.select("failed", F.explode(own).alias("f")).select("f.*", "failed")

    texts = F.transform(F.coalesce("packages", F.array().cast("array<string>")), lambda p: F.struct(F.lit("package").alias("factor"), p.alias("value")))
    program = F.array(F.struct(F.lit("executable").alias("factor"), F.col("executable").alias("value")))
    described = jdl_parsed.select(F.col("queue_id").alias("described"), F.explode(F.concat(program, texts)).alias("f")).distinct()
    with_own = jdl_parsed.select(F.col("queue_id").alias("own_id")).distinct()
    source = jobs.join(with_own, jobs.queue_id == with_own.own_id, "left").select(F.coalesce("own_id", "split_parent").alias("described"), "failed")
    # Subjobs of one master count together before they meet its description.
    source = source.groupBy("described").agg(F.count("*").alias("jobs"), F.sum("failed").alias("failed"))
    inherited = source.join(described, "described").select("f.*", "jobs", "failed")

    counted = known.groupBy("factor", "value").agg(F.count("*").alias("jobs"), F.sum("failed").alias("failed")).union(inherited)
    rates = counted.where("value IS NOT NULL").groupBy("factor", "value").agg(F.sum("jobs").alias("jobs"), F.sum("failed").alias("failed"))
    share = total["failed"] / total["jobs"] if total["failed"] else None
    return rates.withColumn("lift", F.col("failed") / F.col("jobs") / F.lit(share).cast("double"))


def failure_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rates per site, user, program and package against the overall rate."""
    t = Tables(spark, tables_dir)
    return factor_rates(t.job_info, t.jdl_parsed, t.job_states)


FAILURE_FACTORS_SQL = f"""
WITH j AS (
  SELECT i.*, CAST(s.is_error AS BIGINT) AS failed FROM ({JOB_INFO_LATEST_SQL}) i
  JOIN job_states s ON upper(trim(i.final_status)) = s.state AND s.is_final
),
d AS (SELECT queue_id, 'executable' AS factor, executable AS value FROM jdl_parsed
  UNION SELECT queue_id, 'package', unnest(packages) FROM jdl_parsed),
o AS (SELECT *, CASE WHEN queue_id IN (SELECT queue_id FROM jdl_parsed) THEN queue_id ELSE split_parent END AS described FROM j),
f AS (
  SELECT queue_id, failed, 'site' AS factor, upper(trim(site)) AS value FROM j
  UNION ALL SELECT queue_id, failed, 'user', trim(user_name) FROM j
  UNION ALL SELECT o.queue_id, o.failed, d.factor, d.value FROM o JOIN d ON o.described = d.queue_id
)
SELECT factor, value, count(*) AS jobs, CAST(sum(failed) AS BIGINT) AS failed,
  sum(failed) / count(*) / (SELECT CASE WHEN sum(failed) > 0 THEN sum(failed) / count(*) END FROM j) AS lift
FROM f WHERE value IS NOT NULL GROUP BY factor, value
"""


def against_other_sites(job_info: DataFrame, jdl_parsed: DataFrame, job_states: DataFrame) -> DataFrame:
    """Per site, failed jobs against those expected from how alike jobs fare at all other sites.

    Jobs are alike if they run the same program for the same user. Jobs without alike ones elsewhere are left out.
    """
    jobs = latest_merged(job_info, job_states, ["split_parent", "user_name", "site"])
    jobs = with_state(jobs, "final_status", job_states).where("state_is_final AND site IS NOT NULL")
    jobs = with_inherited(jobs, description_fields(jdl_parsed, {"executable": F.min("executable")}), ["executable"])
    failed = F.count(F.when(F.col("state_is_error"), 1))
    kinds = jobs.groupBy("user_name", "executable", "site").agg(F.count("*").alias("jobs"), failed.alias("failed"))
    # One row per site of a kind, gathered per kind: at most as many as there are sites.
    sites = F.collect_list(F.struct("site", "jobs", "failed"))
    kinds = kinds.groupBy("user_name", "executable").agg(F.sum("jobs").alias("all_jobs"), F.sum("failed").alias("all_failed"), sites.alias("s"))
    kinds = kinds.select("all_jobs", "all_failed", F.explode("s").alias("s")).select("all_jobs", "all_failed", "s.*").where("all_jobs > jobs")
    expected = F.col("jobs") * (F.col("all_failed") - F.col("failed")) / (F.col("all_jobs") - F.col("jobs"))
    found = kinds.groupBy("site").agg(F.sum("jobs").alias("jobs"), F.sum("failed").alias("failed"), F.sum(expected).alias("expected"))
    return found.withColumn("ratio", F.when(F.col("expected") > 0, F.col("failed") / F.col("expected")))


def site_failure_vs_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed jobs per site against what the same users' programs do elsewhere."""
    t = Tables(spark, tables_dir)
    return against_other_sites(t.job_info, t.jdl_parsed, t.job_states)


SITE_FAILURE_VS_EXPECTED_SQL = f"""
WITH l AS ({LATEST_MERGED_SQL}),
d AS (SELECT queue_id, min(executable) AS executable FROM jdl_parsed GROUP BY queue_id),
j AS (
  SELECT l.site, l.user_name, coalesce(a.executable, b.executable) AS executable, CAST(s.is_error AS INTEGER) AS failed
  FROM l JOIN job_states s ON l.final_status = s.state AND s.is_final
  LEFT JOIN d a ON a.queue_id = l.queue_id LEFT JOIN d b ON b.queue_id = l.split_parent
  WHERE l.site IS NOT NULL
),
k AS (
  SELECT *, count(*) OVER p - count(*) OVER q AS others, sum(failed) OVER p - sum(failed) OVER q AS others_failed FROM j
  WINDOW p AS (PARTITION BY user_name, executable), q AS (PARTITION BY user_name, executable, site)
)
SELECT site, count(*) AS jobs, CAST(sum(failed) AS BIGINT) AS failed, sum(others_failed / others) AS expected,
  CASE WHEN sum(others_failed / others) > 0 THEN sum(failed) / sum(others_failed / others) END AS ratio
FROM k WHERE others > 0 GROUP BY site
"""
