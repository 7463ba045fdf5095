"""Which data folders the jobs of each site read, to decide where copies of the data belong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.text import norm_key
from gridlake.operators.latest import JOB_INFO_LATEST_SQL, job_info_latest
from gridlake.sources.tables import Tables


def placement_demand(job_info: DataFrame, jdl_parsed: DataFrame, job_states: DataFrame) -> DataFrame:
    """Per folder and site: jobs that read files of the folder there, and how many different files.

    A job without input files of its own reads those of its master job. Jobs of one site that
    read the same description are counted before they meet its files.
    """
    files = jdl_parsed.select(F.col("queue_id").alias("source"), F.explode("input_data").alias("file")).where("file IS NOT NULL").distinct()
    folder = F.expr("substring(file, 1, length(file) - length(substring_index(file, '/', -1)) - 1)")
    files = files.withColumn("folder", folder)
    described = files.select(F.col("source").alias("queue_id"), F.lit(True).alias("own")).distinct()
    jobs = job_info_latest(job_info, job_states, ["site", "split_parent"]).where("site IS NOT NULL").join(described, "queue_id", "left")
    jobs = jobs.select(norm_key("site").alias("site"), F.when(F.col("own"), F.col("queue_id")).otherwise(F.col("split_parent")).alias("source"))
    readers = jobs.where("source IS NOT NULL").groupBy("source", "site").agg(F.count("*").alias("n"))
    by_jobs = readers.join(files.select("source", "folder").distinct(), "source").groupBy("folder", "site").agg(F.sum("n").alias("jobs"))
    by_files = readers.join(files, "source").groupBy("folder", "site").agg(F.count_distinct("file").alias("files"))
    return by_jobs.join(by_files, ["folder", "site"])


def data_placement_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand for each data folder at each site."""
    t = Tables(spark, tables_dir)
    return placement_demand(t.job_info, t.jdl_parsed, t.job_states)


DATA_PLACEMENT_DEMAND_SQL = f"""
WITH f AS (
  SELECT DISTINCT queue_id AS source, file FROM (SELECT queue_id, unnest(input_data) AS file FROM jdl_parsed) WHERE file IS NOT NULL
),
j AS (
  SELECT queue_id, upper(trim(site)) AS site,
    CASE WHEN queue_id IN (SELECT source FROM f WHERE source IS NOT NULL) THEN queue_id ELSE split_parent END AS source
  FROM ({JOB_INFO_LATEST_SQL}) WHERE site IS NOT NULL
)
SELECT CASE WHEN contains(file, '/') THEN regexp_replace(file, '/[^/]*$', '') ELSE '' END AS folder, site,
  count(DISTINCT queue_id) AS jobs, count(DISTINCT file) AS files
FROM j JOIN f USING (source) GROUP BY ALL
"""
