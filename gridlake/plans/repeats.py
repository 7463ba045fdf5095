"""Work done more than once: the same program run over the same input files by different jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators.latest import LATEST_MERGED_SQL, latest_merged
from gridlake.sources.tables import Tables


def repeated_work(jdl_parsed: DataFrame, job_info: DataFrame, job_states: DataFrame) -> DataFrame:
    """Each program and set of input files that two or more jobs describe, with the CPU time spent on it.

    Order and repeats in the file list don't matter. The time includes the subjobs of these jobs; it is null
    if none of them has any.
    """

    def name_set(column: str):
        return F.array_sort(F.array_distinct(F.filter(column, lambda x: x.isNotNull())))

    rows = jdl_parsed.select("queue_id", "executable", name_set("input_data").alias("names"), F.coalesce(name_set("packages"), F.array()).alias("packages"))
    # Long file lists are compared by digest.
    rows = rows.where("size(names) > 0").select(
        "queue_id", "executable", F.size("names").cast("long").alias("files"), F.sha2(F.to_json("names"), 256).alias("work"), F.sha2(F.to_json("packages"), 256).alias("packages")
    )
    key = ["executable", "work"]
    jobs = rows.groupBy(*key, "queue_id").agg(F.first("files").alias("files"))
    repeated = jobs.groupBy(*key).agg(F.min("queue_id").alias("first_id"), F.first("files").alias("files"), F.count("*").alias("jobs")).where("jobs > 1")
    package_sets = rows.select(*key, "packages").distinct().groupBy(*key).agg(F.count("*").alias("package_sets"))

    records = latest_merged(job_info, job_states, ["split_parent", "cpu_time"])
    members = jobs.join(repeated.select(*key), key, "left_semi").select(*key, "queue_id")
    subjobs = members.withColumnRenamed("queue_id", "split_parent").join(records.select("split_parent", "queue_id"), "split_parent").select(*key, "queue_id")
    spent = members.union(subjobs).distinct().join(records.select("queue_id", "cpu_time"), "queue_id").groupBy(*key).agg(F.sum("cpu_time").alias("cpu_time"))
    found = repeated.join(package_sets, key).join(spent, key, "left")
    return found.select("executable", "first_id", "files", "jobs", "package_sets", "cpu_time")


def repeated_processing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work described by several jobs, and the CPU time it took."""
    t = Tables(spark, tables_dir)
    return repeated_work(t.jdl_parsed, t.job_info, t.job_states)


REPEATED_PROCESSING_SQL = f"""
WITH l AS ({LATEST_MERGED_SQL}),
r AS (
  SELECT queue_id, executable, list_sort(list_distinct(input_data)) AS names, coalesce(list_sort(list_distinct(packages)), []) AS packages
  FROM jdl_parsed WHERE len(list_distinct(input_data)) > 0
),
w AS (
  SELECT executable, names, min(queue_id) AS first_id, count(DISTINCT queue_id) AS jobs, count(DISTINCT packages) AS package_sets
  FROM r GROUP BY executable, names HAVING count(DISTINCT queue_id) > 1
),
m AS (SELECT DISTINCT r.executable, r.names, r.queue_id FROM r JOIN w ON r.executable = w.executable AND r.names = w.names),
a AS (SELECT * FROM m UNION SELECT m.executable, m.names, l.queue_id FROM m JOIN l ON l.split_parent = m.queue_id),
c AS (SELECT a.executable, a.names, sum(l.cpu_time) AS cpu_time FROM a JOIN l ON a.queue_id = l.queue_id GROUP BY a.executable, a.names)
SELECT w.executable, w.first_id, CAST(len(w.names) AS BIGINT) AS files, w.jobs, w.package_sets, c.cpu_time
FROM w LEFT JOIN c ON w.executable = c.executable AND w.names = c.names
"""
