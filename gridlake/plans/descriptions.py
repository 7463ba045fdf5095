"""Reports over parsed job descriptions: input files, packages, requirements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.text import digits_to_hash, norm_key
from gridlake.operators.latest import job_info_latest as latest
from gridlake.operators.lookups import state_table
from gridlake.plans.jobs import LATEST_JOBS_CTE, submit_month
from gridlake.sources.tables import Tables


def file_popularity(jdl_parsed: DataFrame, k: int = 100) -> DataFrame:
    """The k input files named by the most distinct job descriptions."""
    pairs = jdl_parsed.select("queue_id", F.explode("input_data").alias("file_name")).where(
        F.col("file_name").isNotNull()
    ).distinct()
    per_file = pairs.groupBy("file_name").agg(F.count(F.lit(1)).alias("descriptions"))
    order = [F.col("descriptions").desc(), F.col("file_name").asc()]
    top = per_file.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "file_name", "descriptions")


def input_file_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred input files read by the most job descriptions."""
    return file_popularity(Tables(spark, tables_dir).jdl_parsed)


INPUT_FILE_POPULARITY_SQL = """
WITH p AS (SELECT DISTINCT queue_id, f AS file_name FROM (SELECT queue_id, unnest(input_data) AS f FROM jdl_parsed)
           WHERE f IS NOT NULL),
c AS (SELECT file_name, count(*) AS descriptions FROM p GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY descriptions DESC, file_name ASC) AS INTEGER) AS rank, file_name, descriptions
FROM c ORDER BY descriptions DESC, file_name ASC LIMIT 100
"""


def packages_monthly(job_info: DataFrame, jdl_parsed: DataFrame, job_states: DataFrame) -> DataFrame:
    """Distinct jobs per software package and submit month; subjobs use their master's packages."""
    cur = latest(job_info, job_states, ["split_parent", "job_submit_timestamp"]).select("queue_id", "split_parent", *[v.alias(k) for k, v in submit_month().items()])
    pk = jdl_parsed.select("queue_id", F.explode("packages").alias("package")).where(
        F.col("package").isNotNull()
    ).distinct()
    has_own = pk.select("queue_id").distinct().withColumn("__own", F.lit(True))
    jobs = cur.join(has_own, "queue_id", "left")
    source = F.when(F.col("__own").isNotNull(), F.col("queue_id")).otherwise(F.col("split_parent"))
    jobs = jobs.withColumn("__src", source)
    used = jobs.join(pk.withColumnRenamed("queue_id", "__src"), "__src", "inner")
    return used.groupBy("package", "year", "month").agg(F.countDistinct("queue_id").alias("jobs"))


def package_usage_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs per software package and month."""
    t = Tables(spark, tables_dir)
    return packages_monthly(t.job_info, t.jdl_parsed, t.job_states)


def requirement_term_counts(jdl_parsed: DataFrame) -> DataFrame:
    """Distinct descriptions using each matching-condition term of their requirements."""
    exprs = jdl_parsed.where(F.col("requirements").isNotNull()).select("queue_id", "requirements").distinct()
    terms = exprs.select(
        "queue_id", F.explode(F.split("requirements", "&&", -1)).alias("term")
    ).select("queue_id", digits_to_hash(F.trim("term")).alias("term")).where(F.col("term") != "")
    return terms.distinct().groupBy("term").agg(F.count(F.lit(1)).alias("descriptions"))


def requirement_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching conditions used by job descriptions, with their usage counts."""
    return requirement_term_counts(Tables(spark, tables_dir).jdl_parsed)


REQUIREMENT_TERMS_SQL = """
WITH e AS (SELECT DISTINCT queue_id, requirements FROM jdl_parsed WHERE requirements IS NOT NULL),
t AS (SELECT queue_id, regexp_replace(trim(x), '[0-9]+', '#', 'g') AS term
      FROM (SELECT queue_id, unnest(string_split(requirements, '&&')) AS x FROM e))
SELECT term, count(DISTINCT queue_id) AS descriptions FROM t WHERE term <> '' GROUP BY term
"""


def message_signatures(job_trace: DataFrame, job_states: DataFrame) -> DataFrame:
    """Failure messages grouped by signature: first line, trimmed, lower-cased, digit runs as '#'."""
    states = state_table(job_states).where("state_is_error").select("state_key")
    rows = job_trace.where(F.col("message").isNotNull()).select(
        "queue_id", "finaltimestamp", norm_key("status").alias("status"), "message"
    )
    failed = rows.join(states, rows.status == states.state_key, "inner").drop("state_key").distinct()
    first_line = F.substring_index("message", "\n", 1)
    sig = digits_to_hash(F.lower(F.trim(first_line)))
    return failed.groupBy(sig.alias("signature")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("queue_id").alias("jobs"),
        F.min("finaltimestamp").alias("first_ms"),
        F.max("finaltimestamp").alias("last_ms"),
    )


def error_message_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring failure messages grouped into signatures."""
    t = Tables(spark, tables_dir)
    return message_signatures(t.job_trace, t.job_states)


ERROR_MESSAGE_SIGNATURES_SQL = """
WITH f AS (
  SELECT DISTINCT t.queue_id, t.finaltimestamp, upper(trim(t.status)) AS status, t.message
  FROM job_trace t JOIN job_states s ON upper(trim(t.status)) = s.state
  WHERE s.is_error AND t.message IS NOT NULL
)
SELECT regexp_replace(lower(trim(split_part(message, chr(10), 1))), '[0-9]+', '#', 'g') AS signature,
  count(*) AS occurrences, count(DISTINCT queue_id) AS jobs, min(finaltimestamp) AS first_ms,
  max(finaltimestamp) AS last_ms
FROM f GROUP BY 1
"""


PACKAGE_USAGE_MONTHLY_SQL = """
WITH {latest},
pk AS (SELECT DISTINCT queue_id, p AS package FROM (SELECT queue_id, unnest(packages) AS p FROM jdl_parsed)
       WHERE p IS NOT NULL),
own AS (SELECT DISTINCT queue_id FROM pk),
j AS (SELECT li.queue_id, CASE WHEN own.queue_id IS NOT NULL THEN li.queue_id ELSE li.split_parent END AS src,
        CAST(year(make_timestamp(CASE WHEN job_submit_timestamp BETWEEN -62135596800 AND 253402300799
          THEN job_submit_timestamp END * 1000000)) AS INTEGER) AS year,
        CAST(month(make_timestamp(CASE WHEN job_submit_timestamp BETWEEN -62135596800 AND 253402300799
          THEN job_submit_timestamp END * 1000000)) AS INTEGER) AS month
      FROM li LEFT JOIN own ON own.queue_id = li.queue_id)
SELECT pk.package, j.year, j.month, count(DISTINCT j.queue_id) AS jobs
FROM j JOIN pk ON pk.queue_id = j.src GROUP BY ALL
"""

PACKAGE_USAGE_MONTHLY_SQL = PACKAGE_USAGE_MONTHLY_SQL.replace("{latest}", LATEST_JOBS_CTE)
