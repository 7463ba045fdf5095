"""Data quality: validation, quarantine and cross-table consistency of raw loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import fs
from gridlake.functions.text import norm_key
from gridlake.functions.time import epoch_seconds, plausible_millis
from gridlake.operators.latest import JOB_INFO_TIE_BREAK, job_info_latest
from gridlake.operators.lookups import site_table, state_table
from gridlake.operators.trace import final_state_per_job
from gridlake.session import scratch_path
from gridlake.sinks.tables import write_table
from gridlake.sources.tables import Tables


def trace_reason(job_trace: DataFrame, job_states: DataFrame) -> DataFrame:
    """job_trace rows with ``reason``: the first failing rule, null when valid.

    Rules in order: 'null_time' (no finaltimestamp), 'implausible_time'
    (outside 2000-01-01 to 2100-01-01 UTC in milliseconds, which catches
    seconds and zeros), 'unknown_status' (not a job state).
    """
    cols = job_trace.columns
    states = state_table(job_states).select("state_key")
    joined = job_trace.join(states, norm_key("status") == states.state_key, "left")
    reason = (
        F.when(F.col("finaltimestamp").isNull(), "null_time")
        .when(~plausible_millis("finaltimestamp"), "implausible_time")
        .when(F.col("state_key").isNull(), "unknown_status")
    )
    return joined.select(*cols, reason.alias("reason"))


QUARANTINE_BAD_TRACE_ROWS_SQL = """
SELECT t.*, CASE
    WHEN t.finaltimestamp IS NULL THEN 'null_time'
    WHEN t.finaltimestamp < 946684800000 OR t.finaltimestamp >= 4102444800000 THEN 'implausible_time'
    WHEN s.state IS NULL THEN 'unknown_status' END AS reason
FROM job_trace t LEFT JOIN job_states s ON upper(trim(t.status)) = s.state
"""


def quarantine_trace(job_trace: DataFrame, job_states: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write valid trace rows to ``clean_path`` and failing rows, with reason, to ``quarantine_path``.

    The validated rows are persisted (memory, spilling to disk) for the two
    writes, so the trace is scanned and joined once; a lost executor's blocks
    are recomputed from the source.
    """
    checked = trace_reason(job_trace, job_states).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(checked.where(F.col("reason").isNull()).drop("reason"), clean_path)
        write_table(checked.where(F.col("reason").isNotNull()), quarantine_path)
    finally:
        checked.unpersist()


def quarantine_bad_trace_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate job_trace into a clean and a quarantine table; return both read back with reason."""
    t = Tables(spark, tables_dir)
    out = out_dir or scratch_path(spark, "quarantine")
    clean, bad = fs.join(out, "trace_clean"), fs.join(out, "trace_quarantine")
    quarantine_trace(t.job_trace, t.job_states, clean, bad)
    valid = spark.read.parquet(clean).withColumn("reason", F.lit(None).cast("string"))
    return valid.unionByName(spark.read.parquet(bad))


def _checks(table: str, agg_row: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Reshape a one-row aggregate holding ``__total`` into (table_name, check_name, failing_rows, total_rows)."""
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(k).alias("check_name"),
                     v.alias("failing_rows"), F.col("__total").alias("total_rows")) for k, v in checks.items()]
    return agg_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _weighted(cond: Column) -> Column:
    """Rows satisfying ``cond``, counted over distinct rows weighted by their multiplicity."""
    return F.coalesce(F.sum(F.when(cond, F.col("__n"))), F.lit(0))


def _distinct_rows(df: DataFrame, long_texts: Sequence[str] = ()) -> DataFrame:
    """Each distinct row once with its multiplicity ``__n`` (null equals null, as in DISTINCT).

    ``long_texts`` are compared, and returned, as SHA-256 digests, so that they aren't shuffled.
    """
    keys = [F.sha2(F.col(f"`{c}`"), 256).alias(c) if c in long_texts else F.col(f"`{c}`") for c in df.columns]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))


def quality_report(job_trace, job_info, jdl_parsed, grid_sites, job_states) -> DataFrame:
    """Rule violations per raw table, one row per (table_name, check_name).

    Each table is scanned once: it is first grouped into distinct rows with
    their multiplicities (map-side combined, so heavily repeated rows shrink
    before the shuffle), and every check is counted over that grouping,
    weighted by multiplicity.
    """
    states = state_table(job_states).select("state_key")
    sites = site_table(grid_sites)

    def with_site_check(df):
        return df.join(sites, norm_key("site") == sites.site_key, "left").withColumn(
            "__unknown_site", F.col("site").isNotNull() & F.col("site_key").isNull()
        )

    tr = with_site_check(_distinct_rows(job_trace, ["message"]).join(states, norm_key("status") == states.state_key, "left"))
    trace_checks = _checks("job_trace", tr.agg(
        F.sum("__n").alias("__total"),
        F.count(F.lit(1)).alias("__distinct"),
        _weighted(F.col("finaltimestamp").isNull()).alias("null_time"),
        _weighted(F.col("finaltimestamp").isNotNull() & ~plausible_millis("finaltimestamp")).alias("implausible_time"),
        _weighted(F.col("state_key").isNull()).alias("unknown_status"),
        _weighted(F.col("__unknown_site")).alias("unknown_site"),
    ), {
        "null_time": F.col("null_time"),
        "implausible_time": F.col("implausible_time"),
        "unknown_status": F.col("unknown_status"),
        "unknown_site": F.col("unknown_site"),
        "repeated_rows": F.col("__total") - F.col("__distinct"),
    })
    events = tr.groupBy("queue_id", "finaltimestamp", norm_key("status").alias("__s")).agg(F.sum("__n").alias("__n"))
    trace_events = _checks("job_trace", events.agg(
        F.sum("__n").alias("__total"), F.count(F.lit(1)).alias("__distinct")
    ), {"repeated_events": F.col("__total") - F.col("__distinct")})

    secs = epoch_seconds("job_submit_timestamp", "s")
    ji = with_site_check(_distinct_rows(job_info))
    info_checks = _checks("job_info", ji.agg(
        F.sum("__n").alias("__total"),
        F.count(F.lit(1)).alias("__distinct"),
        _weighted(F.col("job_submit_timestamp").isNull()).alias("null_time"),
        _weighted(F.col("job_submit_timestamp").isNotNull() & ~plausible_millis(secs * 1000)).alias("implausible_time"),
        _weighted(F.col("__unknown_site")).alias("unknown_site"),
    ), {
        "null_time": F.col("null_time"),
        "implausible_time": F.col("implausible_time"),
        "unknown_site": F.col("unknown_site"),
        "repeated_rows": F.col("__total") - F.col("__distinct"),
    })
    keys = ji.groupBy("queue_id").agg(F.sum("__n").alias("__n"))
    info_keys = _checks("job_info", keys.agg(
        F.sum("__n").alias("__total"), F.count(F.lit(1)).alias("__distinct")
    ), {"repeated_keys": F.col("__total") - F.col("__distinct")})

    known = keys.select("queue_id").withColumn("__known", F.lit(True))
    jd = _distinct_rows(jdl_parsed).join(known, "queue_id", "left")
    jdl_checks = _checks("jdl_parsed", jd.agg(
        F.sum("__n").alias("__total"),
        F.count(F.lit(1)).alias("__distinct"),
        _weighted(F.col("__known").isNull()).alias("orphan"),
    ), {"repeated_rows": F.col("__total") - F.col("__distinct"), "orphan": F.col("orphan")})
    parts = [trace_checks, trace_events, info_checks, info_keys, jdl_checks]
    return reduce(DataFrame.unionByName, parts)


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violation counts per raw table, to judge a load before publishing it."""
    t = Tables(spark, tables_dir)
    return quality_report(t.job_trace, t.job_info, t.jdl_parsed, t.grid_sites, t.job_states)


DATA_QUALITY_REPORT_SQL = """
WITH gs AS (SELECT upper(trim(site)) AS k FROM grid_sites),
tr AS (SELECT t.*, s.state AS st, (t.site IS NOT NULL AND upper(trim(t.site)) NOT IN (SELECT k FROM gs)) AS us
       FROM job_trace t LEFT JOIN job_states s ON upper(trim(t.status)) = s.state),
ji AS (SELECT i.*, (i.site IS NOT NULL AND upper(trim(i.site)) NOT IN (SELECT k FROM gs)) AS us FROM job_info i),
n AS (SELECT (SELECT count(*) FROM job_trace) AS tt, (SELECT count(*) FROM job_info) AS it,
             (SELECT count(*) FROM jdl_parsed) AS dt)
SELECT 'job_trace' AS table_name, 'null_time' AS check_name, (SELECT count(*) FROM tr WHERE finaltimestamp IS NULL) AS failing_rows, tt AS total_rows FROM n
UNION ALL SELECT 'job_trace', 'implausible_time', (SELECT count(*) FROM tr WHERE finaltimestamp IS NOT NULL AND (finaltimestamp < 946684800000 OR finaltimestamp >= 4102444800000)), tt FROM n
UNION ALL SELECT 'job_trace', 'unknown_status', (SELECT count(*) FROM tr WHERE st IS NULL), tt FROM n
UNION ALL SELECT 'job_trace', 'unknown_site', (SELECT count(*) FROM tr WHERE us), tt FROM n
UNION ALL SELECT 'job_trace', 'repeated_rows', tt - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_trace)), tt FROM n
UNION ALL SELECT 'job_trace', 'repeated_events', tt - (SELECT count(*) FROM (SELECT DISTINCT queue_id, finaltimestamp, upper(trim(status)) FROM job_trace)), tt FROM n
UNION ALL SELECT 'job_info', 'null_time', (SELECT count(*) FROM ji WHERE job_submit_timestamp IS NULL), it FROM n
UNION ALL SELECT 'job_info', 'implausible_time', (SELECT count(*) FROM ji WHERE job_submit_timestamp IS NOT NULL AND (job_submit_timestamp < 946684800 OR job_submit_timestamp >= 4102444800)), it FROM n
UNION ALL SELECT 'job_info', 'unknown_site', (SELECT count(*) FROM ji WHERE us), it FROM n
UNION ALL SELECT 'job_info', 'repeated_rows', it - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_info)), it FROM n
UNION ALL SELECT 'job_info', 'repeated_keys', it - (SELECT count(DISTINCT queue_id) FROM job_info), it FROM n
UNION ALL SELECT 'jdl_parsed', 'repeated_rows', dt - (SELECT count(*) FROM (SELECT DISTINCT * FROM jdl_parsed)), dt FROM n
UNION ALL SELECT 'jdl_parsed', 'orphan', (SELECT count(*) FROM jdl_parsed WHERE queue_id NOT IN (SELECT queue_id FROM job_info WHERE queue_id IS NOT NULL)), dt FROM n
"""


def unknown_site_names(job_trace: DataFrame, job_info: DataFrame, grid_sites: DataFrame) -> DataFrame:
    """Normalised site names used by traces or job records but absent from the registry."""
    def per_site(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("site").isNotNull())
            .groupBy(norm_key("site").alias("site"))
            .agg(F.count(F.lit(1)).alias(name))
        )

    both = per_site(job_trace, "trace_rows").join(per_site(job_info, "info_rows"), "site", "full")
    sites = site_table(grid_sites)
    unknown = both.join(sites, both.site == sites.site_key, "left_anti")
    return unknown.select(
        "site",
        F.coalesce("trace_rows", F.lit(0)).alias("trace_rows"),
        F.coalesce("info_rows", F.lit(0)).alias("info_rows"),
    )


def unknown_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site names in job records or traces that the site registry does not know."""
    t = Tables(spark, tables_dir)
    return unknown_site_names(t.job_trace, t.job_info, t.grid_sites)


UNKNOWN_SITES_SQL = """
WITH t AS (SELECT upper(trim(site)) AS site, count(*) AS trace_rows FROM job_trace WHERE site IS NOT NULL GROUP BY 1),
i AS (SELECT upper(trim(site)) AS site, count(*) AS info_rows FROM job_info WHERE site IS NOT NULL GROUP BY 1)
SELECT coalesce(t.site, i.site) AS site, coalesce(trace_rows, 0) AS trace_rows, coalesce(info_rows, 0) AS info_rows
FROM t FULL JOIN i ON t.site = i.site
WHERE coalesce(t.site, i.site) NOT IN (SELECT upper(trim(site)) FROM grid_sites)
"""


def orphan_descriptions(jdl_parsed: DataFrame, job_info: DataFrame) -> DataFrame:
    """Description queue_ids with no job record, with their row counts."""
    per_job = jdl_parsed.groupBy("queue_id").agg(F.count(F.lit(1)).alias("rows"))
    known = job_info.select("queue_id").distinct()
    return per_job.join(known, "queue_id", "left_anti")


def orphan_jdls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed job descriptions whose job has no job record."""
    t = Tables(spark, tables_dir)
    return orphan_descriptions(t.jdl_parsed, t.job_info)


ORPHAN_JDLS_SQL = """
SELECT queue_id, count(*) AS rows FROM jdl_parsed
WHERE queue_id NOT IN (SELECT queue_id FROM job_info WHERE queue_id IS NOT NULL)
GROUP BY queue_id
"""


def reconcile(job_trace: DataFrame, job_info: DataFrame, job_states: DataFrame) -> DataFrame:
    """Jobs whose trace and job record disagree on the outcome or exist in only one of them.

    The traced outcome is the final state per traced job (one pass over the
    trace); the recorded one is the current record's status.
    """
    traced = final_state_per_job(job_trace, job_states).select(
        "queue_id", F.col("final_status").alias("trace_status"), F.lit(True).alias("in_trace")
    )
    info = job_info_latest(job_info, job_states, []).select(
        "queue_id", norm_key("final_status").alias("info_status"), F.lit(True).alias("in_info")
    )
    both = traced.join(info, "queue_id", "full").select(
        "queue_id",
        F.coalesce("in_trace", F.lit(False)).alias("in_trace"),
        F.coalesce("in_info", F.lit(False)).alias("in_info"),
        "trace_status",
        "info_status",
    )
    differ = ~F.col("in_trace") | ~F.col("in_info") | ~F.col("trace_status").eqNullSafe(F.col("info_status"))
    return both.where(differ)


def trace_info_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs whose traced outcome and recorded outcome disagree, or that lack one side."""
    t = Tables(spark, tables_dir)
    return reconcile(t.job_trace, t.job_info, t.job_states)


TRACE_INFO_RECONCILE_SQL = f"""
WITH ev AS (
  SELECT DISTINCT queue_id, finaltimestamp, upper(trim(status)) AS status FROM job_trace WHERE finaltimestamp IS NOT NULL
),
tf AS (
  SELECT queue_id, status AS trace_status FROM (
    SELECT ev.*, row_number() OVER (PARTITION BY queue_id ORDER BY finaltimestamp DESC, s.ordinal DESC) rn
    FROM ev JOIN job_states s ON ev.status = s.state WHERE s.is_final) WHERE rn = 1
),
tr AS (SELECT DISTINCT queue_id FROM job_trace),
li AS (
  SELECT queue_id, upper(trim(final_status)) AS info_status FROM (
    SELECT i.*, row_number() OVER (PARTITION BY i.queue_id
      ORDER BY i.last_update DESC, coalesce(s.ordinal, -1) DESC, i.batch, {JOB_INFO_TIE_BREAK}) rn
    FROM job_info i LEFT JOIN job_states s ON upper(trim(i.final_status)) = s.state) WHERE rn = 1
),
b AS (
  SELECT coalesce(tr.queue_id, li.queue_id) AS queue_id, tr.queue_id IS NOT NULL AS in_trace,
         li.queue_id IS NOT NULL AS in_info, tf.trace_status, li.info_status
  FROM tr LEFT JOIN tf USING (queue_id) FULL JOIN li ON tr.queue_id = li.queue_id
)
SELECT * FROM b WHERE NOT in_trace OR NOT in_info OR trace_status IS DISTINCT FROM info_status
"""


def trace_quality_per_batch(job_trace: DataFrame, grid_sites: DataFrame, job_states: DataFrame) -> DataFrame:
    """Row-level rule violations of job_trace per delivered batch, to judge each load on its own.

    One row per (batch, check_name) for the checks null_time, implausible_time,
    unknown_status and unknown_site (as in the table-level report), with the
    batch's row count; one grouped pass over the trace.
    """
    states = state_table(job_states).select("state_key")
    sites = site_table(grid_sites)
    tr = job_trace.join(states, norm_key("status") == states.state_key, "left").join(
        sites, norm_key("site") == sites.site_key, "left"
    )
    checks = {
        "null_time": F.col("finaltimestamp").isNull(),
        "implausible_time": F.col("finaltimestamp").isNotNull() & ~plausible_millis("finaltimestamp"),
        "unknown_status": F.col("state_key").isNull(),
        "unknown_site": F.col("site").isNotNull() & F.col("site_key").isNull(),
    }
    per_batch = tr.groupBy("batch").agg(
        F.count(F.lit(1)).alias("total_rows"), *[_count(c).alias(k) for k, c in checks.items()]
    )
    rows = [F.struct(F.lit(k).alias("check_name"), F.col(k).alias("failing_rows")) for k in checks]
    return per_batch.select("batch", "total_rows", F.explode(F.array(*rows)).alias("c")).select(
        "batch", "c.check_name", "c.failing_rows", "total_rows"
    )


def trace_quality_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of the job trace per batch folder."""
    t = Tables(spark, tables_dir)
    return trace_quality_per_batch(t.job_trace, t.grid_sites, t.job_states)


TRACE_QUALITY_BY_BATCH_SQL = """
WITH t AS (
  SELECT t.batch, t.finaltimestamp IS NULL AS null_time,
    t.finaltimestamp IS NOT NULL AND (t.finaltimestamp < 946684800000 OR t.finaltimestamp >= 4102444800000)
      AS implausible_time,
    s.state IS NULL AS unknown_status,
    t.site IS NOT NULL AND upper(trim(t.site)) NOT IN (SELECT upper(trim(site)) FROM grid_sites) AS unknown_site
  FROM job_trace t LEFT JOIN job_states s ON upper(trim(t.status)) = s.state
)
SELECT batch, c AS check_name, failing_rows, total_rows FROM (
  SELECT batch, count(*) AS total_rows, count(*) FILTER (WHERE null_time) AS null_time,
    count(*) FILTER (WHERE implausible_time) AS implausible_time,
    count(*) FILTER (WHERE unknown_status) AS unknown_status, count(*) FILTER (WHERE unknown_site) AS unknown_site
  FROM t GROUP BY batch
) UNPIVOT (failing_rows FOR c IN (null_time, implausible_time, unknown_status, unknown_site))
"""
