"""The processed trace: times repaired, text cleaned, repeats dropped, unusable rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import fs
from gridlake.functions.text import norm_key
from gridlake.functions.time import PLAUSIBLE_END_MS, PLAUSIBLE_MIN_MS, with_year_month
from gridlake.operators.latest import first_per_key
from gridlake.operators.lookups import state_table
from gridlake.session import scratch_path
from gridlake.sinks.tables import write_table
from gridlake.sources.tables import Tables

COLUMNS = ["queue_id", "event_ms", "status", "site", "host", "exit_code", "message", "ingest_ts", "batch", "year", "month"]


def checked_rows(job_trace: DataFrame, job_states: DataFrame) -> DataFrame:
    """The rows of ``job_trace`` with ``event_ms`` and ``reason``, null for usable rows.

    Times from 2000 to 2099 count, given in milliseconds or, by mistake, in seconds.
    """
    t = F.col("finaltimestamp")
    millis = F.when((t >= PLAUSIBLE_MIN_MS) & (t < PLAUSIBLE_END_MS), t)
    millis = millis.when((t >= PLAUSIBLE_MIN_MS // 1000) & (t < PLAUSIBLE_END_MS // 1000), t * 1000)
    states = state_table(job_states).select("state_key")
    rows = job_trace.withColumn("event_ms", millis).join(states, norm_key("status") == F.col("state_key"), "left")
    reason = F.when(F.col("event_ms").isNull(), "bad_time").when(F.col("state_key").isNull(), "unknown_status")
    return rows.withColumn("reason", reason).drop("state_key")


def process_trace(job_trace: DataFrame, job_states: DataFrame, target: str, quarantine: str) -> None:
    """Replace the processed table at ``target``, partitioned by UTC month, and the one of unusable rows at ``quarantine``.

    A processed row is one event: a job, a time and a status. It holds the values of the event's copy that
    arrived first, with status and site trimmed and upper-cased. Unusable rows stay as they came, with a reason.
    """
    rows = checked_rows(job_trace, job_states)
    write_table(rows.where("reason IS NOT NULL").drop("event_ms"), quarantine)
    usable = rows.where("reason IS NULL").withColumns({"status": norm_key("status"), "site": norm_key("site")})
    order = [F.col("ingest_ts").asc_nulls_last(), F.col("batch").asc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in ("site", "host", "exit_code", "message")]
    events = first_per_key(usable, ["queue_id", "event_ms", "status"], order)
    write_table(with_year_month(events, "event_ms", "ms").select(*COLUMNS), target, partition_by=("year", "month"))


def processed_trace_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the processed trace table and read it back."""
    t, out = Tables(spark, tables_dir), out_dir or scratch_path(spark, "processed")
    process_trace(t.job_trace, t.job_states, fs.join(out, "trace"), fs.join(out, "trace_quarantine"))
    return spark.read.parquet(fs.join(out, "trace"))


PROCESSED_TRACE_TABLE_SQL = """
WITH r AS (
  SELECT * REPLACE (upper(trim(status)) AS status, upper(trim(site)) AS site),
    CASE WHEN finaltimestamp >= 946684800000 AND finaltimestamp < 4102444800000 THEN finaltimestamp
         WHEN finaltimestamp >= 946684800 AND finaltimestamp < 4102444800 THEN finaltimestamp * 1000 END AS event_ms
  FROM job_trace
)
SELECT queue_id, event_ms, status, site, host, exit_code, message, ingest_ts, batch,
  CAST(year(make_timestamp(event_ms * 1000)) AS INTEGER) AS year, CAST(month(make_timestamp(event_ms * 1000)) AS INTEGER) AS month
FROM r WHERE event_ms IS NOT NULL AND status IN (SELECT state FROM job_states)
QUALIFY row_number() OVER (PARTITION BY queue_id, event_ms, status
  ORDER BY ingest_ts ASC NULLS LAST, batch ASC NULLS LAST, site ASC NULLS FIRST, host ASC NULLS FIRST,
    exit_code ASC NULLS FIRST, message ASC NULLS FIRST) = 1
"""
