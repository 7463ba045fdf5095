"""Operators over job state traces.

A trace event is identified by (queue_id, finaltimestamp, normalised status).
The same event may be delivered many times (exact repeats, redeliveries in
later batches); most analyses first reduce rows to distinct events, which is a
hash aggregation with map-side combining, so heavily repeated events shrink
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.text import norm_key
from gridlake.functions.time import epoch_millis_to_ntz
from gridlake.operators.latest import first_per_key
from gridlake.operators.lookups import state_table

EVENT_KEY = ("queue_id", "finaltimestamp", "status")


def dedup_trace(job_trace: DataFrame, published: DataFrame | None = None) -> DataFrame:
    """One row per reported event: the copy that arrived first.

    The kept copy has the earliest ingest_ts, then the smallest batch name;
    status is returned trimmed and upper-cased, the other columns unchanged.
    A null finaltimestamp is one value for this purpose. Events that ``published``, a frame of such
    results, holds already are left out.
    """
    cols = job_trace.columns
    keyed = job_trace.withColumn("status", norm_key("status"))
    order = [F.col("ingest_ts").asc_nulls_last(), F.col("batch").asc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ("site", "host", "exit_code", "message")
    ]
    if published is None:
        return first_per_key(keyed, list(EVENT_KEY), order).select(*cols)
    # A published copy comes before all others, so one pass finds both repeated and known events.
    held = published.select(*EVENT_KEY, F.lit(True).alias("__published"))
    rows = keyed.withColumn("__published", F.lit(False)).unionByName(held, allowMissingColumns=True)
    return first_per_key(rows, list(EVENT_KEY), [F.col("__published").desc(), *order]).where(~F.col("__published")).select(*cols)


TRACE_DEDUP_SQL = """
SELECT queue_id, finaltimestamp, status, site, host, exit_code, message, ingest_ts, batch FROM (
  SELECT * REPLACE (upper(trim(status)) AS status),
    row_number() OVER (PARTITION BY queue_id, finaltimestamp, upper(trim(status))
      ORDER BY ingest_ts ASC NULLS LAST, batch ASC NULLS LAST, site ASC NULLS FIRST, host ASC NULLS FIRST,
               exit_code ASC NULLS FIRST, message ASC NULLS FIRST) AS rn
  FROM job_trace
) WHERE rn = 1
"""


def trace_events(job_trace: DataFrame, with_site: bool = False) -> DataFrame:
    """Distinct timed events: queue_id, finaltimestamp, status (normalised).

    With ``with_site``, each event also carries ``site``: the trimmed,
    upper-cased site of one of its rows with a non-null site, else null.
    """
    timed = job_trace.where(F.col("finaltimestamp").isNotNull())
    keyed = timed.select("queue_id", "finaltimestamp", norm_key("status").alias("status"), norm_key("site").alias("site"))
    if not with_site:
        return keyed.select(*EVENT_KEY).distinct()
    return keyed.groupBy(*EVENT_KEY).agg(F.max("site").alias("site"))


def events_with_states(events: DataFrame, job_states: DataFrame) -> DataFrame:
    """Events with the life-cycle attributes of their status (null when unknown)."""
    states = state_table(job_states)
    return events.join(states, events.status == states.state_key, "left").drop("state_key")


def _rank(ordinal: Column) -> Column:
    return F.coalesce(ordinal, F.lit(-1))


def final_state_per_job(job_trace: DataFrame, job_states: DataFrame) -> DataFrame:
    """Outcome of every traced job from the trace alone.

    One row per queue_id in the trace: n_events (distinct timed events), and
    the latest event with a final status (ties to the higher ordinal):
    final_status, final_time (UTC wall clock of the epoch milliseconds) and
    final_site. The three are null for a job without a final event.
    """
    keyed = job_trace.select(
        "queue_id", "finaltimestamp", norm_key("status").alias("status"), norm_key("site").alias("site")
    )
    events = keyed.groupBy(*EVENT_KEY).agg(F.max("site").alias("site"))
    ev = events_with_states(events, job_states)
    is_final_event = F.col("finaltimestamp").isNotNull() & F.coalesce(F.col("state_is_final"), F.lit(False))
    final = F.max_by(
        F.when(is_final_event, F.struct("status", "finaltimestamp", "site")),
        F.when(is_final_event, F.struct("finaltimestamp", _rank(F.col("state_ordinal")))),
    )
    per_job = ev.groupBy("queue_id").agg(
        F.count("finaltimestamp").alias("n_events"),
        final.alias("f"),
    )
    return per_job.select(
        "queue_id",
        "n_events",
        F.col("f.status").alias("final_status"),
        epoch_millis_to_ntz(F.col("f.finaltimestamp")).alias("final_time"),
        F.col("f.site").alias("final_site"),
    )


JOB_FINAL_STATE_SQL = """
WITH ev AS (
  SELECT queue_id, finaltimestamp, upper(trim(status)) AS status, max(upper(trim(site))) AS site
  FROM job_trace GROUP BY ALL
),
fe AS (
  SELECT ev.*, s.ordinal FROM ev JOIN job_states s ON ev.status = s.state
  WHERE s.is_final AND ev.finaltimestamp IS NOT NULL
),
pick AS (
  SELECT * FROM (SELECT fe.*, row_number() OVER (PARTITION BY queue_id ORDER BY finaltimestamp DESC, ordinal DESC) rn FROM fe)
  WHERE rn = 1
)
SELECT j.queue_id, j.n_events, p.status AS final_status,
  CAST(make_timestamp(p.finaltimestamp * 1000) AS TIMESTAMP) AS final_time, p.site AS final_site
FROM (SELECT queue_id, count(finaltimestamp) AS n_events FROM ev GROUP BY queue_id) j
LEFT JOIN pick p USING (queue_id)
"""


def lifecycle_durations(job_trace: DataFrame) -> DataFrame:
    """Per job: first INSERTING, STARTED and RUNNING times, last event time, queue and run seconds."""
    timed = job_trace.where(F.col("finaltimestamp").isNotNull()).select(
        "queue_id", "finaltimestamp", norm_key("status").alias("status")
    )

    def first(state: str) -> Column:
        return F.min(F.when(F.col("status") == state, F.col("finaltimestamp")))

    per_job = timed.groupBy("queue_id").agg(
        first("INSERTING").alias("inserted_ms"),
        first("STARTED").alias("started_ms"),
        first("RUNNING").alias("running_ms"),
        F.max("finaltimestamp").alias("ended_ms"),
    )
    return per_job.withColumns({
        "queue_s": ((F.col("started_ms") - F.col("inserted_ms")) / F.lit(1000.0)),
        "run_s": ((F.col("ended_ms") - F.col("running_ms")) / F.lit(1000.0)),
    })


JOB_LIFECYCLE_DURATIONS_SQL = """
SELECT queue_id, inserted_ms, started_ms, running_ms, ended_ms,
  (started_ms - inserted_ms) / 1000.0 AS queue_s, (ended_ms - running_ms) / 1000.0 AS run_s
FROM (
  SELECT queue_id,
    min(finaltimestamp) FILTER (WHERE upper(trim(status)) = 'INSERTING') AS inserted_ms,
    min(finaltimestamp) FILTER (WHERE upper(trim(status)) = 'STARTED') AS started_ms,
    min(finaltimestamp) FILTER (WHERE upper(trim(status)) = 'RUNNING') AS running_ms,
    max(finaltimestamp) AS ended_ms
  FROM job_trace WHERE finaltimestamp IS NOT NULL GROUP BY queue_id
)
"""


def status_transitions(job_trace: DataFrame, job_states: DataFrame) -> DataFrame:
    """Counts of consecutive (from_status, to_status) event pairs over all jobs.

    Events of a job are ordered by time, then status ordinal (unknown first),
    then status text.
    """
    ev = events_with_states(trace_events(job_trace), job_states).withColumn(
        "__rank", _rank(F.col("state_ordinal"))
    )
    in_order = Window.partitionBy("queue_id").orderBy("finaltimestamp", "__rank", "status")
    pairs = ev.withColumn("next_status", F.lead("status").over(in_order)).where("next_status IS NOT NULL")
    return pairs.groupBy(F.col("status").alias("from_status"), F.col("next_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


STATUS_TRANSITION_COUNTS_SQL = """
WITH ev AS (
  SELECT DISTINCT queue_id, finaltimestamp, upper(trim(status)) AS status FROM job_trace
  WHERE finaltimestamp IS NOT NULL
),
o AS (
  SELECT ev.*, lead(ev.status) OVER (PARTITION BY queue_id ORDER BY finaltimestamp, coalesce(s.ordinal, -1), ev.status) AS nxt
  FROM ev LEFT JOIN job_states s ON ev.status = s.state
)
SELECT status AS from_status, nxt AS to_status, count(*) AS transitions FROM o WHERE nxt IS NOT NULL GROUP BY ALL
"""


def events_after_final(job_trace: DataFrame, job_states: DataFrame) -> DataFrame:
    """Jobs whose trace goes on after a final state or holds several final states.

    The first final time per job comes from an aggregation (combined
    map-side) and is joined back to the events, which adaptive execution
    splits when one job holds very many events.
    """
    ev = events_with_states(trace_events(job_trace), job_states)
    is_final = F.coalesce(F.col("state_is_final"), F.lit(False))
    firsts = ev.groupBy("queue_id").agg(
        F.min(F.when(is_final, F.col("finaltimestamp"))).alias("first_final_ms"),
        F.count(F.when(is_final, 1)).alias("final_events"),
    )
    later = ev.join(firsts.where(F.col("first_final_ms").isNotNull()).select("queue_id", "first_final_ms"), "queue_id") \
        .where(F.col("finaltimestamp") > F.col("first_final_ms")) \
        .groupBy("queue_id").agg(F.count(F.lit(1)).alias("later_events"))
    per_job = firsts.join(later, "queue_id", "left").withColumn(
        "later_events", F.coalesce(F.col("later_events"), F.lit(0))
    )
    return per_job.where((F.col("final_events") > 1) | (F.col("later_events") > 0)).select(
        "queue_id", "first_final_ms", "final_events", "later_events"
    )


EVENTS_AFTER_FINAL_SQL = """
WITH ev AS (
  SELECT DISTINCT queue_id, finaltimestamp, upper(trim(status)) AS status FROM job_trace
  WHERE finaltimestamp IS NOT NULL
),
f AS (SELECT ev.*, coalesce(s.is_final, false) AS fin FROM ev LEFT JOIN job_states s ON ev.status = s.state),
j AS (SELECT queue_id, min(finaltimestamp) FILTER (WHERE fin) AS first_final_ms, count(*) FILTER (WHERE fin) AS final_events
      FROM f GROUP BY queue_id)
SELECT j.queue_id, j.first_final_ms, j.final_events,
  (SELECT count(*) FROM f WHERE f.queue_id = j.queue_id AND f.finaltimestamp > j.first_final_ms) AS later_events
FROM j
WHERE j.final_events > 1 OR later_events > 0
"""


def state_as_of(job_trace: DataFrame, job_states: DataFrame, as_of_ms: int) -> DataFrame:
    """State of every job at instant ``as_of_ms``: its latest event at or before it."""
    ev = events_with_states(
        trace_events(job_trace).where(F.col("finaltimestamp") <= F.lit(as_of_ms)), job_states
    )
    latest = ev.groupBy("queue_id").agg(
        F.max_by(
            F.struct("status", "finaltimestamp", "state_phase"),
            F.struct("finaltimestamp", _rank(F.col("state_ordinal")), "status"),
        ).alias("s")
    )
    return latest.select(
        "queue_id",
        F.col("s.status").alias("status"),
        F.col("s.finaltimestamp").alias("since_ms"),
        F.col("s.state_phase").alias("phase"),
    )


JOB_STATE_AS_OF_SQL = """
WITH ev AS (
  SELECT DISTINCT queue_id, finaltimestamp, upper(trim(status)) AS status FROM job_trace
  WHERE finaltimestamp IS NOT NULL AND finaltimestamp <= 1719791999999
),
r AS (
  SELECT ev.*, s.phase, row_number() OVER (PARTITION BY queue_id
    ORDER BY finaltimestamp DESC, coalesce(s.ordinal, -1) DESC, ev.status DESC) rn
  FROM ev LEFT JOIN job_states s ON ev.status = s.state
)
SELECT queue_id, status, finaltimestamp AS since_ms, phase FROM r WHERE rn = 1
"""
