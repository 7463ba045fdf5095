"""Streaming jobs: ingest, keyed upserts, live status, windowed counts, dedup, late-row routing.

Every job takes a checkpoint folder. Progress (which files were read, which
micro-batches were committed, and operator state) lives there, so a stopped
job restarted with the same checkpoint neither loses nor repeats rows. File
sinks commit each micro-batch through their own log; ``foreachBatch`` sinks
are made idempotent by keying every merge on the micro-batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlake.functions.text import norm_key
from gridlake.functions.time import with_year_month
from gridlake.operators.lookups import state_table
from gridlake.plans.consolidate import PARTITION_COLUMNS, TRACE_TIME
from gridlake.plans.upsert import merge_batch
from gridlake.sinks import keyed
from gridlake.streaming.sources import event_time, utc_wall_clock

LATENESS = "2 days"
LATENESS_S = 2 * 86400


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_trace_ingest(
    trace_stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append landing trace rows to the year/month partitioned table at ``target``."""
    col, unit = TRACE_TIME
    rows = with_year_month(trace_stream, col, unit)
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start(target)


def start_job_info_upsert(
    info_stream: DataFrame,
    job_states: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of job records into the keyed job table (a delta per micro-batch).

    A micro-batch replayed after a restart is recognised by its id and
    skipped; writing it twice would not change the table either.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, table_root, batch, job_states)

    writer = info_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def _latest_status_of(rows: DataFrame, job_states: DataFrame) -> DataFrame:
    """Per job: (since_ms, rank, status) of its latest event, and the last ingest time."""
    states = state_table(job_states).select("state_key", "state_ordinal")
    timed = rows.where(F.col("finaltimestamp").isNotNull()).select(
        "queue_id", "finaltimestamp", norm_key("status").alias("status"), "ingest_ts"
    )
    ranked = timed.join(states, timed.status == states.state_key, "left")
    return ranked.groupBy("queue_id").agg(
        F.max(F.struct(
            F.col("finaltimestamp").alias("since_ms"),
            F.coalesce("state_ordinal", F.lit(-1)).alias("rank"),
            F.col("status").alias("status"),
        )).alias("latest"),
        F.max("ingest_ts").alias("updated_ts"),
    )


def _reduce_latest_status(df: DataFrame) -> DataFrame:
    """Winner per job over deltas: the greatest (time, ordinal, status) and last ingest time."""
    return df.groupBy("queue_id").agg(F.max("latest").alias("latest"), F.max("updated_ts").alias("updated_ts"))


def start_job_latest_status(
    trace_stream: DataFrame,
    job_states: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep a table of each job's latest reported state current as trace rows stream in.

    Each micro-batch is reduced to one row per job and appended as a delta
    of a keyed table; reading takes the maximum per job over the deltas,
    which is order-independent and idempotent, so micro-batch boundaries and
    replays after a restart do not matter. The state lives in the table, not
    in the streaming state store, and a micro-batch costs as much as its rows.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed.merge(_latest_status_of(batch, job_states), table_root, _reduce_latest_status)

    writer = trace_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def read_latest_status(spark: SparkSession, table_root: str) -> DataFrame:
    """The live status table: queue_id, status, since_ms, updated_ts."""
    t = keyed.read_keyed(spark, table_root, _reduce_latest_status)
    if t is None:
        return spark.createDataFrame([], "queue_id bigint, status string, since_ms bigint, updated_ts timestamp_ntz")
    return t.select("queue_id", "latest.status", "latest.since_ms", "updated_ts")


def hourly_site_counts(trace_stream: DataFrame) -> DataFrame:
    """Streaming event-time hourly counts per site with a two-day watermark."""
    rows = trace_stream.where(F.col("finaltimestamp").isNotNull() & F.col("site").isNotNull()).select(
        norm_key("site").alias("site"), event_time().alias("event_time")
    )
    return (
        rows.withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 hour"), "site")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("site", utc_wall_clock(F.col("window.start")).alias("window_start"), "events")
    )


def _reduce_window_counts(df: DataFrame) -> DataFrame:
    # A window's count only grows while it is open, so the larger count is the newer one.
    return df.groupBy("site", "window_start").agg(F.max("events").alias("events"))


def start_site_hourly_counts(
    trace_stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    final_only: bool = False,
) -> StreamingQuery:
    """Event-time hourly trace counts per site, tolerating two days of lateness.

    The watermark trails the greatest event time seen by two days: rows older
    than it are dropped and windows behind it are closed, so state stays
    bounded to about two days of windows.

    With ``final_only`` each window is appended to a file sink once it is
    closed, and never changes afterwards. Otherwise (the default) every
    micro-batch's updated windows are appended to a keyed table at
    ``target``, read as the largest count per window; it therefore also
    holds the windows still open, with their counts so far, and a closed
    window's count is final.
    """
    counts = hourly_site_counts(trace_stream)
    if final_only:
        writer = counts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
        return _trigger(writer, available_now, processing_time).start(target)

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed.merge(batch, target, _reduce_window_counts)

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def read_site_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    """The hourly counts table kept by ``start_site_hourly_counts``."""
    t = keyed.read_keyed(spark, target, _reduce_window_counts)
    if t is None:
        return spark.createDataFrame([], "site string, window_start timestamp_ntz, events bigint")
    return t


def start_trace_dedup(
    trace_stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Drop repeated and redelivered trace events on the fly.

    An event's key is kept in state until the watermark (two days behind the
    greatest event time seen) passes its event time; a copy arriving later
    is older than the watermark and dropped, so each event is written once
    and state stays bounded. Spark also drops rows exactly at the watermark, so
    it trails by a millisecond more: an event just two days behind is kept.
    """
    cols = trace_stream.columns
    rows = trace_stream.where(F.col("finaltimestamp").isNotNull()).withColumns({
        "status": norm_key("status"),
        "event_time": event_time(),
    })
    unique = rows.withWatermark("event_time", f"{LATENESS} 1 millisecond").dropDuplicates(
        ["queue_id", "finaltimestamp", "status", "event_time"]
    )
    writer = unique.select(*cols).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now, processing_time).start(target)


def late_flag(lateness_s: int = LATENESS_S) -> F.Column:
    """True when the event time is unknown or the row arrived over ``lateness_s`` after it."""
    from gridlake.plans.batches import arrival_lag_seconds

    return F.col("finaltimestamp").isNull() | (arrival_lag_seconds() > lateness_s)


def start_late_rows_sidecar(
    trace_stream: DataFrame,
    main_target: str,
    side_target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Route on-time trace rows to the main table and late ones to a side table.

    The split depends on each row alone. Each table is a file sink with its
    own checkpoint, so each commits exactly once per micro-batch.
    """
    flagged = trace_stream.withColumn("late", late_flag())
    queries = []
    for name, target, cond in (("main", main_target, ~F.col("late")), ("side", side_target, F.col("late"))):
        writer = (
            flagged.where(cond).writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
            .outputMode("append")
        )
        queries.append(_trigger(writer, available_now, processing_time).start(target))
    return queries[0], queries[1]


STREAM_JOB_LATEST_STATUS_SQL = """
WITH r AS (
  SELECT t.queue_id, t.finaltimestamp, upper(trim(t.status)) AS status, t.ingest_ts, coalesce(s.ordinal, -1) AS rk
  FROM job_trace t LEFT JOIN job_states s ON upper(trim(t.status)) = s.state
  WHERE t.finaltimestamp IS NOT NULL
)
SELECT queue_id, arg_max(status, (finaltimestamp, rk, status)) AS status, max(finaltimestamp) AS since_ms,
  max(ingest_ts) AS updated_ts
FROM r GROUP BY queue_id
"""

STREAM_LATE_ROWS_SIDECAR_SQL = """
SELECT *, (finaltimestamp IS NULL OR (epoch_us(ingest_ts) - finaltimestamp * 1000) / 1e6 > 172800) AS late
FROM job_trace
"""
