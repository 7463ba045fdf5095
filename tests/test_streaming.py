"""Streaming jobs on small landing folders: restarts, windows and routing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gridlake.streaming import jobs
from gridlake.streaming.sources import JOB_TRACE_SCHEMA, batch_folder_stream

HOUR = 3_600_000
BASE = 1706745600000  # 2024-02-01 00:00:00 UTC


def trace_rows(spark, rows):
    df = spark.createDataFrame(rows, "queue_id bigint, finaltimestamp bigint, site string, ingest_ts string")
    return df.select(
        "queue_id", "finaltimestamp", F.lit("RUNNING").alias("status"), "site", F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("int").alias("exit_code"), F.lit(None).cast("string").alias("message"),
        F.col("ingest_ts").cast("timestamp_ntz").alias("ingest_ts"), F.lit("b").alias("batch"),
    )


def land(spark, watched, name, df):
    df.coalesce(1).write.parquet(os.path.join(watched, name, "data"))


def test_ingest_restarts_without_loss_or_repeats(spark, tmp_path):
    watched, target, ck = (os.path.join(str(tmp_path), n) for n in ("in", "table", "ck"))
    os.makedirs(watched)
    land(spark, watched, "a", trace_rows(spark, [(1, BASE, "A", "2024-02-01 00:00:01"), (1, BASE, "A", "2024-02-01 00:00:01")]))
    jobs.start_trace_ingest(batch_folder_stream(spark, watched, JOB_TRACE_SCHEMA), target, ck).awaitTermination()
    land(spark, watched, "b", trace_rows(spark, [(2, None, "B", "2024-02-02 00:00:00")]))
    jobs.start_trace_ingest(batch_folder_stream(spark, watched, JOB_TRACE_SCHEMA), target, ck).awaitTermination()
    jobs.start_trace_ingest(batch_folder_stream(spark, watched, JOB_TRACE_SCHEMA), target, ck).awaitTermination()
    out = spark.read.parquet(target)
    assert sorted((r.queue_id, r.year, r.month) for r in out.collect()) == [(1, 2024, 2), (1, 2024, 2), (2, None, None)]


def test_final_only_windows_and_open_windows(spark, tmp_path):
    watched = os.path.join(str(tmp_path), "in")
    os.makedirs(watched)
    first = trace_rows(spark, [(1, BASE + 10, " a", "2024-02-01 00:00:00"), (2, BASE + 20, "A", "2024-02-01 00:00:00")])
    land(spark, watched, "w1", first)
    final_t, final_ck = os.path.join(str(tmp_path), "final"), os.path.join(str(tmp_path), "ck1")
    table_t, table_ck = os.path.join(str(tmp_path), "table"), os.path.join(str(tmp_path), "ck2")

    def run():
        jobs.start_site_hourly_counts(batch_folder_stream(spark, watched, JOB_TRACE_SCHEMA), final_t, final_ck,
                                      final_only=True).awaitTermination()
        jobs.start_site_hourly_counts(batch_folder_stream(spark, watched, JOB_TRACE_SCHEMA), table_t,
                                      table_ck).awaitTermination()

    run()
    # Three days later: row 4 is still within two days of everything that arrived
    # before it, so it counts; afterwards the watermark passes the first hour.
    later = trace_rows(spark, [(3, BASE + 72 * HOUR, "A", "2024-02-04 00:00:00"), (4, BASE + 30, "A", "2024-02-04 00:00:00")])
    land(spark, watched, "w2", later)
    run()
    # Row 6 belongs to the first hour but arrives after the watermark passed it: dropped.
    land(spark, watched, "w3", trace_rows(spark, [(5, BASE + 73 * HOUR, "A", "2024-02-04 01:00:00"),
                                                   (6, BASE + 40, "A", "2024-02-04 01:00:00")]))
    run()
    final = {(r.site, r.window_start.day, r.window_start.hour): r.events for r in spark.read.parquet(final_t).collect()}
    assert final == {("A", 1, 0): 3}
    table = {(r.site, r.window_start.day, r.window_start.hour): r.events
             for r in jobs.read_site_hourly_counts(spark, table_t).collect()}
    assert table == {("A", 1, 0): 3, ("A", 4, 0): 1, ("A", 4, 1): 1}


def test_late_rows_go_to_the_side_table(spark, tmp_path):
    watched = os.path.join(str(tmp_path), "in")
    os.makedirs(watched)
    rows = [(1, BASE, "A", "2024-02-01 00:00:00"), (2, BASE, "A", "2024-02-04 00:00:00"), (3, None, "A", "2024-02-01 00:00:00")]
    land(spark, watched, "a", trace_rows(spark, rows))
    main, side, ck = (os.path.join(str(tmp_path), n) for n in ("main", "side", "ck"))
    for q in jobs.start_late_rows_sidecar(batch_folder_stream(spark, watched, JOB_TRACE_SCHEMA), main, side, ck):
        q.awaitTermination()
    assert [r.queue_id for r in spark.read.parquet(main).collect()] == [1]
    assert sorted(r.queue_id for r in spark.read.parquet(side).collect()) == [2, 3]


def test_dedup_keeps_events_up_to_two_days_behind(spark, tmp_path):
    watched, target, ck = (os.path.join(str(tmp_path), n) for n in ("in", "events", "ck"))
    os.makedirs(watched)
    late = [(2, BASE, "A", "2024-02-03 00:00:01"), (2, BASE, "A", "2024-02-03 00:00:02"), (3, BASE - 1, "A", "2024-02-03 00:00:01")]
    for name, rows in (("a", [(1, BASE + 48 * HOUR, "A", "2024-02-03 00:00:00")]), ("b", late), ("c", late[:1])):
        land(spark, watched, name, trace_rows(spark, rows))
        jobs.start_trace_dedup(batch_folder_stream(spark, watched, JOB_TRACE_SCHEMA), target, ck).awaitTermination()
    assert sorted(r.queue_id for r in spark.read.parquet(target).collect()) == [1, 2]
