"""Catalog registration, inspection, limits, CSV round trips, versions, upserts and incremental ingest."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from gridlake import fs
from gridlake.plans import catalog, export, incremental, inspect, snapshots, upsert
from gridlake.plans.consolidate import consolidate_trace
from gridlake.sinks.csv import export_csv, read_csv
from gridlake.sinks.versions import complete_versions, read_version

SCHEMA = "id bigint, attempt bigint, finaltimestamp bigint, site string"


def write_batch(spark, root, folder, rows, schema=SCHEMA):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, folder, "data"))


def test_registration_recovers_partitions_and_rereads(spark, tmp_path):
    root = str(tmp_path)
    write_batch(spark, root, "a", [(1, 1, 1706745600000, "A"), (2, 1, 1709164800000, "B")])
    target = os.path.join(root, "trace")
    consolidate_trace(spark, root, ["a"], target)
    schema = f"s_{uuid.uuid4().hex[:8]}"
    assert catalog.register_table(spark, schema, "trace", target)
    assert spark.table(f"{schema}.trace").count() == 2
    write_batch(spark, root, "b", [(3, 1, 1704067199999, "C")])
    consolidate_trace(spark, root, ["a", "b"], target)
    catalog.register_table(spark, schema, "trace", target)
    assert spark.table(f"{schema}.trace").count() == 3
    spark.range(1).createOrReplaceTempView("tmp_view_not_listed")
    assert catalog.list_tables(spark, schema) == ["trace"]
    assert [r.table_name for r in catalog.list_tables_frame(spark, schema).collect()] == ["trace"]
    assert [r.name for r in catalog.describe_frame(spark.table(f"{schema}.trace")).collect()][-2:] == ["year", "month"]
    pruned = catalog.month_slice(spark, target, 2024, 2)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert pruned.count() == 2  # both February rows; the December one is pruned


def test_limits(spark):
    df = spark.range(25)
    assert inspect.limit_rows(df, 0).count() == 25
    assert inspect.limit_rows(df, 10).count() == 10
    with pytest.raises(ValueError):
        inspect.limit_rows(df, -1)


def test_inspect_table(spark, tmp_path):
    root = str(tmp_path)
    write_batch(spark, root, "a", [(1, 1, 1706745600000, "A")] * 7)
    target = os.path.join(root, "t")
    consolidate_trace(spark, root, ["a"], target)
    res = inspect.inspect_table(spark, target)
    rows = res.schema.orderBy("position").collect()
    assert [(r.name, r.type) for r in rows][-2:] == [("year", "int"), ("month", "int")]
    assert {r.rows for r in rows} == {7}
    assert res.sample.count() == 5


def test_csv_round_trip(spark, tmp_path):
    # Awkward text values made up for the test: quotes, commas, newlines, outer spaces.
    rows = [
        (1, 'say "hi", ok', True, "2024-01-02 03:04:05.123456", [1, 2]),
        (2, "", False, "2024-01-02 03:04:05", None),
        (3, None, None, None, []),
        (4, "  two\nlines  ", True, "1999-12-31 23:59:59.000001", [None]),
    ]
    df = spark.createDataFrame(rows, "i bigint, s string, b boolean, t string, xs array<int>").withColumn(
        "ts", F.col("t").cast("timestamp_ntz")).drop("t")
    path = os.path.join(str(tmp_path), "x.csv")
    assert export_csv(df, path) == 4
    back = read_csv(spark, path, "i bigint, s string, b boolean, xs string, ts timestamp_ntz")
    expected = df.withColumn("xs", F.to_json("xs")).select("i", "s", "b", "xs", "ts")
    got, want = sorted(back.collect()), sorted(expected.collect())
    assert got == want, [(a, b) for a, b in zip(got, want) if a != b]


def test_export_schema_reports_each_table(spark, tmp_path):
    root = str(tmp_path)
    schema = f"e_{uuid.uuid4().hex[:8]}"
    assert export.export_schema(spark, os.path.join(root, "out"), schema).count() == 0
    spark.sql(f"CREATE DATABASE {schema}")
    spark.range(25).write.parquet(os.path.join(root, "good"))
    spark.range(3).write.parquet(os.path.join(root, "bad"))
    catalog.register_table(spark, schema, "good", os.path.join(root, "good"))
    catalog.register_table(spark, schema, "bad", os.path.join(root, "bad"))
    for name in os.listdir(os.path.join(root, "bad")):
        if name.endswith(".parquet"):
            # Overwrite the data file with junk, made up for the test.
            with open(os.path.join(root, "bad", name), "w") as fh:
                fh.write("junk")
    spark.catalog.refreshTable(f"{schema}.bad")
    rep = {r.table_name: (r.rows, r.status) for r in export.export_schema(spark, os.path.join(root, "out"), schema).collect()}
    assert rep == {"good": (10, "ok"), "bad": (None, "failed")}
    rep0 = {r.table_name: r.rows for r in export.export_schema(spark, os.path.join(root, "out0"), schema, limit=0).collect() if r.status == "ok"}
    assert rep0 == {"good": 25}
    with pytest.raises(ValueError):
        export.export_schema(spark, os.path.join(root, "out1"), schema, limit=-1)


def test_snapshots_keep_earlier_versions(spark, tmp_path):
    root = str(tmp_path)
    write_batch(spark, root, "a", [(1, 1, 1706745600000, "A")])
    write_batch(spark, root, "b", [(2, 1, 1709164800000, "B"), (3, 1, None, "C")])
    snap = os.path.join(root, "snap")
    assert snapshots.consolidate_snapshot(spark, root, ["a"], snap, time_col="finaltimestamp", unit="ms") == 1
    assert snapshots.consolidate_snapshot(spark, root, ["a", "b"], snap, time_col="finaltimestamp", unit="ms") == 2
    assert snapshots.consolidate_snapshot(spark, root, ["missing"], snap, time_col="finaltimestamp", unit="ms") is None
    os.makedirs(os.path.join(snap, "v3"))  # an unfinished version is never read
    assert complete_versions(spark, snap) == [1, 2]
    assert read_version(spark, snap).count() == 3
    assert read_version(spark, snap, 1).count() == 1
    diff = {(r.year, r.month): r.delta for r in snapshots.month_diff(spark, snap, 1, 2).collect()}
    assert diff == {(2024, 2): 1, (None, None): 1}


def test_upsert_is_idempotent_and_compacts(spark, tmp_path):
    states = spark.createDataFrame([("RUNNING", 4), ("DONE", 7)], "state string, ordinal int").select(
        "state", F.lit("x").alias("phase"), F.lit(False).alias("is_final"), F.lit(False).alias("is_error"), "ordinal")
    cols = "queue_id bigint, final_status string, last_update string, batch string"

    def batch(rows):
        return spark.createDataFrame(rows, cols).withColumn("last_update", F.col("last_update").cast("timestamp_ntz"))

    b1 = batch([(1, "RUNNING", "2024-01-01 00:00:00", "b1"), (2, "RUNNING", "2024-01-01 00:00:00", "b1")])
    b2 = batch([(1, " done", "2024-01-01 00:00:00", "b2"), (2, "DONE", "2023-12-31 00:00:00", "b2"),
                (2, "DONE", "2023-12-30 00:00:00", "b2")])
    table = os.path.join(str(tmp_path), "jobs")
    assert upsert.read_jobs(spark, table, states) is None
    upsert.merge_batch(spark, table, b1, states)
    upsert.merge_batch(spark, table, b2, states)
    first = sorted(upsert.read_jobs(spark, table, states).collect())
    upsert.merge_batch(spark, table, b2, states)
    assert sorted(upsert.read_jobs(spark, table, states).collect()) == first
    assert [(r.queue_id, r.final_status) for r in first] == [(1, " done"), (2, "RUNNING")]
    upsert.compact_jobs(spark, table, states)
    b3 = batch([(2, "DONE", "2024-02-01 00:00:00", "b3")])
    upsert.merge_batch(spark, table, b3, states)
    after = {r.queue_id: r.final_status for r in upsert.read_jobs(spark, table, states).collect()}
    assert after == {1: " done", 2: "DONE"}
    os.makedirs(os.path.join(table, "d000000099-abcdef"))  # an unfinished delta is never read
    assert {r.queue_id for r in upsert.read_jobs(spark, table, states).collect()} == {1, 2}


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_at", ["staged", "logged", "moved"])
def test_incremental_ingest_survives_stops(spark, tmp_path, stop_at):
    root = str(tmp_path)
    rows = {f"f{i}": [(i, 1, 1706745600000 + i, "A"), (i, 1, 1706745600000 + i, "A")] for i in range(4)}
    for f, r in rows.items():
        write_batch(spark, root, f, r)
    target = os.path.join(root, "t")
    assert incremental.ingest_new_folders(spark, root, ["f0", "f1"], target) == ["f0", "f1"]

    def stop(step):
        if step == stop_at:
            raise Stop()

    with pytest.raises(Stop):
        incremental.ingest_new_folders(spark, root, ["f0", "f1", "f2", "f3", "missing"], target, on_step=stop)
    incremental.ingest_new_folders(spark, root, ["f0", "f1", "f2", "f3", "missing"], target)
    assert incremental.ingest_new_folders(spark, root, ["f0", "f1", "f2", "f3"], target) == []
    out = spark.read.parquet(target)
    assert out.count() == 8
    assert sorted(r.id for r in out.collect()) == [0, 0, 1, 1, 2, 2, 3, 3]


def test_ingest_reads_one_log_entry_however_many_there_are(spark, tmp_path, monkeypatch):
    root, target = str(tmp_path / "src"), str(tmp_path / "table")
    folders = [f"b{i}" for i in range(4)]
    for i, folder in enumerate(folders):
        write_batch(spark, root, folder, [(i, 1, 1706745600000, "A")])
    for folder in folders[:3]:
        assert incremental.ingest_new_folders(spark, root, [folder], target) == [folder]
    read, original = [], fs.read_text
    monkeypatch.setattr(fs, "read_text", lambda spark, path: read.append(path) or original(spark, path))
    assert incremental.ingest_new_folders(spark, root, folders, target) == folders[3:]
    assert len(read) == 1
    assert incremental.ingested_folders(spark, target) == set(folders)
    assert spark.read.parquet(target).count() == 4


def test_ingest_continues_logs_whose_entries_name_only_their_own_folders(spark, tmp_path):
    root, target = str(tmp_path / "src"), str(tmp_path / "table")
    for i, folder in enumerate("abc"):
        write_batch(spark, root, folder, [(i, 1, 1706745600000, "A")])
        if folder != "c":
            incremental.ingest_new_folders(spark, root, [folder], target)
    for path in fs.file_sizes(spark, f"{target}/_ingest_log"):
        entry = json.loads(fs.read_text(spark, path))
        fs.write_text(spark, path, json.dumps({k: entry[k] for k in ("folders", "staging")}))
    assert incremental.ingest_new_folders(spark, root, list("abc"), target) == ["c"]
    assert incremental.ingested_folders(spark, target) == set("abc")
    assert spark.read.parquet(target).count() == 3


def test_latest_snapshot_published_as_view(spark, tmp_path):
    root = str(tmp_path)
    write_batch(spark, root, "a", [(1, 1, 1706745600000, "A")])
    write_batch(spark, root, "b", [(2, 1, 1709164800000, "B")])
    snap = os.path.join(root, "snap")
    snapshots.consolidate_snapshot(spark, root, ["a"], snap, time_col="finaltimestamp", unit="ms")
    schema = f"v_{uuid.uuid4().hex[:8]}"
    assert snapshots.publish_latest(spark, snap, schema, "trace") == 1
    assert spark.table(f"{schema}.trace").count() == 1
    snapshots.consolidate_snapshot(spark, root, ["a", "b"], snap, time_col="finaltimestamp", unit="ms")
    assert snapshots.publish_latest(spark, snap, schema, "trace") == 2
    assert spark.table(f"{schema}.trace").count() == 2


def test_analyze_and_sized_files(spark, tmp_path):
    from gridlake.sinks.tables import write_table

    root = str(tmp_path)
    src = os.path.join(root, "src")
    spark.range(5000).selectExpr("id", "cast(id % 7 as int) as year", "1 as month").write.parquet(src)
    df = spark.read.parquet(src)
    target = os.path.join(root, "t")
    write_table(df, target, partition_by=("year", "month"), max_rows_per_file=300)
    per_file = spark.read.parquet(target).groupBy(F.col("_metadata.file_path")).count().collect()
    assert max(r["count"] for r in per_file) <= 300
    assert spark.read.parquet(target).count() == 5000
    schema = f"a_{uuid.uuid4().hex[:8]}"
    catalog.register_table(spark, schema, "t", target)
    text = " ".join(str(r) for r in catalog.analyze_table(spark, f"{schema}.t").collect())
    assert "5000 rows" in text


def test_keyed_table_compacts_and_keeps_winners(spark, tmp_path):
    from gridlake.sinks import keyed

    root = os.path.join(str(tmp_path), "counts")

    def reduce(df):
        return df.groupBy("k").agg(F.max("v").alias("v"))

    for i in range(7):
        batch = spark.createDataFrame([(i % 3, i), (9, 1)], "k int, v int")
        keyed.merge(reduce(batch), root, reduce, compact_after=2)
        assert len(keyed.live_parts(spark, root)) <= 3
    got = {r.k: r.v for r in keyed.read_keyed(spark, root, reduce).collect()}
    assert got == {0: 6, 1: 4, 2: 5, 9: 1}


def test_object_store_settings(spark):
    from gridlake.sources.object_store import apply_object_store_conf, object_store_conf

    # Endpoint and keys below are made up for the test.
    conf = object_store_conf("http://minio.local:9000", "us-east-1", "test-access", "test-secret")
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://minio.local:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    apply_object_store_conf(spark, conf)
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    assert hconf.get("fs.s3a.endpoint.region") == "us-east-1"
    for key in conf:
        hconf.unset(key.removeprefix("spark.hadoop."))
