"""Tables that grow by deliveries, the compaction of partitions, and changes between versions."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridlake import fs
from gridlake.operators import trace
from gridlake.operators.stats import column_stats
from gridlake.plans import changes, events
from gridlake.sinks import compaction, deliveries, versions
from gridlake.sources.tables import Tables
from tests.conftest import assert_same_rows

MAY, JUNE = 1_714_600_000_000, 1_717_300_000_000


def made_up_events(spark, start, ids):
    rows = [(i, start + i, " Running", None, None, None, None, None, "b") for i in ids]
    return spark.createDataFrame(rows, "queue_id long, finaltimestamp long, status string, site string, host string, exit_code int, message string, ingest_ts timestamp_ntz, batch string")


def test_events_published_in_one_batch_are_the_distinct_events(spark, tables_dir, tmp_path):
    job_trace = Tables(spark, tables_dir).job_trace
    events.publish_events(job_trace, str(tmp_path / "events"))
    assert_same_rows(events.read_events(spark, str(tmp_path / "events")), trace.TRACE_DEDUP_SQL, tables_dir)


def test_publishing_reads_only_the_months_of_the_batch(spark, tmp_path):
    root = str(tmp_path / "events")
    events.publish_events(made_up_events(spark, MAY, range(10)), root)
    events.publish_events(made_up_events(spark, JUNE, range(10)), root)
    # May's files are spoilt for this test; a batch of June must not notice.
    for name in glob.glob(f"{root}/delivery=1/year=2024/month=5/*.parquet"):
        with open(name, "wb") as f:
            f.write(b"not a table")
        os.unlink(os.path.join(os.path.dirname(name), f".{os.path.basename(name)}.crc"))
    events.publish_events(made_up_events(spark, JUNE, range(5, 15)), root)
    june = deliveries.read(spark, root).where("month = 6")
    assert sorted(r.queue_id for r in june.collect()) == list(range(15))
    with pytest.raises(Exception, match="parquet"):
        events.publish_events(made_up_events(spark, MAY, range(3)), root)


def test_publishing_reads_only_deliveries_about_the_same_jobs(spark, tmp_path):
    root = str(tmp_path / "events")
    events.publish_events(made_up_events(spark, JUNE, range(10)), root)
    # The first delivery's files are spoilt for this test; a batch about later jobs must not notice.
    for name in glob.glob(f"{root}/delivery=1/year=2024/month=6/*.parquet"):
        with open(name, "wb") as f:
            f.write(b"not a table")
        os.unlink(os.path.join(os.path.dirname(name), f".{os.path.basename(name)}.crc"))
    events.publish_events(made_up_events(spark, JUNE, range(10, 20)), root)
    events.publish_events(made_up_events(spark, JUNE, range(15, 25)), root)
    later = deliveries.read_span(spark, root, 10, 30)
    assert sorted(r.queue_id for r in later.collect()) == list(range(10, 25))
    with pytest.raises(Exception, match="parquet"):
        events.publish_events(made_up_events(spark, JUNE, range(9, 12)), root)


def test_events_without_job_or_time_are_published_once(spark, tmp_path):
    root = str(tmp_path / "events")
    some = made_up_events(spark, JUNE, range(3))
    batch = some.unionByName(some.withColumn("queue_id", F.lit(None).cast("long"))).unionByName(some.withColumn("finaltimestamp", F.lit(None).cast("long")))
    for _ in range(3):
        events.publish_events(batch, root)
        assert events.read_events(spark, root).count() == 9


def test_names_in_a_folder(spark, tmp_path):
    assert fs.list_names(spark, str(tmp_path)) == fs.list_names(spark, str(tmp_path / "missing")) == []
    for name in ("b", "a,b", "delivery=1"):
        (tmp_path / name).mkdir()
    assert fs.list_names(spark, str(tmp_path)) == ["a,b", "b", "delivery=1"]


def test_unfinished_and_repeated_deliveries_add_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "t")
    assert deliveries.append(spark.range(3), root, "a") == 1
    monkeypatch.setattr(fs, "write_text", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        deliveries.append(spark.range(100), root, "b")
    monkeypatch.undo()
    assert deliveries.read(spark, root).count() == 3
    assert deliveries.append(spark.range(5), root, "b") == 3
    assert deliveries.append(spark.range(5), root, "b") is None
    assert deliveries.read(spark, root).count() == 8


def test_stored_statistics_equal_those_of_the_whole_table(spark, tables_dir, tmp_path):
    job_trace, root = Tables(spark, tables_dir).job_trace, str(tmp_path / "t")
    names = sorted(r.batch for r in job_trace.select("batch").distinct().collect())[:4]
    for name in names:
        deliveries.append(job_trace.where(F.col("batch") == name), root, name, collect_stats=True)
    got = {r.column_name: r for r in deliveries.table_stats(spark, root, job_trace).collect()}
    for r in column_stats(job_trace.where(F.col("batch").isin(names)), exact=True).collect():
        stored = got[r.column_name]
        assert (stored.rows, stored.nulls, stored.min, stored.max) == (r.rows, r.nulls, r.min, r.max)
        assert abs(stored.distinct_estimate - r.distinct_count) <= 0.05 * r.distinct_count


def small_files(spark, path, values=(1, 2, None)):
    for part in range(4):
        rows = spark.range(part * 10, part * 10 + 10).select("id", F.array(*map(F.lit, values)).alias("m"))
        rows.select("id", F.lit(2024).alias("year"), F.explode("m").alias("month")).write.mode("append").partitionBy("year", "month").parquet(path)
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=str)


def rows_of(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=str)


def test_compaction_keeps_rows_and_settles(spark, tmp_path):
    path = str(tmp_path / "a table")
    rows = small_files(spark, path)
    first = {(r.year, r.month): (r.rows, r.files_before, r.files_after) for r in compaction.compact(spark, path).collect()}
    assert {k: (n, after) for k, (n, _, after) in first.items()} == {(2024, m): (40, 1) for m in (1, 2, None)}
    assert all(before >= 4 for _, before, _ in first.values())
    assert rows_of(spark, path) == rows
    again = compaction.compact(spark, path).collect()
    assert {(r.rows, r.files_before, r.files_after) for r in again} == {(40, 1, 1)}


@pytest.mark.parametrize("failing", ["_compacted-", "_replaced-"])
def test_failed_compaction_leaves_all_rows(spark, tmp_path, monkeypatch, failing):
    path = str(tmp_path / "t")
    rows, real = small_files(spark, path), fs.rename

    def rename(spark, src, dst):
        return False if (failing in src or failing in dst) and "month=2" in src else real(spark, src, dst)

    monkeypatch.setattr(fs, "rename", rename if failing == "_replaced-" else lambda s, a, b: False if failing in a and "month=2" in a else real(s, a, b))
    with pytest.raises(OSError):
        compaction.compact(spark, path)
    assert rows_of(spark, path) == rows


def test_partition_taken_away_by_a_killed_run_is_put_back(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = small_files(spark, path)
    fs.mkdirs(spark, f"{path}/_replaced-x/year=2024")
    fs.rename(spark, f"{path}/year=2024/month=2", f"{path}/_replaced-x/year=2024/month=2")
    assert len(rows_of(spark, path)) < len(rows)
    compaction.compact(spark, path)
    assert rows_of(spark, path) == rows


def test_row_changes_lead_from_one_version_to_the_next(spark):
    old = spark.createDataFrame([(1, "A", 1), (2, "B", 1), (3, None, 1), (4, "D", 1)], "k int, s string, other int")
    new = spark.createDataFrame([(1, "A", 2), (2, "C", 1), (3, "X", 1), (5, None, 1)], "k int, s string, other int")
    got = {r.k: (r.change, r.old_s, r.new_s) for r in changes.row_changes(old, new, "k", {"s": "s"}).collect()}
    assert got == {2: ("update", "B", "C"), 3: ("update", None, "X"), 4: ("delete", "D", None), 5: ("insert", None, None)}


def test_columns_and_fields_may_be_added_moved_and_widened(spark, tmp_path):
    root = str(tmp_path / "t")
    for sql in (
        "SELECT 1 AS k, named_struct('a', 1) AS s, array(1, NULL) AS l",
        "SELECT array(5000000000) AS l, IF(true, NULL, named_struct('b', 'x', 'a', 2)) AS s, 3000000000 AS k",
        "SELECT 'new' AS more, named_struct('b', 'x', 'a', CAST(NULL AS int)) AS s, 3 AS k",
    ):
        deliveries.append(spark.sql(sql), root)
    got = {r.k: (r.s and r.s.asDict(), r.l, r.more) for r in deliveries.read(spark, root).collect()}
    assert got == {1: ({"a": 1, "b": None}, [1, None], None), 3_000_000_000: (None, [5_000_000_000], None), 3: ({"a": None, "b": "x"}, None, "new")}
    with pytest.raises(ValueError, match="k is string"):
        deliveries.append(spark.sql("SELECT 'text' AS k"), root)
    assert deliveries.read(spark, root).count() == 3


def test_only_own_versions_replaced_long_ago_are_removed(spark, tmp_path):
    root, day, age = str(tmp_path / "t"), datetime(2024, 5, 1), timedelta(days=7)
    other = versions.publish_version(spark.range(1), root)
    publisher = versions.VersionPublisher(spark, root)
    first = publisher.publish(spark.range(2), day)
    with pytest.raises(Exception, match="odd row"):
        publisher.publish(spark.range(9).selectExpr("IF(id = 5, raise_error('odd row'), id) AS id"), day)
    second = publisher.publish(spark.range(3), day + timedelta(days=1))
    third = publisher.publish(spark.range(4), day + timedelta(days=9))
    assert publisher.expire(day + timedelta(days=8), age) == []
    gone = publisher.expire(day + timedelta(days=9), age)
    assert first in gone and second not in gone and third not in gone
    assert versions.complete_versions(spark, root) == [other, second, third]
    assert [(r.version, r.removed, r.rows) for r in publisher.report().collect()] == [(first, True, None), (second, False, 3), (third, False, 4)]
    assert publisher.expire(day + timedelta(days=9), age) == []


def test_versions_that_add_rows_share_the_files_before(spark, tmp_path):
    root, day, age = str(tmp_path / "t"), datetime(2024, 5, 1), timedelta(days=7)
    publisher = versions.VersionPublisher(spark, root)
    first = publisher.publish_added(spark.range(5), day)
    second = publisher.publish_added(spark.range(5, 8), day + timedelta(days=1))
    assert sorted(r.id for r in versions.read_version(spark, root, second).collect()) == list(range(8))
    assert sorted(r.id for r in spark.read.parquet(f"{root}/v{second}/rows").collect()) == [5, 6, 7]
    assert publisher.expire(day + timedelta(days=9), age) == [first]
    assert versions.complete_versions(spark, root) == [second]
    assert [(r.version, r.removed, r.rows) for r in publisher.report().collect()] == [(first, True, None), (second, False, 8)]
    third = publisher.publish(spark.range(2), day + timedelta(days=10))
    assert publisher.expire(day + timedelta(days=20), age) == [second]
    assert [os.path.exists(f"{root}/v{n}") for n in (first, second, third)] == [False, False, True]


def test_a_delivery_reads_one_commit_and_stats_are_kept_for_each(spark, tmp_path, monkeypatch):
    root, read = str(tmp_path / "t"), []
    for k in range(4):
        deliveries.append(spark.range(k, 2 * k + 1), root, f"d{k}", collect_stats=True)
    read_text = fs.read_text
    monkeypatch.setattr(fs, "read_text", lambda spark, path: read.append(path) or read_text(spark, path))
    assert deliveries.deliveries(spark, root) == {1: "d0", 2: "d1", 3: "d2", 4: "d3"}
    assert len(read) == 1
    got = deliveries.table_stats(spark, root, spark.range(1), [1, 3, 4]).collect()
    assert sorted((r.delivery, r.rows, r.min, r.max) for r in got) == [(1, 1, "0", "0"), (3, 6, "0", "4"), (4, 10, "0", "6")]
