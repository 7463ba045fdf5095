"""Consolidation on small hand-built batch folders: every edge case of the per-folder rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridlake.functions.time import with_year_month
from gridlake.plans.consolidate import consolidate, consolidate_plain, consolidate_trace
from gridlake.sources.batches import union_batches

SCHEMA = "id bigint, attempt bigint, finaltimestamp bigint, site string"


def write_batch(spark, root, folder, rows, schema=SCHEMA):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, folder, "data"))


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)


def test_epoch_boundaries_ignore_session_zone(spark):
    # Boundary instants of the epoch-millisecond rule, with the expected UTC year and month.
    cases = [
        (1706745599999, 2024, 1), (1706745600000, 2024, 2), (1704067199999, 2023, 12),
        (1709164800000, 2024, 2), (4102444800000, 2100, 1), (0, 1970, 1), (-1, 1970, 1),
        (-999, 1970, 1), (-1000, 1969, 12), (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "finaltimestamp bigint")
    got = {r.finaltimestamp: (r.year, r.month) for r in with_year_month(df, "finaltimestamp", "ms").collect()}
    for ms, y, m in cases:
        assert got[ms] == (y, m), ms


def test_local_zone_changes_month(spark):
    df = spark.createDataFrame([(1706745599999,)], "finaltimestamp bigint")
    r = with_year_month(df, "finaltimestamp", "ms", tz="Europe/Zurich").first()
    assert (r.year, r.month) == (2024, 2)


def test_bad_epochs_keep_rows_with_null_partition(spark):
    df = spark.createDataFrame([("abc",), ("1706745600000",)], "ts string")
    rows = with_year_month(df, "ts", "s").collect()
    assert [(r.year, r.month) for r in rows] == [(None, None), (None, None)]


def test_skips_missing_corrupt_and_timeless_folders(spark, root):
    write_batch(spark, root, "good", [(1, 1, 1706745600000, "A"), (2, 1, None, "B")])
    write_batch(spark, root, "good2", [(1, 1, 1706745600000, "A")])
    os.makedirs(os.path.join(root, "corrupt", "data"))
    write_batch(spark, root, "corrupt_valid", [(3, 1, 0, "C")])
    src = os.path.join(root, "corrupt_valid", "data")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src, name), os.path.join(root, "corrupt", "data", name))
    # A text file posing as a data file, made up for the test.
    with open(os.path.join(root, "corrupt", "data", "zz-broken.parquet"), "w") as fh:
        fh.write("not parquet")
    write_batch(spark, root, "notime", [(4, 1, "X")], "id bigint, attempt bigint, site string")
    write_batch(spark, root, "empty", [], "other string")
    target = os.path.join(root, "out")
    res = consolidate_trace(spark, root, ["good", "missing", "corrupt", "notime", "empty", "good2"], target)
    report = {r.folder: (r.status, r.rows) for r in res.report(spark).collect()}
    assert report == {
        "good": ("ok", 2), "missing": ("skipped", None), "corrupt": ("skipped", None),
        "notime": ("skipped", None), "empty": ("empty", 0), "good2": ("ok", 1),
    }
    out = spark.read.parquet(target)
    assert out.count() == 3  # the repeated row of good and good2 is kept
    assert out.where(F.col("year").isNull()).count() == 1


def test_nothing_usable_keeps_old_table(spark, root):
    write_batch(spark, root, "a", [(1, 1, 1706745600000, "A")])
    target = os.path.join(root, "out")
    consolidate_trace(spark, root, ["a"], target)
    res = consolidate_trace(spark, root, ["missing"], target)
    assert not res.written
    assert spark.read.parquet(target).count() == 1


def test_failing_write_keeps_old_table(spark, root):
    write_batch(spark, root, "a", [(1, 1, 1706745600000, "A")])
    target = os.path.join(root, "out")
    consolidate_trace(spark, root, ["a"], target)
    write_batch(spark, root, "b", [(2, 1, 1709164800000, "B")])
    from gridlake.sinks.tables import write_table

    bad = spark.read.parquet(os.path.join(root, "b", "data")).withColumn(
        "year", F.raise_error(F.lit("boom")).cast("int")).withColumn("month", F.lit(1))
    with pytest.raises(Exception):
        write_table(bad, target, partition_by=("year", "month"))
    assert spark.read.parquet(target).collect()[0].id == 1


def test_shrinking_rerun_drops_months(spark, root):
    write_batch(spark, root, "a", [(1, 1, 1706745600000, "A")])
    write_batch(spark, root, "b", [(2, 1, 1709164800000, "B")])
    target = os.path.join(root, "out")
    consolidate_trace(spark, root, ["a", "b"], target)
    consolidate_trace(spark, root, ["a"], target)
    months = {(r.year, r.month) for r in spark.read.parquet(target).collect()}
    assert months == {(2024, 2)}


def test_positional_union_and_name_option(spark, root):
    write_batch(spark, root, "a", [(1, 10, 1706745600000, "A")])
    write_batch(spark, root, "b", [(20, 2, 1706745600000, "B")], "attempt bigint, id bigint, finaltimestamp bigint, site string")
    a = spark.read.parquet(os.path.join(root, "a", "data"))
    b = spark.read.parquet(os.path.join(root, "b", "data"))
    by_pos = {(r.id, r.attempt) for r in union_batches([a, b]).collect()}
    assert by_pos == {(1, 10), (20, 2)}
    by_name = {(r.id, r.attempt) for r in union_batches([a, b], by="name").collect()}
    assert by_name == {(1, 10), (2, 20)}


def test_extra_column_fails_before_writing(spark, root):
    write_batch(spark, root, "a", [(1, 1, 1706745600000, "A")])
    write_batch(spark, root, "b", [(1, 1, 1706745600000, "A", 5)], SCHEMA + ", extra int")
    target = os.path.join(root, "out")
    with pytest.raises(ValueError):
        consolidate_trace(spark, root, ["a", "b"], target)
    assert not os.path.exists(target)


def test_type_drift_becomes_text(spark, root):
    write_batch(spark, root, "a", [(1, 1, 1706745600000, "A")])
    write_batch(spark, root, "b", [(2, "x", 1706745600000, "B")], "id bigint, attempt string, finaltimestamp bigint, site string")
    target = os.path.join(root, "out")
    consolidate_trace(spark, root, ["a", "b"], target)
    out = spark.read.parquet(target)
    assert dict(out.dtypes)["attempt"] == "string"
    assert sorted(r.attempt for r in out.collect()) == ["1", "x"]


def test_name_clash_replaces_year(spark, root):
    write_batch(spark, root, "a", [(1, 1706745600000, 1999)], "id bigint, finaltimestamp bigint, Year int")
    target = os.path.join(root, "out")
    consolidate_trace(spark, root, ["a"], target)
    out = spark.read.parquet(target)
    assert [c.lower() for c in out.columns].count("year") == 1
    assert out.first().year == 2024


def test_plain_consolidation_keeps_nested_values(spark, root):
    schema = "queue_id bigint, xs array<string>, r struct<cores:int,memory_mb:int>"
    write_batch(spark, root, "a", [(1, ["a", None], (1, None)), (2, [], None), (3, None, (None, 5))], schema)
    target = os.path.join(root, "out")
    consolidate_plain(spark, root, ["a"], target)
    got = sorted(spark.read.parquet(target).collect())
    assert [r.xs for r in got] == [["a", None], [], None]
    assert got[1].r is None and got[0].r.memory_mb is None


def test_unit_is_required(spark, root):
    with pytest.raises(ValueError):
        consolidate(spark, root, ["a"], os.path.join(root, "out"), time_col="finaltimestamp")


def test_wall_clock_micros_ignore_daylight_saving_gaps(spark):
    from gridlake.functions.time import ntz_epoch_micros

    # 02:30 on the day New York clocks skip from 02:00 to 03:00; the session zone is New York.
    df = spark.createDataFrame([("2024-03-10 02:30:00.000001",), ("1969-12-31 23:59:59",)], "t string")
    got = [r.us for r in df.select(ntz_epoch_micros(F.col("t").cast("timestamp_ntz")).alias("us")).collect()]
    assert got == [1710037800000001, -1000000]


def test_alike_folders_are_read_in_one_scan(spark, root):
    from gridlake.plans.consolidate import combined_batches

    for i in range(5):
        write_batch(spark, root, f"b{i}", [(i, 1, 1706745600000 + i, "A")])
    scans, df = combined_batches(spark, root, [f"b{i}" for i in range(5)], time_col="finaltimestamp", unit="ms")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan
    assert sorted(r.id for r in df.collect()) == [0, 1, 2, 3, 4]
