"""Replacing tables, following a table's columns and keeping text that looks like a marker."""

from __future__ import annotations

import pytest

from gridlake import fs
from gridlake.plans import catalog
from gridlake.operators.stats import file_stats
from gridlake.plans.consolidate import consolidate_trace
from gridlake.plans.incremental import ingest_new_folders
from gridlake.sinks import csv, tables
from gridlake.sources import footers


def test_old_table_stays_when_the_new_one_cannot_take_its_place(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    tables.write_table(spark.range(3), path)
    real = fs.rename

    def failing(spark, src, dst):
        return False if "staging" in src else real(spark, src, dst)

    monkeypatch.setattr(fs, "rename", failing)
    with pytest.raises(OSError):
        tables.write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3
    monkeypatch.undo()
    tables.write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5


def test_later_folders_follow_the_columns_of_the_table_by_position(spark, tmp_path):
    root, target = tmp_path / "in", str(tmp_path / "table")
    for folder, name, kind in (("a", "queue_id", "bigint"), ("b", "job", "int")):
        rows = spark.range(4).selectExpr(f"CAST(id AS {kind}) AS {name}", "1700000000000 AS finaltimestamp")
        rows.write.parquet(str(root / folder / "data"))
    assert ingest_new_folders(spark, str(root), ["a"], target) == ["a"]
    assert ingest_new_folders(spark, str(root), ["a", "b"], target) == ["b"]
    got = spark.read.parquet(target)
    assert sorted(r.queue_id for r in got.collect()) == [0, 0, 1, 1, 2, 2, 3, 3]


def test_text_that_looks_like_a_null_marker_survives_csv(spark, tmp_path):
    rows = spark.createDataFrame([(1, "\\N"), (2, ""), (3, None), (4, "x")], "k int, v string")
    csv.export_csv(rows, str(tmp_path / "out"))
    assert {r.v for r in csv.read_csv(spark, str(tmp_path / "out"), "k int, v string").collect()} == {"\\N", "", None, "x"}


def test_managed_tables_are_not_replaced(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS guarded")
    spark.range(2).write.mode("overwrite").saveAsTable("guarded.kept")
    with pytest.raises(ValueError):
        catalog.register_table(spark, "guarded", "kept", str(tmp_path))
    assert spark.table("guarded.kept").count() == 2


def test_table_taken_away_by_a_killed_run_is_put_back(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.write_table(spark.range(3), path)
    replaced = tables.write_table(spark.range(4), path).replaced
    assert spark.read.parquet(replaced).count() == 3
    fs.rename(spark, path, f"{path}.__previous-killed")
    with pytest.raises(Exception, match="odd row"):
        tables.write_table(spark.range(9).selectExpr("IF(id = 5, raise_error('odd row'), id) AS id"), path)
    assert spark.read.parquet(path).count() in (3, 4)


def test_smaller_byte_targets_give_more_files(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(400_000).selectExpr("id", "sha2(CAST(id AS string), 256) AS text").coalesce(1).write.parquet(source)
    files = {}
    for mb, cap in ((512, None), (4, None), (512, 100_000), (4, 10_000)):
        path = str(tmp_path / f"t{mb}-{cap}")
        tables.write_table(spark.read.parquet(source).coalesce(1), path, target_file_mb=mb, max_rows_per_file=cap, rebalance=False)
        files[mb, cap] = len(spark.read.parquet(path).inputFiles())
    assert files[512, None] == 1 and files[4, None] >= 5 and files[512, 100_000] == 4 and files[4, 10_000] == 40


def test_first_folders_without_rows_leave_room_for_later_ones(spark, tmp_path):
    root, target = tmp_path / "in", str(tmp_path / "table")
    rows = spark.range(4).selectExpr("id AS queue_id", "1700000000000 AS finaltimestamp")
    rows.limit(0).write.parquet(str(root / "a" / "data"))
    rows.write.parquet(str(root / "b" / "data"))
    assert ingest_new_folders(spark, str(root), ["a"], target) == ["a"]
    assert ingest_new_folders(spark, str(root), ["a", "b"], target) == ["b"]
    assert spark.read.parquet(target).count() == 4


def test_consolidation_passes_the_format_to_the_writer(spark, tmp_path, monkeypatch):
    from gridlake.plans.consolidate import consolidate_plain

    spark.range(4).write.parquet(str(tmp_path / "in" / "a" / "data"))
    target = str(tmp_path / "table")
    consolidate_plain(spark, str(tmp_path / "in"), ["a"], target, format="orc")
    assert spark.read.orc(target).count() == 4
    # A transactional format replaces the table itself: no staging folder, no rename.
    calls = []
    monkeypatch.setattr(tables, "_writer", lambda df, by, fmt, *rest: calls.append(fmt) or type("Writer", (), {"save": lambda self, path: calls.append(path)})())
    consolidate_plain(spark, str(tmp_path / "in"), ["a"], target, format="delta")
    assert calls == ["delta", target]


def test_later_folders_with_wider_types_widen_the_table(spark, tmp_path):
    root, target, whole = tmp_path / "in", str(tmp_path / "table"), str(tmp_path / "whole")
    for folder, exit_code in (("a", "CAST(id AS int)"), ("b", "id + 5000000000"), ("c", "'killed'"), ("d", "CAST(id AS int)")):
        rows = spark.range(3).selectExpr("id AS queue_id", "1700000000000 + id * 3000000000 AS finaltimestamp", f"{exit_code} AS exit_code")
        rows.write.parquet(str(root / folder / "data"))
        assert ingest_new_folders(spark, str(root), ["a", "b", "c", "d"][: "abcd".index(folder) + 1], target) == [folder]
    assert ingest_new_folders(spark, str(root), ["a", "b", "c", "d"], target) == []
    consolidate_trace(spark, str(root), ["a", "b", "c", "d"], whole)
    got, expected = spark.read.parquet(target), spark.read.parquet(whole)
    assert got.dtypes == expected.dtypes
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("known_scheme", [True, False])
def test_footers_tell_the_same_as_a_scan(spark, tmp_path, monkeypatch, known_scheme):
    path = str(tmp_path / "a table")
    rows = spark.range(5000).selectExpr("IF(id % 7 = 0, NULL, id * 37 % 4999) AS t", "IF(id % 5 = 4, NULL, 2020 + id % 5) AS year", "id % 2 AS month")
    rows = rows.unionByName(spark.range(9).selectExpr("CAST(NULL AS bigint) AS t", "1999L AS year", "1L AS month"))
    tables.write_table(rows, path, partition_by=["year", "month"], max_rows_per_file=300)
    if not known_scheme:
        monkeypatch.setattr(footers, "footer_summary", lambda file, column: None)
    got = footers.footer_stats(spark, path, "t")
    expected = file_stats(spark.read.parquet(path), "t")
    assert got.dtypes == expected.dtypes
    by_name = [{(r.file.rsplit("/", 1)[-1], r.year, r.month, *r[3:]) for r in found.collect()} for found in (got, expected)]
    assert by_name[0] == by_name[1] and len(by_name[0]) == got.count() == expected.count() > 15
    with pytest.raises(ValueError):
        footers.footer_stats(spark, str(text_table(spark, tmp_path)), "t", [])


def text_table(spark, folder):
    spark.range(2).selectExpr("'x' AS t").write.parquet(str(folder / "texts"))
    return folder / "texts"
