"""Properties: batch splits do not matter, re-running changes nothing, ANSI mode does not matter."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridlake.operators.latest import job_info_latest
from gridlake.operators.trace import dedup_trace
from gridlake.plans.consolidate import consolidate_trace
from gridlake.sources.tables import Tables

SCHEMA = "id bigint, attempt bigint, finaltimestamp bigint, site string"

rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 5), st.integers(0, 2),
        st.one_of(st.none(), st.integers(-2_000, 2_000).map(lambda d: 1706745600000 + d * 86_400_000)),
        st.sampled_from(["A", " b", None]),
    ),
    min_size=1, max_size=30,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, cuts=st.lists(st.integers(0, 30), max_size=3))
def test_split_into_batches_does_not_matter(spark, tmp_path_factory, rows, cuts):
    root = str(tmp_path_factory.mktemp("split"))
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    folders = []
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        spark.createDataFrame(rows[a:b], SCHEMA).write.parquet(os.path.join(root, f"f{i}", "data"))
        folders.append(f"f{i}")
    res = consolidate_trace(spark, root, folders, os.path.join(root, "out"))
    out = spark.read.parquet(os.path.join(root, "out"))
    assert res.rows_written == len(rows) == out.count()
    whole = os.path.join(root, "whole")
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(whole, "all", "data"))
    consolidate_trace(spark, whole, ["all"], os.path.join(whole, "out"))
    assert sorted(out.collect(), key=str) == sorted(spark.read.parquet(os.path.join(whole, "out")).collect(), key=str)


def test_rerunning_reductions_changes_nothing(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    once = dedup_trace(t.job_trace)
    assert sorted(dedup_trace(once).collect(), key=str) == sorted(once.collect(), key=str)
    latest = job_info_latest(t.job_info, t.job_states)
    assert sorted(job_info_latest(latest, t.job_states).collect(), key=str) == sorted(latest.collect(), key=str)


def test_results_do_not_depend_on_ansi_mode(spark, tmp_path):
    from gridlake.functions.time import with_year_month

    root = str(tmp_path)
    spark.createDataFrame([(1, 1, 1706745600000, "A")], SCHEMA).write.parquet(os.path.join(root, "a", "data"))
    spark.createDataFrame([(2, "x", 5, "B")], "id bigint, attempt string, finaltimestamp bigint, site string") \
        .write.parquet(os.path.join(root, "b", "data"))
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            target = os.path.join(root, f"out_{ansi}")
            consolidate_trace(spark, root, ["a", "b"], target)
            bad = spark.createDataFrame([("abc",), ("1706745600",)], "ts string")
            results.append((
                sorted(spark.read.parquet(target).collect(), key=str),
                [(r.year, r.month) for r in with_year_month(bad, "ts", "s").collect()],
            ))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]
    assert results[0][1] == [(None, None), (2024, 2)]
    assert {r.attempt for r in results[0][0]} == {"1", "x"}
