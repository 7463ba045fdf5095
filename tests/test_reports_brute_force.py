"""Reports without expected-result SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from gridlake.functions.time import PLAUSIBLE_END_MS, PLAUSIBLE_MIN_MS, ntz_epoch_micros
from gridlake.operators.hierarchy import split_roots
from gridlake.operators.stats import column_stats
from gridlake.operators.waits import queue_waits
from gridlake.plans import job_trace, statistics
from gridlake.sources.tables import Tables

HOUR = 3_600_000


def brute_roots(links: dict[int, int | None]) -> dict[int, tuple[int | None, int | None]]:
    out = {}
    for start in links:
        seen, node, depth = set(), start, 0
        while True:
            if node in seen:
                out[start] = (None, None)
                break
            seen.add(node)
            parent = links[node]
            if parent is None or parent not in links:
                out[start] = (node, depth)
                break
            node, depth = parent, depth + 1
    return out


def test_split_roots_hand_built(spark):
    # Chains, a cycle, a self-loop, a chain into the cycle, a missing parent and a long chain.
    links = {1: None, 2: 1, 3: 2, 4: 3, 10: 11, 11: 12, 12: 10, 13: 10, 20: 20, 30: 999}
    links.update({100 + i: (100 + i - 1 if i else None) for i in range(200)})
    df = spark.createDataFrame(list(links.items()), "queue_id bigint, split_parent bigint")
    got = {r.queue_id: (r.root_id, r.depth) for r in split_roots(df).collect()}
    assert got == brute_roots(links)


def test_concurrent_running_jobs(spark, tables_dir):
    t = Tables(spark, tables_dir)
    states = {r.state: r for r in t.job_states.collect()}
    per_job = defaultdict(list)
    for r in t.job_trace.select("queue_id", "finaltimestamp", "status", "site").collect():
        if r.finaltimestamp is not None and PLAUSIBLE_MIN_MS <= r.finaltimestamp < PLAUSIBLE_END_MS:
            site = r.site.strip().upper() if r.site is not None else None
            per_job[r.queue_id].append((r.finaltimestamp, r.status.strip().upper(), site))
    expected = Counter()
    for rows in per_job.values():
        running = [ts for ts, st, _ in rows if st == "RUNNING"]
        if not running:
            continue
        begin = min(running)
        finals = [ts for ts, st, _ in rows if st in states and states[st].is_final and ts >= begin]
        end = min(finals) if finals else max(ts for ts, _, _ in rows)
        sites_at = [s for ts, _, s in rows if ts == begin and s is not None]
        if not sites_at:
            continue
        site = max(sites_at)
        h = math.ceil(begin / HOUR) * HOUR
        while h < end:
            expected[(site, h)] += 1
            h += HOUR
    got = {}
    for r in job_trace.concurrent_running_jobs(spark, tables_dir).select(
        "site", (ntz_epoch_micros("hour") / 1000).cast("bigint").alias("h"),
        "running",
    ).collect():
        got[(r.site, r.h)] = r.running
    exp = dict(expected)
    diff = {k: (got.get(k), exp.get(k)) for k in set(got) | set(exp) if got.get(k) != exp.get(k)}
    assert not diff, (len(diff), sorted(diff.items())[:5])


def test_approx_quantiles_within_rank_bounds(spark, tables_dir):
    t = Tables(spark, tables_dir)
    waits = defaultdict(list)
    for r in queue_waits(t.job_trace).collect():
        waits[(r.site, r.year, r.month)].append(r.wait_s)
    got = job_trace.queue_wait_quantiles_approx(spark, tables_dir).collect()
    assert len(got) == len(waits)
    for r in got:
        values = sorted(waits[(r.site, r.year, r.month)])
        n = len(values)
        assert r.jobs == n
        for q, v in ((0.5, r.q50_wait_s), (0.9, r.q90_wait_s), (0.99, r.q99_wait_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r, q)
            slack = max(1, 0.01 * n) if n > 100 else 0
            assert min(abs(k - target) for k in ranks) <= slack, (r, q, target, ranks)


def _exact_distinct(df):
    return {c: df.where(F.col(f"`{c}`").isNotNull()).select(f"`{c}`").distinct().count() for c in df.columns}


def test_column_stats_approx_within_five_percent(spark, tables_dir):
    t = Tables(spark, tables_dir)
    exact = _exact_distinct(t.job_info)
    for r in statistics.column_stats_approx(spark, tables_dir).collect():
        e = exact[r.column_name]
        if e <= 100:
            assert r.distinct_estimate == e, r
        else:
            assert abs(r.distinct_estimate - e) <= 0.05 * e, (r, e)


def test_column_stats_exact_texts(spark):
    df = spark.createDataFrame(
        [(1, "b ", "2024-01-01 00:00:00.500000"), (None, "B", "2024-01-01 00:00:01"), (3, None, None)],
        "n bigint, s string, t string",
    ).withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = {r.column_name: r for r in column_stats(df, exact=True).collect()}
    assert (got["n"].min, got["n"].max, got["n"].nulls, got["n"].distinct_count) == ("1", "3", 1, 2)
    assert (got["s"].min, got["s"].max, got["s"].distinct_count) == ("B", "b ", 2)
    assert (got["t"].min, got["t"].max) == ("2024-01-01 00:00:00.5", "2024-01-01 00:00:01")
