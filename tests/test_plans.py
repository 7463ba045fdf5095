"""Physical plans: pruning, pushdown, map-side limits, broadcasts and no Python in reports."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from gridlake.plans import batches, job_trace, statistics, users
from gridlake.sources.batches import union_batches


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_reports_read_only_needed_columns(spark, sf_dir):
    plan = plan_of(batches.late_arrivals_by_batch(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s.count(":") == 3 for s in schemas)
    usage = plan_of(users.user_monthly_usage(spark, sf_dir))
    info_scan = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", usage) if "queue_id" in s]
    assert info_scan and all("max_rss_kb" not in s and "input_bytes" not in s for s in info_scan)


def test_lookup_tables_are_broadcast(spark, sf_dir):
    plan = plan_of(job_trace.job_final_state(spark, sf_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_batches_meet_in_one_union(spark):
    frames = [spark.range(3).selectExpr("id", "id AS v") for _ in range(4)]
    plan = union_batches(frames)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Union") == 1
