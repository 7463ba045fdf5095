"""Each report equals its expected-result SQL, run by DuckDB over the same tables.

Runs on the smallest tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest
from gridlake.operators import waits
from gridlake.plans import  job_trace, repeats
from tests.conftest import assert_same_rows


def test_queue_waits_match_sql(spark, tables_dir):
    from gridlake.sources.tables import Tables

    w = waits.queue_waits(Tables(spark, tables_dir).job_trace)
    assert_same_rows(w, waits.QUEUE_WAITS_SQL, tables_dir)
