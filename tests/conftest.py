"""Shared fixtures: a local Spark session, the test-table folders and a DuckDB comparer."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["job_trace", "job_info", "jdl_parsed", "job_resubmits", "grid_sites", "job_states"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gridlake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("gridlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        # A session zone far from UTC shows that results do not depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_dir(request) -> str:
    return os.path.join(data_root(), request.param)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if type(v).__name__ == "ndarray":
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, dict, str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object)
    rows = [tuple(_norm_value(v) for v in r) for r in df.itertuples(index=False, name=None)]
    def key(x):
        if isinstance(x, float):
            return (False, f"{x:.0f}" if x.is_integer() else f"{x:.6g}")
        return (x is None, str(x))

    return sorted(rows, key=lambda r: tuple(key(x) for x in r))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, columns: list[str] | None = None):
    """The Spark result equals the DuckDB result of ``sql`` as a multiset of rows."""
    expected = duck(tables_dir).execute(sql).fetchdf()
    got = spark_df.toPandas()
    cols = columns or list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    g, e = _rows(got[cols]), _rows(expected[cols])
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), f"first difference:\n spark  {a}\n duckdb {b}"
