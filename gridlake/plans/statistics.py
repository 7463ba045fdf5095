"""Column statistics reports of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators.stats import column_stats
from gridlake.sources.tables import Tables


def column_stats_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows, nulls, min, max and distinct count of every job_trace column."""
    return column_stats(Tables(spark, tables_dir).job_trace, exact=True)


def column_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows, nulls, min and max, with estimated distinct counts, of every job_info column."""
    return column_stats(Tables(spark, tables_dir).job_info, exact=False)


def _text(col: str, kind: str) -> str:
    if kind == "ts":
        return (f"regexp_replace(regexp_replace(strftime({col}, '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\\.$', '')")
    return f"CAST({col} AS VARCHAR)"


def _stats_sql(table: str, columns: list[tuple[str, str]], distinct: str) -> str:
    parts = []
    for name, kind in columns:
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count({name}) AS nulls, "
            f"{_text(f'min({name})', kind)} AS min, {_text(f'max({name})', kind)} AS max, "
            f"{distinct.format(c=name)} FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


COLUMN_STATS_EXACT_SQL = _stats_sql(
    "job_trace",
    [("queue_id", "n"), ("finaltimestamp", "n"), ("status", "s"), ("site", "s"), ("host", "s"),
     ("exit_code", "n"), ("message", "s"), ("ingest_ts", "ts"), ("batch", "s")],
    "count(DISTINCT {c}) AS distinct_count",
)
