"""Exporting every table of a schema to CSV, with an optional row limit."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from gridlake import fs
from gridlake.plans.catalog import list_tables, qualified
from gridlake.plans.inspect import limit_rows
from gridlake.sinks.csv import export_csv

REPORT_SCHEMA = "table_name string, rows bigint, status string"


def export_schema(
    spark: SparkSession,
    out_dir: str,
    schema: str = "default",
    catalog: str | None = None,
    limit: int | None = 10,
    overwrite: bool = False,
    parallelism: int = 4,
) -> DataFrame:
    """Write ``<out_dir>/<table>.csv`` for each table of the schema; report rows written per table.

    ``limit`` 0 (or None) exports every row; a negative limit is an error.
    A table that cannot be read or written is reported as 'failed' and the
    others are still exported. An existing extract is replaced only with
    ``overwrite``; otherwise that table is reported as 'failed'.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"row limit must be 0 (all rows) or positive, got {limit}")
    def export_one(name: str) -> tuple[str, int | None, str]:
        try:
            df = limit_rows(spark.table(qualified(catalog, schema, name)), limit)
            return name, export_csv(df, fs.join(out_dir, f"{name}.csv"), overwrite=overwrite), "ok"
        except Exception:  # a bad table is reported and the export goes on
            return name, None, "failed"

    # Tables are exported as concurrent Spark jobs; the report keeps the listing order.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        report = list(pool.map(export_one, list_tables(spark, schema, catalog)))
    return spark.createDataFrame(report, REPORT_SCHEMA)
