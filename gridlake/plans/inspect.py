"""Reading a consolidated table back: its schema, row count and a sample."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.plans.catalog import describe_table
from gridlake.sources.tables import scan_table


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """Any ``n`` rows (the first ``n`` under ``order_by`` when given)."""
    if order_by is not None:
        df = df.orderBy(*order_by) if isinstance(order_by, (list, tuple)) else df.orderBy(order_by)
    return df.limit(n)


def limit_rows(df: DataFrame, n: int | None = 10, order_by=None) -> DataFrame:
    """Cap at ``n`` rows; 0 or None means every row; a negative limit is an error."""
    if n is None or n == 0:
        return df
    if n < 0:
        raise ValueError(f"row limit must be 0 (all rows) or positive, got {n}")
    return preview(df, n, order_by)


def row_count(df: DataFrame) -> DataFrame:
    """The table's row count as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


@dataclass
class Inspection:
    schema: DataFrame
    sample: DataFrame


def inspect_table(spark: SparkSession, path: str, n: int = 5, format: str = "parquet") -> Inspection:
    """Schema with the table's row count on every column row, and a sample of ``n`` rows."""
    df = scan_table(spark, path, format)
    rows = df.count()
    schema = spark.createDataFrame(
        [(pos, name, typ, rows) for pos, name, typ in describe_table(df)],
        "position int, name string, type string, rows bigint",
    )
    return Inspection(schema=schema, sample=preview(df, n))
