"""Catalog: naming table locations, listing and describing tables, running SQL.

Registration binds a name to files that already exist; nothing is copied. A
partitioned Parquet table is empty to queries until its partitions are
recovered, so registration always recovers them, and registering again after
a rewrite picks up the new partitions and files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote one identifier part for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def qualified(*parts: str | None) -> str:
    return ".".join(quote(p) for p in parts if p)


def register_table(
    spark: SparkSession,
    schema: str,
    table: str,
    location: str,
    format: str = "parquet",
    catalog: str | None = None,
) -> bool:
    """Bind ``schema.table`` to the table files at ``location``; return whether it is partitioned.

    A previous binding of the same name is replaced (the files stay). A managed table of that name is
    refused, because dropping it would delete its files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {qualified(catalog, schema)}")
    name = qualified(catalog, schema, table)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} USING {format} LOCATION '{escaped}'")
    partitioned = _is_partitioned(spark, name)
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return partitioned


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def list_tables(spark: SparkSession, schema: str = "default", catalog: str | None = None) -> list[str]:
    """Names of the schema's tables, temporary views left out; empty when there are none."""
    db = qualified(catalog, schema)
    if not spark.catalog.databaseExists(schema if catalog is None else f"{catalog}.{schema}"):
        return []
    rows = spark.sql(f"SHOW TABLES IN {db}").where(~F.col("isTemporary")).select("tableName").collect()
    return sorted(r.tableName for r in rows)


def list_tables_frame(spark: SparkSession, schema: str = "default", catalog: str | None = None) -> DataFrame:
    """``list_tables`` as a DataFrame with one ``table_name`` column."""
    return spark.createDataFrame([(n,) for n in list_tables(spark, schema, catalog)], "table_name string")


def describe_table(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position from 1, column name, SQL type in lower case) in table order."""
    return [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)]


def describe_frame(df: DataFrame) -> DataFrame:
    """``describe_table`` as a DataFrame: position, name, type."""
    return df.sparkSession.createDataFrame(describe_table(df), "position int, name string, type string")


def sql_query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run Spark SQL over registered tables, with named parameters."""
    return spark.sql(sql, args) if args else spark.sql(sql)


def registered_counts(spark: SparkSession, schema: str, catalog: str | None = None) -> DataFrame:
    """One row per table of the schema: table_name, partitioned, rows (as a query on the name returns)."""
    names = list_tables(spark, schema, catalog)
    parts = []
    for n in names:
        full = qualified(catalog, schema, n)
        partitioned = _is_partitioned(spark, full)
        parts.append(
            spark.table(full).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(n).alias("table_name"), F.lit(partitioned).alias("partitioned"), "rows"
            )
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, partitioned boolean, rows bigint")
    return reduce(DataFrame.unionByName, parts)


def monthly_row_counts(spark: SparkSession, table_name: str) -> DataFrame:
    """Rows per (year, month) partition of a registered table, as SQL on its name."""
    return spark.sql(f"SELECT year, month, count(*) AS n FROM {table_name} GROUP BY year, month")


def monthly_job_counts(spark: SparkSession, table_name: str) -> DataFrame:
    """Job records and distinct jobs per (year, month) partition of a registered job table."""
    return spark.sql(
        f"SELECT year, month, count(*) AS n, count(DISTINCT queue_id) AS jobs FROM {table_name} GROUP BY year, month"
    )


def month_slice(spark: SparkSession, path: str, year: int, month: int, format: str = "parquet") -> DataFrame:
    """Rows of one (year, month) partition; only that partition's files are listed and read."""
    df = spark.read.format(format).load(path)
    return df.where((F.col("year") == year) & (F.col("month") == month))


def analyze_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Compute table and column statistics into the catalog (used by cost-based planning)."""
    spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}")


def publish_view(spark: SparkSession, schema: str, name: str, path: str, format: str = "parquet") -> None:
    """Point view ``schema.name`` at the table files at ``path`` (for example the latest snapshot)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(schema)}")
    location = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(schema, name)} AS SELECT * FROM {format}.`{location}`")
