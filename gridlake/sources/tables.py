"""Reading lake tables by path or by catalog name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake import fs


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` (a file or folder)."""
    return spark.read.parquet(fs.join(root, f"{name}.parquet"))


def scan_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read a lake table by path, partition columns included."""
    return spark.read.format(format).load(path)


def scan_named_table(spark: SparkSession, name: str) -> DataFrame:
    """``SELECT *`` from a catalog table."""
    return spark.table(name)


class Tables:
    """The monitoring tables of one folder, read on attribute access.

    ``Tables(spark, root).job_trace`` reads ``<root>/job_trace.parquet``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
