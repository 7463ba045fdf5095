"""Settings for S3-compatible object stores (custom endpoint, static keys).

Every reader and writer in this package takes Hadoop URIs, so batch folders
and targets under ``s3a://bucket/...`` work once these settings are on the
session and the ``hadoop-aws`` connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def object_store_conf(
    endpoint: str,
    region: str,
    access_key: str,
    secret_key: str,
    *,
    path_style: bool = True,
    ssl: bool | None = None,
) -> dict[str, str]:
    """Spark settings for an S3-compatible store, to pass to ``SparkSession.builder.config``."""
    if ssl is None:
        ssl = endpoint.lower().startswith("https://")
    prefix = "spark.hadoop.fs.s3a."
    return {
        prefix + "endpoint": endpoint,
        prefix + "endpoint.region": region,
        prefix + "access.key": access_key,
        prefix + "secret.key": secret_key,
        prefix + "path.style.access": str(path_style).lower(),
        prefix + "connection.ssl.enabled": str(ssl).lower(),
        prefix + "impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        prefix + "aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
    }


def apply_object_store_conf(spark: SparkSession, conf: dict[str, str]) -> None:
    """Apply object-store settings to a running session's Hadoop configuration."""
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in conf.items():
        hconf.set(key.removeprefix("spark.hadoop."), value)
