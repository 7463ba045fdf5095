"""What changed between two published versions of the job table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.text import norm_key
from gridlake.operators.latest import first_per_key, status_rank
from gridlake.sinks.versions import publish_version, read_version


def publish_jobs(job_info: DataFrame, job_states: DataFrame, root: str) -> int:
    """Publish the latest version of each job in ``job_info`` as the next version of the job table.

    Of a job's versions with the same ``last_update``, the one furthest in the life cycle counts, then the
    one with the greatest status text. ``final_status`` is published trimmed and upper-cased.
    """
    states, rank = status_rank(F.col("final_status"), job_states)
    versions = job_info.withColumn("final_status", norm_key("final_status"))
    ranked = versions.join(states, versions.final_status == states.state_key, "left")
    rest = [F.col(c).asc_nulls_first() for c in job_info.columns if c not in ("queue_id", "last_update", "final_status")]
    order = [F.col("last_update").desc_nulls_last(), rank.desc(), F.col("final_status").desc_nulls_last(), *rest]
    return publish_version(first_per_key(ranked, ["queue_id"], order).select(*job_info.columns), root)


def row_changes(old: DataFrame, new: DataFrame, key: str, compared: dict[str, str]) -> DataFrame:
    """Rows inserted, deleted or updated between two versions of a table with a unique ``key``.

    ``compared`` maps columns to the names their values get after ``old_`` and ``new_``; a row counts as
    updated if one of them differs. Each side is read once, with only these columns.
    """

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(key, *[F.col(c).alias(f"{tag}_{name}") for c, name in compared.items()], F.lit(True).alias(f"in_{tag}"))

    both = side(old, "old").join(side(new, "new"), key, "full")
    same: Column = F.lit(True)
    for name in compared.values():
        same = same & F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    change = F.when(F.col("in_old").isNull(), "insert").when(F.col("in_new").isNull(), "delete").when(~same, "update")
    values = [f"{tag}_{name}" for name in compared.values() for tag in ("old", "new")]
    return both.select(key, change.alias("change"), *values).where("change IS NOT NULL")


def job_changes(spark: SparkSession, root: str, old: int, new: int) -> DataFrame:
    """Jobs added, removed, or with another status or update time in version ``new`` of the job table than in ``old``."""
    versions = (read_version(spark, root, v) for v in (old, new))
    return row_changes(*versions, key="queue_id", compared={"final_status": "status", "last_update": "update"})
