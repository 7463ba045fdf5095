"""Session-level settings the jobs read, never change without need."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for cutting lineage, as named by ``spark.checkpoint.dir``.

    A cluster names this folder in its configuration and the jobs use it as
    given. Only a local-mode session without one gets a fresh temporary folder
    (as in tests); a cluster session without one is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridlake-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_path(spark: SparkSession, tag: str) -> str:
    """A fresh output folder under the shared checkpoint folder, for jobs given no target."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/gridlake-{tag}-{uuid.uuid4().hex[:12]}"
