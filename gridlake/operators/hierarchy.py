"""Split hierarchies: following parent links from every job to its root.

Roots are found by pointer jumping: each round, every unresolved job replaces
its pointer with its pointer's pointer and adds up the link counts, so a chain
of length d resolves in about log2(d) rounds of one join each. A round's
result is checkpointed to the shared checkpoint folder, which keeps the plan
small and lets a lost executor recompute from the last round only. Jobs on or
leading into a cycle never reach a root; they end when a round resolves no
new job, and get null root and depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.session import checkpoint_dir


def split_roots(links: DataFrame) -> DataFrame:
    """Root and depth per job from (queue_id, split_parent) links, one link per job.

    A job is a root when its split_parent is null or names a job without a
    link row; its depth is 0.
    """
    spark = links.sparkSession
    checkpoint_dir(spark)
    ids = links.select(F.col("queue_id").alias("pid")).withColumn("__known", F.lit(True))
    # Jobs without a parent are roots already; their null keys would all meet in one task.
    subjobs = links.where("split_parent IS NOT NULL").join(ids, F.col("split_parent") == F.col("pid"), "left")
    start = subjobs.unionByName(links.where("split_parent IS NULL"), allowMissingColumns=True).select(
        "queue_id",
        F.when(F.col("__known").isNull(), F.col("queue_id")).otherwise(F.col("split_parent")).alias("ptr"),
        F.when(F.col("__known").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("depth"),
        F.col("__known").isNull().alias("done"),
    ).checkpoint()

    state = start
    resolved_before = state.where("done").count()
    total = state.count()
    while resolved_before < total:
        nxt = state.select(
            F.col("queue_id").alias("n_id"), F.col("ptr").alias("n_ptr"),
            F.col("depth").alias("n_depth"), F.col("done").alias("n_done"),
        )
        active = state.where(~F.col("done"))
        jumped = active.join(nxt, active.ptr == nxt.n_id, "inner").select(
            "queue_id",
            F.col("n_ptr").alias("ptr"),
            (F.col("depth") + F.col("n_depth")).alias("depth"),
            F.col("n_done").alias("done"),
        )
        state = state.where("done").unionByName(jumped).checkpoint()
        resolved = state.where("done").count()
        if resolved == resolved_before:
            break
        resolved_before = resolved
    return state.select(
        "queue_id",
        F.when(F.col("done"), F.col("ptr")).alias("root_id"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
    )
