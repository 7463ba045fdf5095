"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.text import materialize


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for each id in ``edges`` (``a``, ``b``).

    Each round gives every id the smallest label among its neighbours, then follows that label one
    step further, so the number of rounds stays far below the longest path. Rounds end when
    nothing changes.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        seen = labels.select(F.col("id").alias("b"), F.col("component").alias("near"))
        nearest = both.join(seen, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        lower = labels.join(nearest, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("step"))
        further = labels.select(F.col("id").alias("step"), F.col("component").alias("further"))
        new = materialize(lower.join(further, "step").select("id", "old", F.least("step", "further").alias("component")), "labels")
        labels = new.select("id", "component")
        if not new.where("old != component").head(1):
            return labels
