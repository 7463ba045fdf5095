"""A table of trace events that grows batch by batch, each event once.

The table is partitioned by the UTC month of the event time, which is part of what identifies an
event. A new batch can therefore only repeat events of the months it has rows in, and of deliveries
about the same span of jobs: just these keys are read, whatever the size of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.time import with_year_month
from gridlake.operators.trace import dedup_trace
from gridlake.plans.consolidate import PARTITION_COLUMNS, TRACE_TIME
from gridlake.sinks import deliveries


def _job() -> Column:
    """The job of an event as a number, for the span of jobs that a batch is about."""
    return F.coalesce(F.col("queue_id"), F.lit(-1))


def _published(batch: DataFrame, root: str) -> tuple[bool, DataFrame | None]:
    """Whether ``batch`` has rows, and the published events among which its own may be."""
    months = with_year_month(batch.select("queue_id", TRACE_TIME[0]), *TRACE_TIME).groupBy(*PARTITION_COLUMNS)
    found = months.agg(F.min(_job()).alias("low"), F.max(_job()).alias("high")).collect()
    if not found:
        return False, None
    known = deliveries.read_span(batch.sparkSession, root, min(m.low for m in found), max(m.high for m in found))
    same = [F.col("year").eqNullSafe(m.year) & F.col("month").eqNullSafe(m.month) for m in found]
    return True, known.where(reduce(Column.__or__, same)) if known is not None else None


def publish_events(batch: DataFrame, root: str) -> int | None:
    """Add the events of a trace ``batch`` that the table at ``root`` doesn't hold yet; return the delivery's number.

    An event is a job, an event time (null is one value) and a status, trimmed and upper-cased. Of its
    copies in the batch, the one that arrived first is added. Published rows never change, and a
    batch that is published again adds nothing. A batch without rows isn't published at all.
    """
    has_rows, known = _published(batch, root)
    if not has_rows:
        return None
    new = with_year_month(dedup_trace(batch, known), *TRACE_TIME)
    return deliveries.append(new, root, partition_by=PARTITION_COLUMNS, span_of=_job())


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """All published events."""
    return deliveries.read(spark, root).drop("delivery", *PARTITION_COLUMNS)
