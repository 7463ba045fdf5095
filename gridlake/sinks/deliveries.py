"""Tables that grow by deliveries.

Each delivery is written to a folder of its own, ``<root>/delivery=<n>``, and counts once its commit
file is there. A run that stops earlier leaves a folder that nobody reads, and the next delivery
takes the next number. Nothing that was delivered before is read, moved or rewritten. One writer at
a time.

Columns are matched by name. The table's schema grows with its deliveries: new columns and struct
fields are added, and numbers may become wider. It is stored with each delivery, so that reading
looks at no file it doesn't need.

A delivery can be stored with the span of its keys. Whoever looks for certain keys then reads only the
deliveries whose span they fall in.

On request, statistics of the whole table are stored with each delivery. They come from the
statistics stored before and from figures that the delivery's own write gathers.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from gridlake import fs
from gridlake.operators.stats import observed_aggregates, stats_aggregates, stats_rows
from gridlake.sinks.tables import write_table

_COMMIT = "_delivered.json"
_STATS = "_table_stats"


def _path(root: str, number: int) -> str:
    return fs.join(root, f"delivery={number}")


def _numbers(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(d.removeprefix("delivery=")) for d in fs.list_names(spark, root) if d.startswith("delivery="))


#: Number types, each of which holds all values of those before it.
_WIDER = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()], [T.FloatType(), T.DoubleType()]


def merged_type(a: T.DataType, b: T.DataType, where: str = "") -> T.DataType:
    """The type that holds the values of both ``a`` and ``b``; fields of structs are matched by name."""
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        theirs = {f.name.lower(): f.dataType for f in b}
        own = [T.StructField(f.name, merged_type(f.dataType, theirs.pop(f.name.lower(), f.dataType), f"{where}.{f.name}")) for f in a]
        return T.StructType(own + [T.StructField(f.name, f.dataType) for f in b if f.name.lower() in theirs])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(merged_type(a.elementType, b.elementType, where))
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        return T.MapType(merged_type(a.keyType, b.keyType, where), merged_type(a.valueType, b.valueType, where))
    for kind in _WIDER:
        if a in kind and b in kind:
            return max(a, b, key=kind.index)
    if a != b:
        raise ValueError(f"{where.strip('.')} is {b.simpleString()}, the table has {a.simpleString()}")
    return a


def _commits(spark: SparkSession, root: str) -> dict[int, dict]:
    """The complete deliveries, ascending; only the last one is sure to come with its ``schema``.

    A commit names the deliveries before it, so the last one is enough, however many there are.
    """
    numbers = _numbers(spark, root)
    found: dict[int, dict] = {}
    for n in reversed(numbers):
        text = fs.read_text(spark, fs.join(_path(root, n), _COMMIT))
        if text:
            found[n] = json.loads(text)
            if "before" in found[n]:
                there = set(numbers)
                found |= {k: {"name": name, "span": span[0] if span else None} for k, name, *span in found[n]["before"] if k in there}
                break
    return dict(sorted(found.items()))


def deliveries(spark: SparkSession, root: str) -> dict[int, str | None]:
    """Numbers of the complete deliveries, ascending, with the name each was given."""
    return {n: commit["name"] for n, commit in _commits(spark, root).items()}


def append(
    df: DataFrame,
    root: str,
    name: str | None = None,
    *,
    partition_by: Sequence[str] = (),
    collect_stats: bool = False,
    span_of: Column | None = None,
) -> int | None:
    """Add the rows of ``df`` as the next delivery and return its number.

    A ``name`` that was delivered before adds nothing and gives None. With ``collect_stats``, the
    table's statistics are updated too; that takes every delivery to have the same columns. The smallest
    and largest value of ``span_of``, a whole number that is never null, are stored for ``read_span``.
    """
    spark = df.sparkSession
    done = _commits(spark, root)
    if name is not None and name in [commit["name"] for commit in done.values()]:
        return None
    schema = merged_type(_schema(done), df.schema) if done else df.schema
    number = max(_numbers(spark, root), default=0) + 1
    path = _path(root, number)
    ends = [F.min(span_of).alias("__low"), F.max(span_of).alias("__high")] if span_of is not None else []
    observe = [*(stats_aggregates(df) if collect_stats else ()), *ends]
    result = write_table(df, path, partition_by, staged=False, observe=observe)
    span = [result.metrics.pop("__low"), result.metrics.pop("__high")] if ends else None
    if collect_stats:
        stats = observed_aggregates(spark, result.metrics, df.schema.fields)
        if done:
            before = spark.read.schema(stats.schema).parquet(fs.join(_path(root, max(done)), _STATS))
            stats = before.union(stats).agg(*[_merged(c).alias(c) for c in stats.columns])
        stats.coalesce(1).write.parquet(fs.join(path, _STATS))
    before_it = [(n, commit["name"], commit.get("span")) for n, commit in done.items()]
    commit = {"name": name, "span": span, "schema": schema.jsonValue(), "before": before_it}
    fs.write_text(spark, fs.join(path, _COMMIT), json.dumps(commit))
    return number


def _schema(commits: dict[int, dict]) -> T.StructType:
    return T.StructType.fromJson(commits[max(commits)]["schema"])


def _merged(column: str):
    """How a figure of two parts of a table combines to that of both."""
    if column.startswith("__min"):
        return F.min(column)
    if column.startswith("__max"):
        return F.max(column)
    return F.hll_union_agg(column) if column.startswith("__nd") else F.sum(column).cast("long")


def read(spark: SparkSession, root: str) -> DataFrame:
    """All rows delivered so far, with the number of their ``delivery``."""
    commits = _commits(spark, root)
    if not commits:
        raise FileNotFoundError(f"no complete delivery under {root}")
    return _read(spark, root, commits, list(commits))


def read_span(spark: SparkSession, root: str, low: int, high: int) -> DataFrame | None:
    """The deliveries that may hold keys from ``low`` to ``high``, whole; None if there are none.

    Deliveries stored without the span of their keys may hold any.
    """
    commits = _commits(spark, root)

    def may_hold(span: list[int | None] | None) -> bool:
        # A delivery without rows has a span without ends.
        return span is None or (span[0] is not None and span[0] <= high and low <= span[1])

    numbers = [n for n, commit in commits.items() if may_hold(commit.get("span"))]
    return _read(spark, root, commits, numbers) if numbers else None


def _read(spark: SparkSession, root: str, commits: dict[int, dict], numbers: Sequence[int]) -> DataFrame:
    schema = T.StructType([*_schema(commits), T.StructField("delivery", T.IntegerType())])
    return spark.read.option("basePath", root).schema(schema).parquet(*[_path(root, n) for n in numbers])


def table_stats(spark: SparkSession, root: str, columns: DataFrame, after: Sequence[int] = ()) -> DataFrame:
    """Statistics of the table after its last delivery, as stored; ``columns`` is any frame with its columns.

    One row per column: rows, nulls, smallest and largest value as text, and an estimated number of
    distinct values. With the numbers of deliveries in ``after``, the statistics after each of them,
    with its number as ``delivery``.
    """
    numbers = sorted(set(after)) or [max(deliveries(spark, root))]
    stored = spark.read.parquet(*[fs.join(_path(root, n), _STATS) for n in numbers])
    if not after:
        return stats_rows(stored, columns.schema.fields, exact=False)
    number = F.regexp_extract("_metadata.file_path", rf"/delivery=(\d+)/{_STATS}/[^/]+$", 1).cast("int")
    return stats_rows(stored.withColumn("delivery", number), columns.schema.fields, exact=False, keep=["delivery"])
