"""Table, column and file statistics.

Statistics are aggregates: one pass computes row and null counts and extremes
of every column, with map-side partial aggregation. Distinct counts are exact
(a distinct aggregation per column) or estimated with mergeable HLL sketches
whose memory is bounded per group, cheap enough to run on every write.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATS_SCHEMA_EXACT = "column_name string, rows bigint, nulls bigint, min string, max string, distinct_count bigint"
STATS_SCHEMA_APPROX = "column_name string, rows bigint, nulls bigint, min string, max string, distinct_estimate double"

# HLL sketch size (log2 of buckets): about 0.8% relative standard error, and
# exact counting in the sketch's list mode for small cardinalities.
HLL_LG_K = 14

_SKETCHABLE = (T.IntegerType, T.LongType, T.StringType, T.BinaryType)


def _orderable(dt: T.DataType) -> bool:
    return not isinstance(dt, T.MapType)


def as_text(c: Column, dt: T.DataType) -> Column:
    """Value as text: integers in decimal, timestamps without trailing fraction zeros."""
    if isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def sketch_input(c: Column, dt: T.DataType) -> Column:
    """HLL sketches take integers, text or bytes; other types go in as their text form."""
    return c if isinstance(dt, _SKETCHABLE) else as_text(c, dt)


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def stats_aggregates(df: DataFrame, cols: Sequence[str] | None = None, sketches: bool = True) -> list[Column]:
    """Aggregate expressions whose values ``stats_rows`` reshapes into a row per column.

    With ``sketches``, each column also gets a mergeable HLL sketch of its
    distinct values.
    """
    fields = [df.schema[c] for c in (cols or df.columns)]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = _col(f.name)
        aggs.append(F.count(c).alias(f"__nn{i}"))
        if _orderable(f.dataType):
            aggs.append(F.min(c).alias(f"__min{i}"))
            aggs.append(F.max(c).alias(f"__max{i}"))
        if sketches:
            aggs.append(F.hll_sketch_agg(sketch_input(c, f.dataType), HLL_LG_K).alias(f"__nd{i}"))
    return aggs


def stats_rows(agg_row: DataFrame, fields: Sequence[T.StructField], exact: bool | None, keep: Sequence[str] = ()) -> DataFrame:
    """Reshape the one-row aggregate into one row per column.

    ``exact`` False adds the sketch estimates; None adds no distinct count.
    Columns in ``keep`` tell several such aggregates apart and are passed on.
    """
    entries = []
    for i, f in enumerate(fields):
        if _orderable(f.dataType):
            mn, mx = as_text(F.col(f"__min{i}"), f.dataType), as_text(F.col(f"__max{i}"), f.dataType)
        else:
            mn = mx = F.lit(None).cast("string")
        parts = [
            F.lit(f.name).alias("column_name"),
            F.col("__rows").alias("rows"),
            (F.col("__rows") - F.col(f"__nn{i}")).alias("nulls"),
            mn.alias("min"),
            mx.alias("max"),
        ]
        if exact is False:
            parts.append(F.hll_sketch_estimate(F.col(f"__nd{i}")).cast("double").alias("distinct_estimate"))
        entries.append(F.struct(*parts))
    return agg_row.select(*keep, F.explode(F.array(*entries)).alias("s")).select(*keep, "s.*")


def exact_distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, distinct_count) from one distinct aggregation per column.

    Each branch reads only its own column and drops repeats map-side before
    its shuffle; this is far cheaper than expanding every row once per column
    for a multi-column distinct aggregate.
    """
    parts = [
        df.select(_col(c).alias("v")).where(F.col("v").isNotNull()).distinct()
        .agg(F.count(F.lit(1)).alias("distinct_count"))
        .select(F.lit(c).alias("column_name"), "distinct_count")
        for c in cols
    ]
    return reduce(DataFrame.unionByName, parts)


def column_stats(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = False) -> DataFrame:
    """Rows, nulls, min, max and distinct count (exact or estimated) per column."""
    names = list(cols or df.columns)
    fields = [df.schema[c] for c in names]
    if not exact:
        return stats_rows(df.agg(*stats_aggregates(df, names)), fields, exact=False)
    base = stats_rows(df.agg(*stats_aggregates(df, names, sketches=False)), fields, exact=None)
    return base.join(exact_distinct_counts(df, names), "column_name").select(
        "column_name", "rows", "nulls", "min", "max", "distinct_count"
    )



def observed_aggregates(spark, metrics: dict, fields: Sequence[T.StructField]) -> DataFrame:
    """The values of ``stats_aggregates`` that an observed write gathered, as one row that can be stored and merged."""
    schema_fields = [T.StructField("__rows", T.LongType())]
    for i, f in enumerate(fields):
        schema_fields.append(T.StructField(f"__nn{i}", T.LongType()))
        if _orderable(f.dataType):
            schema_fields.append(T.StructField(f"__min{i}", f.dataType))
            schema_fields.append(T.StructField(f"__max{i}", f.dataType))
        schema_fields.append(T.StructField(f"__nd{i}", T.BinaryType()))
    names = [sf.name for sf in schema_fields]
    return spark.createDataFrame([tuple(metrics.get(n) for n in names)], T.StructType(schema_fields))


def observed_stats(spark, metrics: dict, fields: Sequence[T.StructField]) -> DataFrame:
    """Statistics from an observed write's metrics, in the layout of ``column_stats``."""
    return stats_rows(observed_aggregates(spark, metrics, fields), fields, exact=False)


def file_stats(df: DataFrame, time_col: str, partition_cols: Sequence[str] = ("year", "month")) -> DataFrame:
    """Per data file: partition values, rows, null and min/max of ``time_col``."""
    path = F.col("_metadata.file_path")
    return df.groupBy(path.alias("file"), *partition_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(time_col).isNull(), 1)).alias("null_time"),
        F.min(time_col).alias("min_time"),
        F.max(time_col).alias("max_time"),
    )


def file_row_counts(df: DataFrame, partition_cols: Sequence[str] = ("year", "month")) -> DataFrame:
    """Rows per data file with its partition values."""
    return df.groupBy(F.col("_metadata.file_path").alias("file"), *partition_cols).agg(
        F.count(F.lit(1)).alias("rows")
    )
