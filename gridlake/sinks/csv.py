"""CSV extracts that read back to the same values.

Quotes are escaped by doubling, outer spaces are kept, timestamps keep
microseconds, null is written unquoted-empty while empty text is written as
``""``, and nested columns (lists, structs, maps) are written as JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "emptyValue": '""',
    "nullValue": "",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    # Unquoted empty fields read as null, quoted ones as empty text; a null
    # marker that never occurs keeps the two apart.
    "nullValue": "\ufdd0",
}

_NESTED = (T.ArrayType, T.StructType, T.MapType)


def csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text; everything else unchanged."""
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(F.to_json(c).alias(f.name) if isinstance(f.dataType, _NESTED) else c)
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, single_file: bool = False, overwrite: bool = False) -> int:
    """Write ``df`` as CSV with a header under folder ``path``; return the rows written.

    The row count is observed during the write itself. An existing folder at
    ``path`` is an error unless ``overwrite`` is set. ``single_file``
    funnels all rows through one task and is meant for small extracts only.
    """
    out = csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    obs = Observation()
    mode = "overwrite" if overwrite else "errorifexists"
    out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).options(**WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read an extract back; nested columns come back as JSON text."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
