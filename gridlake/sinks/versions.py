"""Versioned tables: every publish is a new, complete version.

Versions live under ``<root>/v<N>``. A version counts once its write has
committed (Spark's ``_SUCCESS`` marker is present), so a failed or unfinished
run is never read. Readers take the latest complete version unless they ask
for an earlier one; earlier versions stay readable. One writer at a time.

A version that only adds rows to the one before shares its files: its folder holds the new rows, in
``rows``, and a list of all folders with rows of the version, relative to ``<root>``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import fs
from gridlake.sinks.tables import write_table

_VERSION_DIR = re.compile(r"^v(\d+)$")
_PARTS = "_parts.json"


def _all_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(m.group(1)) for d in fs.list_dirs(spark, root) if (m := _VERSION_DIR.match(d)))


def version_path(root: str, version: int) -> str:
    return fs.join(root, f"v{version}")


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions whose write committed, ascending."""
    return [v for v in _all_versions(spark, root) if fs.exists(spark, fs.join(version_path(root, v), "_SUCCESS"))]


def latest_version(spark: SparkSession, root: str) -> int | None:
    newest_first = reversed(_all_versions(spark, root))
    return next((v for v in newest_first if fs.exists(spark, fs.join(version_path(root, v), "_SUCCESS"))), None)


def version_parts(spark: SparkSession, root: str, version: int) -> list[str]:
    """The folders, relative to ``root``, that hold the rows of a version."""
    listed = fs.read_text(spark, fs.join(version_path(root, version), _PARTS))
    return json.loads(listed) if listed else [f"v{version}"]


def publish_version(df: DataFrame, root: str, partition_by: Sequence[str] = (), **write_options) -> int:
    """Write ``df`` as the next version under ``root``; return its number."""
    spark = df.sparkSession
    existing = _all_versions(spark, root)
    version = (existing[-1] + 1) if existing else 1
    write_table(df, version_path(root, version), partition_by=partition_by, staged=False, **write_options)
    return version


def publish_added(rows: DataFrame, root: str, partition_by: Sequence[str] = (), **write_options) -> int:
    """Publish the latest version with ``rows`` added, writing just these; return the new version's number.

    ``rows`` must have the columns of the latest version and be partitioned like it.
    """
    spark = rows.sparkSession
    latest = latest_version(spark, root)
    version = max(_all_versions(spark, root), default=0) + 1
    path = version_path(root, version)
    write_table(rows, fs.join(path, "rows"), partition_by=partition_by, staged=False, **write_options)
    before = version_parts(spark, root, latest) if latest is not None else []
    fs.write_text(spark, fs.join(path, _PARTS), json.dumps([*before, f"v{version}/rows"]))
    fs.touch(spark, fs.join(path, "_SUCCESS"))
    return version


def read_version(spark: SparkSession, root: str, version: int | None = None, format: str = "parquet") -> DataFrame:
    """Read a complete version (the latest by default)."""
    done = complete_versions(spark, root)
    if not done:
        raise FileNotFoundError(f"no complete version under {root}")
    v = done[-1] if version is None else version
    if v not in done:
        raise FileNotFoundError(f"version {v} under {root} is missing or unfinished")
    return spark.read.format(format).load([fs.join(root, part) for part in version_parts(spark, root, v)])


class VersionPublisher:
    """Publishes the versions of one table and removes those that were replaced long enough ago.

    It removes only folders it wrote itself: versions it published, and what its own failed runs left
    behind. Versions of other publishers are for their owners to remove. The latest version always stays.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.published: dict[int, datetime] = {}
        self.failed: dict[int, datetime] = {}

    def publish(self, df: DataFrame, at: datetime, partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as the next version, published at the time ``at``; return its number."""
        return self._publish(publish_version, df, at, partition_by)

    def publish_added(self, rows: DataFrame, at: datetime, partition_by: Sequence[str] = ()) -> int:
        """Publish the latest version with ``rows`` added, at the time ``at``; return the new version's number."""
        return self._publish(publish_added, rows, at, partition_by)

    def _publish(self, write: Callable[..., int], df: DataFrame, at: datetime, partition_by: Sequence[str]) -> int:
        number = max(_all_versions(self.spark, self.root), default=0) + 1
        self.failed[number] = at
        write(df, self.root, partition_by)
        self.published[number] = self.failed.pop(number)
        return number

    def replaced(self) -> dict[int, datetime | None]:
        """When each version was replaced by the next one; None for the latest."""
        numbers = sorted(self.published)
        return {n: self.published.get(later) for n, later in zip(numbers, [*numbers[1:], None])}

    def expire(self, now: datetime, age: timedelta) -> list[int]:
        """Remove versions replaced, and unfinished ones begun, more than ``age`` before ``now``; return their numbers.

        Rows that a version which stays shares with a removed one are kept until that goes as well.
        """
        old = [n for n, at in {**self.replaced(), **self.failed}.items() if at is not None and now - at > age]
        gone = []
        for n in old:
            path = version_path(self.root, n)
            if fs.exists(self.spark, fs.join(path, "_SUCCESS")) or (n in self.failed and fs.exists(self.spark, path)):
                # Without its marker, no new reader takes the version up while its files go.
                fs.delete_own(self.spark, fs.join(path, "_SUCCESS"))
                gone.append(n)
        used = {part.split("/")[0] for v in complete_versions(self.spark, self.root) for part in version_parts(self.spark, self.root, v)}
        for n in old:
            if f"v{n}" not in used and fs.exists(self.spark, version_path(self.root, n)):
                fs.delete_own(self.spark, version_path(self.root, n))
        return gone

    def report(self) -> DataFrame:
        """Every version published: when, when it was replaced, whether it is removed, and the rows it still has."""
        left = set(complete_versions(self.spark, self.root))
        parts = {n: version_parts(self.spark, self.root, n) for n in self.published if n in left}
        counts = self._part_rows(sorted({part for own in parts.values() for part in own}))
        rows = [
            (n, self.published[n], at, n not in left, sum(counts.get(part, 0) for part in parts[n]) if n in left else None)
            for n, at in self.replaced().items()
        ]
        return self.spark.createDataFrame(rows, "version int, published_ts timestamp_ntz, replaced_ts timestamp_ntz, removed boolean, rows bigint")

    def _part_rows(self, parts: list[str]) -> dict[str, int]:
        """Rows read back from each folder of ``parts``, however many versions share it."""
        if not parts:
            return {}
        # Only the rows are counted, so the columns of the versions may differ.
        files = self.spark.read.schema("__none int").option("recursiveFileLookup", True).parquet(*[fs.join(self.root, part) for part in parts])
        part = F.regexp_extract("_metadata.file_path", r".*/(v\d+(?:/rows)?)/(?:[^/]+=[^/]*/)*[^/]+$", 1)
        return {r.part: r["count"] for r in files.groupBy(part.alias("part")).count().collect()}
