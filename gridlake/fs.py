"""Hadoop FileSystem access for table locations (local, HDFS, S3A alike).

Paths are handled through the JVM's Hadoop ``FileSystem`` so the same code works
for ``file://``, ``hdfs://`` and ``s3a://`` locations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def hadoop_path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    p = hadoop_path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return bool(filesystem(spark, path).exists(hadoop_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    filesystem(spark, path).mkdirs(hadoop_path(spark, path))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    return bool(filesystem(spark, src).rename(hadoop_path(spark, src), hadoop_path(spark, dst)))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging and scratch output)."""
    filesystem(spark, path).delete(hadoop_path(spark, path), True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs = filesystem(spark, path)
    p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of all that lies in the folder ``path``; empty when it does not exist.

    They come in one call to the JVM, so folders with thousands of entries take no longer than others.
    """
    fs = filesystem(spark, path)
    p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    found = _jvm(spark).org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(p))
    if not len(found):
        return []
    # The text is {folder/a,folder/b}; no name holds a slash.
    folder = found[0].getParent().toString().rstrip("/") + "/"
    listed = _jvm(spark).org.apache.commons.lang3.ArrayUtils.toString(found)
    return sorted(listed[1 + len(folder):-1].split(f",{folder}"))


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Bytes of each file in the folder ``path``, by its path without scheme and host."""
    found = filesystem(spark, path).listStatus(hadoop_path(spark, path))
    return {s.getPath().toUri().getPath(): s.getLen() for s in found if s.isFile()}


def modified(spark: SparkSession, path: str) -> int:
    """When ``path`` was last modified, in epoch milliseconds."""
    return filesystem(spark, path).getFileStatus(hadoop_path(spark, path)).getModificationTime()


def touch(spark: SparkSession, path: str) -> None:
    fs = filesystem(spark, path)
    fs.create(hadoop_path(spark, path), True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs = filesystem(spark, path)
    out = fs.create(hadoop_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs = filesystem(spark, path)
    p = hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = _jvm(spark).java.io.BufferedReader(_jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def join(*parts: str) -> str:
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out = f"{out}/{part.strip('/')}"
    return out


def sibling(path: str, tag: str) -> str:
    """A fresh, unique path next to ``path`` (same file system and bucket)."""
    return f"{path.rstrip('/')}.__{tag}-{uuid.uuid4().hex[:12]}"
