"""Exact de-duplication of documents as a stateful stream.

The state, kept on disk without expiry, holds one entry for each text seen: its digest, the
smallest document id, the file that holds that document, and how many documents share it.
When a digest occurs again, the full texts are compared. Kept ids and group sizes come from the
state, so later batches can continue from it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import fs
from gridlake.llm.text import materialize
from gridlake.session import scratch_path
from gridlake.sources.tables import read_table

#: The state lies on disk, without the 4 MB that each of its partitions would otherwise reserve there.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalized(text: str = "text") -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    # Single spaces stay as they are, so only other runs need replacing.
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def track_digests(digests: DataFrame, state_dir: str) -> DataFrame:
    """Run the streaming table ``digests`` (``doc_id``, ``digest``, ``locator``) through the state in ``state_dir``.

    Returns the state after all input available now: ``digest``, ``first`` (``doc_id`` and ``locator``
    of the document with the smallest id) and ``copies``. A restart continues where the last run ended.
    """
    spark = digests.sparkSession
    seen = digests.groupBy("digest").agg(F.min(F.struct("doc_id", "locator")).alias("first"), F.count("*").alias("copies"))
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        run = seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state_dir).trigger(availableNow=True).start()
        run.awaitTermination()
        state = spark.read.format("statestore").load(state_dir).select("key.digest", "value.*").toDF("digest", "first", "copies")
        return materialize(state, "digest-state")
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_texts(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    return docs.select("doc_id", digest(normalized()).alias("digest"), normalized().alias("content"))


def texts_at(places: DataFrame, digest: Callable[[Column], Column]) -> DataFrame | None:
    """Texts of the documents in ``places`` (``doc_id``, ``digest``, ``locator``), from the files that hold them."""
    files = [unquote(r["locator"]) for r in places.select("locator").distinct().collect()]
    if not files:
        return None
    return read_texts(places.sparkSession.read.parquet(*files), digest).join(places, ["doc_id", "digest"], "left_semi")


def deduplicate(docs: DataFrame, digest: Callable[[Column], Column] = sha256, state_dir: str | None = None) -> DataFrame:
    """Which rows of ``docs`` (``doc_id``, ``text``) hold equal texts, and which of them stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest ``doc_id`` with that text),
    ``group_size``, ``kept`` and ``digest``; no rows for an empty table. Rows repeated with the same
    ``doc_id`` are all kept.

    With ``state_dir``, documents are also compared with those of earlier calls that named this folder,
    and counted with them. Each call takes new documents, read from Parquet files that stay where they are.
    """
    spark = docs.sparkSession
    folder = state_dir or scratch_path(spark, "digests")
    seen = fs.join(folder, "seen")
    landing = fs.join(seen, uuid.uuid4().hex)
    rows = docs.select("doc_id", digest(normalized()).alias("digest"), F.input_file_name().alias("locator"))
    rows.write.parquet(landing)
    rows = spark.read.schema(rows.schema).parquet(landing)
    state = track_digests(spark.readStream.schema(rows.schema).parquet(fs.join(seen, "*")), fs.join(folder, "state"))

    # A digest seen before is a hit: the full texts are compared, equal ones meeting before the shuffle.
    hits = state.where("copies > 1").select("digest", "copies", "first.*")
    texts = read_texts(docs, digest)
    shared_dir = fs.join(folder, "shared")
    if state_dir:
        hits = hits.join(rows, "digest", "left_semi")
        earlier = texts_at(hits.join(rows, ["doc_id", "digest"], "left_anti"), digest)
        texts = texts if earlier is None else texts.unionByName(earlier)
    contents = texts.join(hits, "digest", "left_semi").select("digest", "content").distinct()
    shared = materialize(contents.groupBy("digest").count().where("count > 1").select("digest"), "shared-digests")
    found = rows.select("doc_id", "digest").join(hits.select("digest", F.col("doc_id").alias("keep_id"), "copies"), "digest", "left")
    found = found.select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"), "digest")

    # Digests that different texts share are remembered; their texts are told apart by content.
    if shared.head(1):
        shared.write.mode("append").parquet(shared_dir)
    if fs.exists(spark, shared_dir):
        shared = spark.read.schema(shared.schema).parquet(shared_dir).distinct()
        texts = read_texts(docs, digest).join(shared, "digest", "left_semi")
        every = texts
        if state_dir:
            places = spark.read.schema(rows.schema).parquet(fs.join(seen, "*")).join(shared, "digest", "left_semi")
            every = texts_at(places, digest)
        groups = every.groupBy("digest", "content").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        apart = texts.join(groups, ["digest", "content"]).select("doc_id", "keep_id", "group_size", "digest")
        found = found.join(shared, "digest", "left_anti").select("doc_id", "keep_id", "group_size", "digest").union(apart)
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the first one with the same text."""
    return deduplicate(read_table(spark, tables_dir, "documents")).withColumnRenamed("digest", "text_sha256")
