"""From raw documents to token sequences for training, in five stages.

Documents without recognisable language go, then exact copies, then near copies but one of each
group; secrets in what remains are masked, and the texts are packed into token sequences. Each
stage works on everything its predecessor kept and hands on the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import credentials, exact_dedup, language, near_duplicates, packing
from gridlake.llm.text import by_id, materialize
from gridlake.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame, tag: str) -> DataFrame:
    return by_id(docs, materialize(dropped.select("doc_id").distinct(), tag), "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text or letters, the only ones no language can be given to."""
    found = language.identify(docs, language.learn(docs))
    return _without(docs, found.where(F.col("lang_pred") == language.UNKNOWN), "unknown-language")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each text."""
    return _without(docs, exact_dedup.deduplicate(docs).where("NOT kept"), "copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, near_duplicates.group_near_duplicates(docs).where("NOT kept"), "near-copies")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    masked = credentials.redact(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign every token to a sequence of at most 1,024."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_copies),
    ("secret masking", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
