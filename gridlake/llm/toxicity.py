"""Toxicity scores from boosted trees over a few dense features, calibrated to probabilities.

The lexicon, the trees and the calibration are learned from labelled rows; languages, sources and
identifiers never enter a score. Features are rates over the whole text: lexicon words, lexicon
words near the second person, lexicon words written with digits or symbols, capitals, exclamation
and other punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.language import NOT_LETTER
from gridlake.llm.text import LOWER, Texts, byte_hashes, materialize, slices, split_words
from gridlake.sources.tables import read_table

#: Labelled rows that lexicon, trees and calibration are fitted on, about.
SAMPLE_ROWS = 20_000
LEXICON_WORDS = 100
#: Words between a lexicon word and a second-person pronoun that count as near.
NEAR = 4

SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes".split()
#: Digits and symbols often written for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FOLD = LOWER.copy()
for _symbol, _letter in LOOKALIKES.items():
    FOLD[ord(_symbol)] = ord(_letter)
NOT_FOLDED_LETTER = NOT_LETTER[FOLD]

FEATURES = [
    "lexicon_rate", "lexicon_hits", "lexicon_weight", "second_person_rate", "near_second_person",
    "obfuscated_rate", "mixed_word_rate", "capital_rate", "exclamation_rate", "punctuation_rate", "symbol_rate", "log_words",
]


@dataclass
class Model:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_WORDS) -> dict[str, float]:
    """Words found in far more toxic than clean texts, with their log ratio of document rates."""
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = (totals[0] or 0), totals[1] - (totals[0] or 0)
    if not toxic or not clean:
        return {}
    counts = labelled.select("toxic", word).where("word != ''").groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    weight = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
    found = counts.where(F.col("t") >= max(3, 0.002 * toxic)).withColumn("weight", weight).where("weight > 1.5")
    return {r["word"]: r["weight"] for r in found.orderBy(F.desc(F.col("weight") * F.col("t")), "word").limit(size).collect()}


def _hashes(words: list[str]) -> np.ndarray:
    raw = [w.encode() for w in words]
    end = np.cumsum([len(w) for w in raw], dtype=np.int64)
    start = end - np.array([len(w) for w in raw], np.int64)
    return byte_hashes(np.frombuffer(b"".join(raw) or b" ", np.uint8), start, end)


def measure(texts: Texts, lexicon: dict[str, float]) -> dict[str, np.ndarray]:
    """The features of each text; an empty text has zeros."""
    keys = _hashes(list(lexicon))
    order = np.argsort(keys)
    keys, weights = keys[order], np.array(list(lexicon.values()), float)[order]
    pronouns = np.sort(_hashes(SECOND_PERSON))

    def find(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Each hash's place in the sorted table, or -1."""
        if not len(table):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
        return np.where(table[at] == hashes, at, -1)

    n = len(texts)
    words = split_words(texts, NOT_LETTER)
    row = np.repeat(np.arange(n), np.diff(words.first))
    hashes = byte_hashes(LOWER[texts.data], words.start, words.end)
    entry = find(keys, hashes)
    hit, second = entry >= 0, find(pronouns, hashes) >= 0
    seen = np.append(0, np.cumsum(second))
    at = np.flatnonzero(hit)
    near = seen[np.minimum(at + NEAR + 1, words.first[row[at] + 1])] > seen[np.maximum(at - NEAR, words.first[row[at]])]
    folded = split_words(texts, NOT_FOLDED_LETTER)
    folded_row = np.repeat(np.arange(n), np.diff(folded.first))
    look_alike = np.append(0, np.cumsum(NOT_LETTER[texts.data] & ~NOT_FOLDED_LETTER[texts.data]))
    letters = np.append(0, np.cumsum(~NOT_LETTER[texts.data]))
    mixed = (look_alike[folded.end] > look_alike[folded.start]) & (letters[folded.end] > letters[folded.start])
    mixed_at = np.flatnonzero(mixed)
    obfuscated = find(keys, byte_hashes(FOLD[texts.data], folded.start[mixed_at], folded.end[mixed_at])) >= 0

    def share(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[texts.offsets]) / np.maximum(texts.sizes, 1)

    count = np.maximum(np.diff(words.first), 1)
    hits = np.bincount(row[hit], minlength=n)
    data = texts.data
    return {
        "lexicon_rate": hits / count,
        "lexicon_hits": np.log1p(hits),
        "lexicon_weight": np.bincount(row[hit], weights[entry[hit]], n) / count,
        "second_person_rate": np.bincount(row[second], minlength=n) / count,
        "near_second_person": np.bincount(row[at[near]], minlength=n) / count,
        "obfuscated_rate": np.bincount(folded_row[mixed_at[obfuscated]], minlength=n) / count,
        "mixed_word_rate": np.bincount(folded_row[mixed_at], minlength=n) / count,
        "capital_rate": share((data >= 65) & (data <= 90)),
        "exclamation_rate": share((data == 33) | (data == 63)),
        "punctuation_rate": share((data == 44) | (data == 46) | (data == 58) | (data == 59)),
        "symbol_rate": share(np.isin(data, np.frombuffer(b"#$%&*@|~^_=+<>", np.uint8))),
        "log_words": np.log1p(np.diff(words.first)),
    }


def features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``doc_id`` and the features of its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            columns = {k: v.astype(float) for k, v in measure(texts, lexicon).items()}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64())} | columns)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES))


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on about ``sample_rows`` rows of ``labels`` (``doc_id``, ``toxic``), drawn by a hash of ``doc_id``.

    A quarter of them calibrates what the trees learned from the others. Without texts of both
    kinds, the model gives every text the share of toxic labels.
    """
    labels = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    total = labels.count()
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < min(1.0, sample_rows / max(total, 1)) * 1_000_000)
    # The sample's size bounds what is broadcast: ids and labels only.
    labelled = materialize(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "labelled")
    base = labelled.agg(F.avg("toxic")).first()[0]
    lexicon = learn_lexicon(labelled)
    if not base or base == 1:
        return Model(lexicon, None, None, base or 0.0)
    rows = features(labelled, lexicon).join(labelled.select("doc_id", "toxic"), "doc_id")
    rows = materialize(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select("doc_id", "features", "toxic"), "features")
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    trees = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=20, maxDepth=4, seed=7).fit(rows.where(~calibrating))
    margin = vector_to_array("probability")[1].alias("margin")
    measured = trees.transform(rows.where(calibrating)).select("toxic", margin)
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(measured) if measured.head(1) else None
    return Model(lexicon, trees, calibration, base)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability from 0 to 1 that the text is toxic. Null counts as empty."""
    if model.trees is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(float(model.base_rate)).alias("score"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features(docs, model.lexicon))
    rows = model.trees.transform(rows).select("doc_id", vector_to_array("probability")[1].alias("margin"))
    if model.calibration is None:
        return rows.withColumnRenamed("margin", "score")
    rows = model.calibration.setPredictionCol("calibrated").transform(rows)
    return rows.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of those that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
