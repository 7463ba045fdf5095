"""Scores by context mixing: counts against plain Python, normalised predictions, and gain over word counts."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest

from gridlake.llm import context_mixing as M


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


@pytest.mark.parametrize("frequent", [0, 8, M.FREQUENT_WORDS])
def test_base_score_equals_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(M, "FREQUENT_WORDS", frequent)
    draw = random.Random(1)
    texts = [None, "", " \n", "É é A a", "end", *(" ".join(draw.choices(["The", "the", "of", "Katze", "x" * 40, "日本"], k=draw.randint(1, 700))) for _ in range(30))]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    known = spark.createDataFrame(rows[:20], "doc_id long, text string, n_tokens string")
    docs = spark.createDataFrame([*rows, rows[7], (None, "new words here", "")], "doc_id long, text string, n_tokens string")
    counts = Counter(w for t in texts[:20] for w in tokens(t))
    space = counts.total() + 0.5 * (len(counts) + 1)
    got = M.score(docs, M.learn(known)).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        words = tokens("new words here" if r["doc_id"] is None else texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in counts for w in words))
        assert r["base_score"] == pytest.approx(sum(log10((counts[w] + 0.5) / space) for w in words))
        assert r["score"] < 0


def test_chances_of_all_leaves_sum_to_one():
    draw = np.random.default_rng(2)
    nodes, contexts = draw.normal(size=M.LEAVES).astype("f4"), draw.normal(size=(2 * M.CONTEXTS, M.LEAVES)).astype("f4")
    # The same seven tokens before each of the possible last ones.
    leaf = np.tile(draw.integers(0, M.LEAVES, 8), M.LEAVES)
    leaf[7::8] = np.arange(M.LEAVES)
    before = np.tile(draw.integers(0, M.CONTEXTS, 8), M.LEAVES)
    every = M.mixed_bits(nodes, contexts, leaf, [before, before + M.CONTEXTS], np.arange(0, len(leaf) + 1, 8))
    cut = np.delete(leaf, np.s_[7::8]), np.delete(before, np.s_[7::8])
    start = M.mixed_bits(nodes, contexts, cut[0], [cut[1], cut[1] + M.CONTEXTS], np.arange(0, len(cut[0]) + 1, 7))
    assert np.exp(every - start).sum() == pytest.approx(1, abs=1e-3)


def test_word_order_and_topic_raise_the_score(spark):
    draw = random.Random(3)
    topics = [[f"{c}{i}" for i in range(60)] for c in "abc"]

    def made_up(i: int) -> str:
        words = topics[i % 3]
        return " ".join(f"{(w := draw.choice(words))} after-{w}" for _ in range(80))

    docs = spark.createDataFrame([(i, made_up(i)) for i in range(300)], "doc_id long, text string")
    new = spark.createDataFrame([(i, made_up(i)) for i in range(30)], "doc_id long, text string")
    got = M.score(new, M.learn(docs)).toPandas()
    assert (got["score"] > 0.93 * got["base_score"]).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = M.learn(none)
    assert M.score(none, model).count() == 0
    (r,) = M.score(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), model).collect()
    assert (r["n_tokens"], r["n_known"], r["base_score"]) == (3, 0, 0.0)
