"""Runs found on the grammar against a direct search over all periods."""

from __future__ import annotations

import random

import numpy as np

from gridlake.llm.periodic_runs import find_runs, periodic_runs


def runs_by_trial(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    """Every run as (start, length, period), by comparing the words with themselves at each period."""
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(shortest, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((i, n, p) for (i, n), p in found.items())


def collapse_by_trial(words: list[str]) -> str:
    gone = {k for i, n, p in runs_by_trial(words) for k in range(i + p, i + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up_words(draw: random.Random) -> list[str]:
    """Random words of a small vocabulary, some of them repeated with a random period."""
    words: list[str] = []
    while len(words) < draw.choice([0, 5, 40, 300]):
        part = [draw.choice("abcdefgh"[: draw.randint(1, 8)]) for _ in range(draw.randint(1, 30))]
        words += part * draw.choice([1, 1, 2, 3, 9])
    return words


def test_runs_equal_those_of_a_direct_search():
    draw = random.Random(3)
    for _ in range(150):
        texts = [made_up_words(draw) for _ in range(draw.randint(1, 6))]
        first = np.cumsum([0, *map(len, texts)])
        hashes = np.array([hash(("w", w)) & (2**63 - 1) for t in texts for w in t], np.uint64)
        low, high, period = find_runs(hashes, first)
        for k, words in enumerate(texts):
            own = (low >= first[k]) & (low < first[k + 1])
            got = list(zip((low[own] - first[k]).tolist(), (high - low)[own].tolist(), period[own].tolist()))
            assert got == runs_by_trial(words), words


def test_collapsed_texts_and_odd_rows(spark):
    draw = random.Random(4)
    texts = [None, "", " \t\n", "one", " a" * 100_000, "é ü x " * 12, *(draw.choice([" ", "\n ", "\t"]).join(made_up_words(draw)) for _ in range(40))]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(7, texts[7], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic_runs(docs).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, _, _ in rows)
    for r in got:
        text = texts[r["doc_id"]] or ""
        if r["doc_id"] == 4:
            assert [tuple(x) for x in r["runs"]] == [(0, 100_000, 1)] and r["collapsed"] == "a"
            continue
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        assert [tuple(x) for x in r["runs"]] == runs_by_trial(words)
        assert r["collapsed"] == collapse_by_trial(words)
    assert periodic_runs(docs.limit(0)).count() == 0
