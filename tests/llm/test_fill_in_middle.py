"""Rearranged texts against a direct rearrangement of each text in one string."""

from __future__ import annotations

import hashlib
import re

import pytest

from gridlake.llm.fill_in_middle import assemble, cut, fill_in_middle


def rearranged(doc_id: int, text: str | None) -> tuple:
    """Form, number of units, sizes of prefix and middle, and the output."""
    text = text or ""
    parts = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(parts)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", n, None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if h[3] % 100 < 20:
        return "spm", n, len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", n, len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [None, "", "a", " ", "Grün ist 7 × schöner\r\n", "has a <S> mark", "x" * 5000, "one two, 三 four. " * 300, "<P", "é" * 50, "\U0001f600 ok"]


@pytest.mark.parametrize("piece_units", [1, 7, 8192])
def test_equals_direct_rearrangement(spark, piece_units):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(220 if piece_units > 1 else 22)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, form string").repartition(3)
    got = fill_in_middle(docs, piece_units=piece_units).collect()
    assert sorted(r["doc_id"] for r in got) == sorted([*range(len(rows)), 4])
    for r in got:
        text = TEXTS[r["doc_id"] % len(TEXTS)]
        assert (r["form"], r["n"], r["prefix_chars"], r["middle_chars"], r["output"]) == rearranged(r["doc_id"], text)
        assert r["restored"] == (text or "")
    assert piece_units == 1 or {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_digests_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "made up text " * 40), (None, "no id")], "doc_id long, text string")
    texts = {r["doc_id"]: r for r in fill_in_middle(docs).collect()}
    for r in assemble(cut(docs), hashlib.sha256).collect():
        assert r["output"] == hashlib.sha256(texts[r["doc_id"]]["output"].encode()).hexdigest()
        assert r["restored"] == hashlib.sha256(texts[r["doc_id"]]["restored"].encode()).hexdigest()
    assert fill_in_middle(docs.limit(0)).count() == 0
