"""Secrets against plain regular expressions, and the cost of guessing long values."""

from __future__ import annotations

import random
import re
import time

import pytest

from gridlake.llm.credentials import common_words, find_secrets
from gridlake.llm.guessing import guesses

PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 20),
    "hex": (r"([0-9a-f]+)", 1, 24),
}


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    found = []
    for k, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), k, m.end(), kind) for m in re.finditer(pattern, text, re.A) if len(m[group]) >= least]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_fixed_forms_equal_plain_patterns(spark):
    # Credentials made up for this test, in pieces that also form near misses.
    draw = random.Random(5)
    parts = ["password", "Token", "API_KEY", "apikey", '"', "'", " ", "=", ": ", "abc123", "x-/_.=", "AKIA", "ABCDEF0123456789", "deadbeef" * 3, "é", "\n", "secret"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    for r in find_secrets(docs).collect():
        got = [(s["start"], s["end"], s["kind"]) for s in r["secrets"] if s["kind"] != "guess"]
        assert got == fixed_spans(texts[r["doc_id"]] or ""), texts[r["doc_id"]]


@pytest.mark.parametrize("unit", ["a", "ab", "haha1", "qwerty"])
def test_long_repetitive_values_take_linear_time(unit):
    begin = time.process_time()
    assert guesses(unit * (200_000 // len(unit))) < 15
    assert time.process_time() - begin < 30


def test_repeats_leave_room_for_words():
    assert guesses("aaaaaaaaadmin") < guesses("aaaaaaaax7#kq")
    assert guesses("xyzxyzxyzxyz") < guesses("xyzxyzxyzxyz!Qv")


def test_dictionary_is_bounded_and_holds_the_most_common_words(spark):
    rows = [(i, " ".join(f"word{chr(97 + k)}" for k in range(26) if i % (k + 1) == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    words = common_words(docs, 10)
    assert 5 <= len(words) <= 10 and words == [f"word{chr(97 + k)}" for k in range(len(words))]
    assert len(common_words(docs)) == 26 and common_words(docs.limit(0)) == []
