"""Near duplicates within one large group of lightly edited copies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gridlake.llm import near_duplicates
from gridlake.llm.text import texts_of


def components_by_trial(texts: list[str]) -> list[int]:
    """The smallest row linked to each row, comparing all shingle sets with each other."""
    sets, first = near_duplicates.shingle_sets(texts_of(pa.array(texts)))
    values, column = np.unique(sets, return_inverse=True)
    held = np.zeros((len(texts), len(values)), np.float32)
    held[np.repeat(np.arange(len(texts)), np.diff(first)), column] = 1
    both, size = held @ held.T, held.sum(axis=1)
    linked = 100 * both >= 75 * (size[:, None] + size - both) - 1e-3
    found = np.arange(len(texts))
    while True:
        lower = np.where(linked, found, len(texts)).min(axis=1)
        if (lower == found).all():
            return found.tolist()
        found = lower


def test_thousands_of_edited_copies_equal_brute_force(spark):
    draw = np.random.default_rng(7)
    form_letter = [f"w{k}" for k in draw.integers(0, 10**6, 100)]
    texts = []
    for i in range(3000):
        edited = draw.random(100) < 0.03
        texts.append(" ".join(f"x{i}.{k}" if edited[k] else w for k, w in enumerate(form_letter)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == components_by_trial(texts)


def test_links_within_crowded_nodes_equal_brute_force(spark, monkeypatch):
    """Texts of one form in pairs of near copies: all share many shingles, but only partners are linked."""
    monkeypatch.setattr(near_duplicates, "NODE_SIZE", 16)
    monkeypatch.setattr(near_duplicates, "LEVELS", 0)
    texts = []
    for i in range(300):
        words = [*[f"w{k}" for k in range(84)], *[f"x{i // 2}.{k}" for k in range(4)], *[f"y{i}.{k}" for k in range(12)]]
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    expected = components_by_trial(texts)
    assert expected == [i - i % 2 for i in range(len(texts))]
    assert [got[i] for i in range(len(texts))] == expected
