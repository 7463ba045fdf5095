"""Languages of whole and mixed texts, under models learned from made-up languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridlake.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["schn", "erg", "ißt", "und", "öl"], "cc": ["при", "вет", "мир", "она", "да"]}


def made_up(lang: str, words: int, seed: int) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, made_up(lang, 60, i), lang) for i in range(60) for lang in SYLLABLES] + [(999, "no language given", None)]
    return language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_new_texts_get_their_language(spark, model):
    rows = [(i, made_up(lang, 1 + i % 30, 1000 + i), lang) for i in range(90) for lang in SYLLABLES]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, spans string")
    right = {(i, text): lang for i, text, lang in rows}
    got = language.identify(docs, model).collect()
    assert len(got) == len(rows) + 1
    by_doc = {(r["doc_id"], r["lang_pred"]) for r in got}
    assert sum((i, lang) in by_doc for (i, _), lang in right.items()) >= 0.97 * len(right)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_mixed_text_is_cut_at_the_change_of_language(spark, model):
    parts = [made_up("bb", 40, 1), made_up("cc", 50, 2), made_up("aa", 20, 3)]
    text = ". ".join(parts)
    (r,) = language.identify(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).collect()
    assert [(text[s["start"] : s["end"]], s["lang"]) for s in r["spans"]] == list(zip(parts, ["bb", "cc", "aa"]))


def test_texts_without_letters_are_unknown(spark, model):
    texts = [None, "", " \n", "123 4.5 -- !", "🙂", "a"]
    found = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found.collect()}
    assert {i for i, (lang, _) in got.items() if lang == language.UNKNOWN} == {0, 1, 2, 3, 4}
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.identify(empty, model).count() == 0
    assert language.identify(spark.createDataFrame([(1, "text")], "doc_id long, text string"), language.learn(empty)).first()["lang_pred"] == language.UNKNOWN


def test_paths_name_any_of_many_languages():
    draw = np.random.default_rng(1)
    wanted = np.repeat(draw.integers(0, 300, 12), 20)
    scores = draw.random((240, 300), np.float32)
    scores[np.arange(240), wanted] += 20
    assert (language.best_paths(scores, np.array([0, 100, 240])) == wanted).all()
