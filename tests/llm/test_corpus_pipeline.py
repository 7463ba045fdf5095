"""The corpus pipeline from a small folder of documents to packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    draw = random.Random(1)
    words = [f"{a}{b}{c}" for a in ("ka", "lo", "mi") for b in ("ter", "san", "vo") for c in ("ne", "lu", "ra", "s")]
    clean = [" ".join(draw.choices(words, k=120)) for _ in range(12)]
    near = clean[0].replace(clean[0].split()[60], "changed", 1)
    # The credential is made up for this test.
    secret = f"{clean[3]} password = x9Kq2vR7mp"
    texts = [*clean[:3], secret, *clean[4:], clean[1], clean[2].replace(" ", "  "), near, "12345 !!", None]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    languages, exact, nearly, masked = kept
    assert set(languages) == set(range(15)) and set(exact) == {*range(12), 14} and set(nearly) == set(masked) == set(range(12))
    assert masked[3] == f"{clean[3]} [secret]" and all(masked[i] == texts[i] for i in range(12) if i != 3)

    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(range(12)) and max(r["offset"] + r["length"] for r in packed) <= 1024
