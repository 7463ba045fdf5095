"""Nearest neighbours among vectors of different lengths and with odd values."""

from __future__ import annotations

import numpy as np

from gridlake.llm import permutation_index


def test_only_vectors_of_the_common_length_take_part(spark, tmp_path):
    draw = np.random.default_rng(2)
    vectors = {i: draw.normal(size=5).tolist() for i in range(0, 400)}
    odd = {1000: [1.0, 2.0, 3.0], 1100: draw.normal(size=7).tolist(), 1200: None, 1300: [], 1400: [0.0] * 5, 1500: [1.0, None, 1.0, 1.0, 1.0], 1600: [float("nan")] * 5}
    rows = [(i, v, "x") for i, v in {**vectors, **odd}.items()]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = permutation_index.nearest_vectors(spark, str(tmp_path)).collect()
    assert {r["query_id"] for r in got} == {0, 100, 200, 300} and len(got) == 40
    for r in got:
        assert np.isclose(r["score"], np.linalg.norm(np.subtract(vectors[r["query_id"]], vectors[r["vec_id"]])))


def test_table_without_usable_vectors(spark, tmp_path):
    spark.createDataFrame([(0, None), (100, [0.0])], "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert permutation_index.nearest_vectors(spark, str(tmp_path)).count() == 0
