"""Recall and exact scores of the vector search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from almanac.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>"


def test_recall_and_scores(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 32)) + 2 * rng.normal(size=(12, 32))[rng.integers(0, 12, 3000)]).astype(np.float32)
    vectors[100:130] = vectors[50]  # ties
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = {(r["query_id"], r["rank"]): r for r in nearest_vectors(df, F.col("vec_id") % 50 == 0).collect()}
    exact, hits = vectors.astype(float), 0
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    assert len(found) == 60 * 5
    for q in range(0, 3000, 50):
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -2
        best = np.lexsort((np.arange(3000), -cosine))[:5].tolist()
        hits += len({found[q, k]["vec_id"] for k in range(1, 6)} & set(best))
        assert all(abs(found[q, k]["score"] - cosine[found[q, k]["vec_id"]]) < 1e-9 for k in range(1, 6))
    assert hits >= 0.98 * 300


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0]), (50, [])]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(0, 1, 1)]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).collect() == []


def test_rows_that_share_an_id_are_one_neighbour(spark):
    rows = [(0, [1.0, 0.0])] * 2 + [(1, [1.0, 0.1])] * 7 + [(1, [0.0, 1.0]), (2, [1.0, 0.2]), (3, [1.0, 0.3]), (4, [-1.0, 0.0])]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, k=3).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in found) == [(1, 1), (2, 2), (3, 3)]
