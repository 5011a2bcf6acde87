"""The nearest vectors against all scores computed at once."""

import os

import numpy as np
from pyspark.sql import functions as F

from encore.llm import queries, vector_search


def brute(ids, x, is_query, k):
    out = []
    for i in np.flatnonzero(is_query):
        scores = x @ x[i]
        others = [j for j in range(len(ids)) if ids[j] != ids[i]]
        best = sorted(others, key=lambda j: (-scores[j], ids[j]))[:k]
        out += [(int(ids[i]), r + 1, int(ids[j]), int(scores[j])) for r, j in enumerate(best)]
    return sorted(out)


def test_query_equals_all_scores(spark, sf01):
    found = spark.read.parquet(os.path.join(sf01, "embeddings.parquet")).collect()
    ids = np.array([r.vec_id for r in found])
    x = np.floor(64 * np.array([r.embedding for r in found], np.float64)).astype(np.int64)
    assert sorted(map(tuple, queries.nearest_vectors(spark, sf01).collect())) == brute(ids, x, ids % 20 == 0, 20)


def test_ties_small_tables_and_unusable_vectors(spark, docs_of):
    rows = [(i, [float(i % 3), 1.0]) for i in range(50)] + [(100, None), (120, [1.0, None]), (140, [float("nan"), 1.0]),
                                                            (160, [float("inf"), 1.0]), (None, [9.0, 9.0]), (180, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    vectors = vector_search.integer_vectors(table, "vec_id", "embedding", 1)
    got = vector_search.top_k(vectors, F.col("id") % 20 == 0, 5, query_rows=2, shard_rows=7).collect()
    ids, x = np.arange(50), np.array([v for _, v in rows[:50]], np.int64)
    assert sorted(map(tuple, got)) == brute(ids, x, ids % 20 == 0, 5)
    assert vector_search.top_k(vectors.limit(0), F.col("id") % 20 == 0).count() == 0
    few = vector_search.top_k(vectors.filter("id < 3"), F.col("id") == 0, 5)
    assert few.count() == 2
