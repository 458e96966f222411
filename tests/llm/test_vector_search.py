import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import vector_search
from tessera.llm.vector_search import embedding_neighbours, nearest


def brute(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for q in queries:
        score = x @ x[np.flatnonzero(ids == q)[0]]
        out[q] = [int(ids[j]) for j in sorted(range(len(ids)), key=lambda j: (-round(score[j], 12), ids[j])) if ids[j] != q][:k]
    return out


def test_recall_on_unclustered_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(6000, 24)).astype(np.float32).tolist())]
    found = nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    truth = brute(rows, range(0, 6000, 50), 5)
    hits = sum(r["vec_id"] in truth[r["query_id"]] for r in found)
    assert len(found) == 600 and hits >= 0.93 * 600


def test_leaves_that_many_queries_visit_are_searched_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(rng.normal(size=(1500, 8)).tolist())], "vec_id bigint, embedding array<double>")
    whole = nearest(rows, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(vector_search, "LEAF_QUERIES", 7)
    assert nearest(rows, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect() == whole


def test_copies_ties_and_unusable_vectors(spark):
    nan = float("nan")
    rows = [(i, [1.0, 2.0]) for i in range(20)] + [(50, [2.0, 1.0]), (100, [1.0, 2.0]), (101, None), (102, [0.0, 0.0]), (103, [nan, 1.0]), (104, [None, 1.0]), (150, [1.0])]
    found = nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    near = {q: [r["vec_id"] for r in found if r["query_id"] == q] for q in (0, 50, 100, 150)}
    again = nearest(spark.createDataFrame(rows + [rows[3]] * 7, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert again == found
    assert near == {0: [1, 2, 3, 4, 5], 50: [0, 1, 2, 3, 4], 100: [0, 1, 2, 3, 4], 150: []}
    few = spark.createDataFrame([(0, [1.0]), (1, [-1.0])], "vec_id bigint, embedding array<float>")
    assert [(r["vec_id"], r["score"]) for r in nearest(few, F.col("vec_id") == 0).collect()] == [(1, -1.0)]
    assert nearest(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_embeddings_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert embedding_neighbours(spark, folder).groupBy("query_id").count().where("count <> 5").count() == 0
