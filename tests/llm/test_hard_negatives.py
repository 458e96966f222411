import math

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import hard_negatives
from tessera.llm.hard_negatives import mine

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute(rows):
    known = {}
    for i, v, label in rows:
        if v and label is not None and all(x is not None and math.isfinite(x) for x in v):
            known[i] = (label, [math.floor(256 * float(np.float32(x))) for x in v])
    out = []
    for a in (i for i in known if i % 100 == 0):
        scored = sorted((-sum(x * y for x, y in zip(known[a][1], v, strict=True)), i) for i, (_, v) in known.items() if i != a and len(v) == len(known[a][1]))
        for p, positive in [(-s, i) for s, i in scored if known[i][0] == known[a][0]][:5]:
            near = [(-s, i) for s, i in scored if known[i][0] != known[a][0] and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


def test_all_rows_against_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 20))
    vectors = (centres[rng.integers(12, size=1500)] + rng.normal(size=(1500, 20)) * 0.8) * np.exp(rng.normal(size=(1500, 1)))
    vectors[:, 9:] *= 0.1  # long heads, so that the index can leave tails out
    rows = [(i, v, int(rng.integers(10))) for i, v in enumerate(vectors.astype(np.float32).tolist())]
    rows += [(2000 + i, rows[100][1], i % 3) for i in range(40)] + [(3000 + i, rows[7][1], 4) for i in range(40)]
    nan, inf = float("nan"), float("inf")
    rows += [(5000, None, 1), (5100, [1.0] * 20, None), (5200, [nan] * 20, 1), (5300, [inf] * 20, 1), (5400, [None] * 20, 1), (5500, [], 1)]
    rows += [(5600, [0.0] * 20, 1), (5700, [1.0, 2.0], 3), (5701, [1.0, 3.0], 3), (5702, [1.0, 0.5], 4)]
    clash = spark.createDataFrame(rows + rows[:3], SCHEMA).withColumn("id", F.lit("clash")).withColumn("size", F.lit("clash"))
    truth = brute(rows)
    assert len(truth) > 500
    for values, chunk in ((1 << 22, 8192), (8000, 100)):
        monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", values)
        monkeypatch.setattr(hard_negatives, "ROWS", chunk)
        found = mine(clash, F.col("vec_id") % 100 == 0)
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert sorted(map(tuple, found.collect())) == truth


def test_scores_beyond_exact_floats_and_empty_tables(spark):
    big = float(1 << 22)
    rows = [(0, [big, 1.0], 1), (1, [big, 2.0], 1), (2, [big / 2, 1.0], 2), (3, [big / 2, 1.5], 2)]
    found = mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).orderBy("rank").collect()
    square = (1 << 60)
    assert [tuple(r) for r in found] == [(0, 1, 1, 3, square + 2 * 65536, square // 2 + 98304), (0, 1, 2, 2, square + 2 * 65536, square // 2 + 65536)]
    assert mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
