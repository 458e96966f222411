import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import lexical_search
from tessera.llm.lexical_search import benchmark_matches, cut_tile, search, tile_scores

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def brute(docs, items, best=20):
    split = [(i, terms(t)) for i, t in docs]
    full = [(i, t) for i, t in split if t]
    n_docs, total = len(full), sum(len(t) for _, t in full)
    out = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in full) + 1))) for t in terms(text)}
        scored = []
        for i, d in full:
            m = 75 + 25 * len(d) * n_docs // total
            score = sum(weights[t] * (10 ** 9 * d.count(t) // (1000 * d.count(t) + 12 * m)) for t in terms(text))
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_all_documents_against_brute_force(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    words = ["Straße", "ÄRGER", "ärger", "one", "ONE", "two2", "x", "日本", "né", "rare"] + [f"w{i}" for i in range(30)]
    text = lambda n: rng.choice([" ", "-", "\n", "_", "\x7f"]).join(rng.choices(words, k=n))
    docs = [(i, text(rng.choice([1, 5, 40]))) for i in range(300)] + [(900 + i, "one two2 rare") for i in range(40)]
    docs += [(None, "one rare"), (5, "one x"), (5, "one x"), (800, None), (801, ""), (802, "--- ...")]
    items = [(i, text(rng.choice([1, 12]))) for i in range(20)] + [(50, "rare rare one"), (51, None), (52, "unknown"), (53, "!")]
    spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("item", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items + items[:1], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for block, tile in ((1 << 20, 64), (40, 3)):
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
        monkeypatch.setattr(lexical_search, "TILE_ITEMS", tile)
        found = benchmark_matches(spark, str(tmp_path))
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == brute(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert search(docs, items).count() == 0
    assert search(items.withColumnRenamed("item_id", "doc_id"), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_sums_beyond_exact_floats_are_cut():
    great = (1 << 34) + 1
    tile = cut_tile([7, 8], [{3: 1_000_001, 5: 1}, {5: 600_000}], great)
    assert len(tile.slices) > 1
    scores = tile_scores(tile, np.array([0, 1, 1]), np.array([3, 5, 4]), np.array([great, great - 1, 9]), 2)
    assert scores.tolist() == [[1_000_001 * great, great - 1], [0, 600_000 * (great - 1)]]
