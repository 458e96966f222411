import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from tessera.llm import simhash_dedup
from tessera.llm.simhash_dedup import document_simhash_groups, fingerprint, linked_fingerprints, simhash_groups
from tests.llm.brute import smallest_reachable


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected(rows):
    prints = [plain_fingerprint(t) for _, t in rows]
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    groups = smallest_reachable(len(rows), links)
    ids = [min((rows[j][0] for j in range(len(rows)) if groups[j] == groups[i] and rows[j][0] is not None), default=None) for i in range(len(rows))]
    return sorted(((rows[i][0], f"{prints[i]:016x}", ids[i]) for i in range(len(rows))), key=str)


def test_documents_against_brute_force(spark, tmp_path):
    rng = random.Random(5)
    words = ["Ärger", "Über", "one", "TWO", "three", "vier", " x", "fünf", "six"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([1, 2, 3, 8, 300])))) for i in range(60)]
    for i in range(40):  # near copies
        text = rows[i][1].split(" ")
        text[rng.randrange(len(text))] = "changed"
        rows.append((100 + i, "\n".join(text)))
    rows += [(200, None), (201, ""), (3, " \t"), (None, "one TWO three"), (None, "one two  three"), (7, rows[7][1]), (7, rows[7][1]), (None, "alone here now and")]
    spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("print", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_simhash_groups(spark, str(tmp_path))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)
    assert simhash_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_long_texts_are_read_piece_by_piece():
    text = "Some words, again and again, with a NUMBER " * 60_000
    assert fingerprint(text.encode()) & (1 << 64) - 1 == plain_fingerprint(text)


def test_links_of_fingerprints_in_small_and_large_buckets(spark, monkeypatch):
    rng = random.Random(9)
    base = rng.getrandbits(64)
    near = {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(9))) for _ in range(250)}
    prints = sorted(near | {rng.getrandbits(64) for _ in range(50)})
    links = [(a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print bigint")
    at = {r["print"]: i for i, r in enumerate(rows.collect())}
    for bucket in (4096, 3):
        monkeypatch.setattr(simhash_dedup, "BUCKET", bucket)
        found = [(at[r["print"]], at[r["root"]]) for r in linked_fingerprints(rows).collect()]
        assert smallest_reachable(len(prints), found) == smallest_reachable(len(prints), links)


def test_index_entries_are_not_broadcast(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("print")).write.parquet(f"{tmp_path}/prints")
    prints = spark.read.parquet(f"{tmp_path}/prints")
    entries = prints.select("print", F.inline(F.array(*simhash_dedup._segment_entries(0, 32))))
    plan = simhash_dedup._meeting(entries, ["place", "rest"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
