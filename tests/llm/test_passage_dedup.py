import hashlib
import random
import re

from pyspark.sql import functions as F

from tessera.llm.passage_dedup import remove_repeats, words_digest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(texts, size):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][j:j + size]), i)
    out = {}
    for i, own in words.items():
        gone = {k for j in range(len(own) - size + 1) if first[tuple(own[j:j + size])] < i for k in range(j, j + size)}
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_removed_words_match_brute_force(spark):
    rng = random.Random(6)
    fresh = lambda n: [f"w{rng.randrange(10 ** 6)}é" for _ in range(n)]
    common = [fresh(n) for n in (9, 10, 11, 25, 60)]
    texts = {0: None, 1: "", 2: " \n ", 3: "same " * 40, 4: "same " * 12}
    while len(texts) < 150:
        parts = [rng.choice(common) if rng.random() < 0.5 else fresh(rng.choice([1, 3, 30])) for _ in range(rng.choice([1, 4, 9]))]
        if rng.random() < 0.3:  # an edited copy that later documents may share
            part = list(rng.choice(common))
            part[rng.randrange(len(part))] = "edit"
            parts.append(part)
            common.append(part)
        texts[len(texts)] = rng.choice([" ", "\n", " \t "]).join(w for part in parts for w in part)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id bigint, text string, hashes int").repartition(5)
    rows = remove_repeats(docs, window=10).withColumn("digest", words_digest(F.col("kept"))).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["digest"]) for r in rows} == brute(texts, 10)
    assert all(r["kept"] == (texts[r["doc_id"]] or "") for r in rows if not r["n_removed"])
    assert remove_repeats(docs.limit(0)).count() == 0


def test_rows_with_the_same_or_no_id(spark):
    text = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(5, text), (5, text), (None, "x " + text), (7, text + " end")], "doc_id bigint, text string")
    rows = {(r["doc_id"], r["n_removed"]): r["kept"] for r in remove_repeats(docs, window=10).collect()}
    assert rows == {(5, 12): "", (None, 0): "x " + text, (7, 12): "end"}
