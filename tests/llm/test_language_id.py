import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import language_id as li


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(4)
    lengths = np.array([5, 3, 1])
    scores, moves = rng.normal(size=(5, 3, 3)), rng.normal(size=(3, 3))
    found, pairs = li.forward_backward(scores, lengths, moves)
    expected = np.zeros((3, 3))
    for s, n in enumerate(lengths):
        weight = {p: np.exp(sum(scores[t, s, p[t]] for t in range(n)) + sum(moves[a, b] for a, b in itertools.pairwise(p)))
                  for p in itertools.product(range(3), repeat=int(n))}
        total = sum(weight.values())
        for t in range(n):
            assert np.allclose(found[t, s], [sum(w for p, w in weight.items() if p[t] == k) / total for k in range(3)])
        for p, w in weight.items():
            for a, b in itertools.pairwise(p):
                expected[a, b] += w / total
    assert np.allclose(pairs, expected)


def test_held_out_accuracy(spark):
    rows = li.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    truth = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "lang")
    held = rows.where("held_out").join(truth, "doc_id").where("lang is not null and lang_pred <> 'und'")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_switches_and_texts_without_letters(spark):
    # Made-up words of two languages.
    a, b = ("kala vala tuli meri", "schtrom pfalz krumpf zwirn")
    model = li.train([" ".join([a] * 9)] * 9 + [" ".join([b] * 9)] * 9, ["aa"] * 9 + ["bb"] * 9)
    docs = spark.createDataFrame([(0, None, "aa"), (1, "", "aa"), (2, "12 ½ _!", "aa"), (3, f"{a} {a} {b}", "bb"), (4, b * 4000, None)],
                                 "doc_id bigint, text string, language string")
    rows = {r["doc_id"]: r for r in li.identify(docs, model).collect()}
    assert [rows[i]["language"] for i in range(5)] == ["und", "und", "und", "aa", "bb"]
    assert rows[3]["n_switches"] == 1 and rows[0]["score"] == 0
    assert li.identify(docs.limit(0), li.train([], [])).count() == 0
    assert li.identify(docs, li.train([], [])).where("language = 'und'").count() == 5


def test_long_runs_of_letters_are_read_to_their_end(spark):
    # Made-up text without spaces: a short start in one language, the rest in another.
    a, b = "kalavalatulimeri", "schtrompfalzkrumpfzwirn"
    model = li.train([" ".join([a] * 9)] * 9 + [" ".join([b] * 9)] * 9, ["aa"] * 9 + ["bb"] * 9)
    row = li.identify(spark.createDataFrame([(1, a * 3 + b * 20)], "doc_id bigint, text string"), model).first()
    assert row["language"] == "bb" and row["n_switches"] == 1


def test_a_language_with_long_documents_only_is_learned(spark):
    # Made-up words of two languages.
    a, b = "kala vala tuli meri ", "schtrom pfalz krumpf zwirn "
    docs = spark.createDataFrame([(i, a * (20 + i), "aa") for i in range(5)] + [(9 + i, b * (900 + i), "bb") for i in range(5)], "doc_id bigint, text string, lang string")
    model = li.train_on(docs)
    assert model.languages == ["aa", "bb"]
    assert {r["doc_id"]: r["language"] for r in li.identify(docs, model).collect()} == {r["doc_id"]: r["lang"] for r in docs.collect()}
    longest = docs.select(F.max(F.length(li.extracts(F.col("text"), F.col("doc_id"))))).first()[0]
    assert longest < li.EXTRACTS * (li.EXTRACT_CHARS + 1)


def test_training_takes_the_texts_with_least_hashes_of_each_language(spark, monkeypatch):
    # Made-up words of two languages; one has far more texts than training takes, and copies of one of them.
    monkeypatch.setattr(li, "DOCS_PER_LANGUAGE", 100)
    taken = {}
    monkeypatch.setattr(li, "train", lambda texts, labels: taken.update(texts=texts, labels=labels))
    rows = [(f"kala vala {i}", "aa") for i in range(3000)] + [("kala vala 7", "aa")] * 2000 + [(f"pfalz {i}", "bb") for i in range(30)]
    docs = spark.createDataFrame([*rows, (None, "aa"), ("", "bb"), ("kala", None)], "text string, lang string")
    li.train_on(docs)
    order = docs.where("lang = 'aa' and text <> ''").distinct().orderBy(F.xxhash64("text")).limit(100)
    assert [t for t, k in zip(taken["texts"], taken["labels"]) if k == "aa"] == [r["text"] for r in order.collect()]
    assert taken["labels"].count("bb") == 30
