import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import text
from tessera.plans import topics as X
from tests.oracle import assert_matches

SQL_CASES = [
    (X.article_tokens, X.ARTICLE_TOKENS_SQL),
    (X.corpus_term_counts, X.CORPUS_TERM_COUNTS_SQL),
    (X.corpus_summary, X.CORPUS_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, d), sql, d)


def test_tokens_hand_worked(spark):
    # Made-up text for the test: punctuation, an apostrophe, U+2212, accents and stop words.
    df = spark.createDataFrame([(1, "The Cat's hat_is@on the−mat; Ünïcode  A"), (2, ""), (3, None)],
                               "doc_id long, body string")
    got = {r["doc_id"]: r["tokens"] for r in text.tokenize(df, "doc_id", "body").collect()}
    assert got[1] == ["cat", "s", "hat", "mat", "ünïcode"]
    assert got[2] == [] and got[3] == []


@pytest.mark.parametrize("most_bytes", [text.LEMMA_BYTES, 0])
def test_lemmatize_with_small_and_large_tables(spark, monkeypatch, most_bytes):
    monkeypatch.setattr(text, "LEMMA_BYTES", most_bytes)
    docs = spark.createDataFrame([(1, ["cats", "dog", "runs", "cats"]), (2, ["a"]), (3, ["runs", "walks"] * 50)], "doc_id long, tokens array<string>")
    table = spark.createDataFrame([("cats", "cat"), ("runs", "running")], "token string, lemma string")
    got = {r["doc_id"]: r["lemmas"] for r in text.lemmatize(docs, table, min_length=4).collect()}
    assert got == {1: ["running"], 2: [], 3: ["running", "walks"] * 50}


def test_topic_model(spark, sf001):
    out = X.topic_model(spark, sf001).cache()
    rows = out.collect()
    assert len(rows) == 50
    vocab = {r["term"] for r in X.corpus_term_counts(spark, sf001).collect()}
    by_topic = {}
    for r in rows:
        assert r["term"] in vocab and 0 < r["weight"] <= 1
        by_topic.setdefault(r["topic"], []).append(r)
    assert sorted(by_topic) == [0, 1, 2, 3, 4]
    for t, rs in by_topic.items():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, 11))
        assert all(a["weight"] >= b["weight"] for a, b in zip(rs, rs[1:]))
        assert abs(sum(r["weight"] for r in rs) - rs[0]["topic_weight"]) < 1e-12


def test_article_topics_cover_every_article(spark, odd_dir):
    from tessera.plans import topics
    rows = topics.article_topics(spark, odd_dir, iterations=3).collect()
    articles = {r["doc_id"]: r["body"] for r in spark.read.parquet(f"{odd_dir}/articles.parquet").collect()}
    shares = {i: [r["weight"] for r in sorted(rows, key=lambda r: r["topic"]) if r["doc_id"] == i] for i in articles}
    assert len(rows) == 5 * len(articles) and all(abs(sum(w) - 1) < 1e-9 and min(w) >= 0 for w in shares.values())
    first = {}
    for i, body in articles.items():
        assert all(abs(a - b) < 0.01 for a, b in zip(shares[i], shares[first.setdefault(body, i)]))
    assert all(shares[i] == [0.2] * 5 for i, body in articles.items() if not body)


def test_many_articles_are_dealt_out_before_they_are_cut_into_words(spark, sf001, monkeypatch):
    assert X._model_docs(spark, sf001).rdd.getNumPartitions() == X._docs(spark, sf001).rdd.getNumPartitions()  # few stay as they are
    monkeypatch.setattr(text, "DOCS_PER_TASK", 10)
    found = X._model_docs(spark, sf001)
    assert min(found.rdd.glom().map(len).collect()) > 0 and found.rdd.getNumPartitions() > 1
    assert found.exceptAll(X._docs(spark, sf001)).count() == 0 and found.count() == X._docs(spark, sf001).count()


def test_topics_are_fitted_on_documents_of_several_tasks(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(text, "DOCS_PER_TASK", 5)
    monkeypatch.setattr(text.LDA, "fit", lambda self, rows: dealt.append((rows.rdd.getNumPartitions(), rows.count())))
    text.fit_lda(spark.range(0, 20, 1, 1))
    assert dealt == [(4, 20)]
