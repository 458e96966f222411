"""Article corpus jobs: tokens, vocabulary, corpus statistics, lemmas and a five-topic LDA model."""

from __future__ import annotations

from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.hashing import hash_fraction
from tessera.functions.text import STOP_WORDS
from tessera.operators import models, text
from tessera.session import cut_lineage, work_path
from tessera.sources.tables import file_lines, read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.tokenize(read_table(spark, data_dir, "articles"), "doc_id", "body")


def _model_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same tokens for jobs that go over them many times: dealt out before articles are cut into words."""
    return text.tokenize(models.deal_out(read_table(spark, data_dir, "articles"), text.DOCS_PER_TASK), "doc_id", "body")


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, lower-cased tokens of each article in text order, stop words removed."""
    return _docs(spark, data_dir)


_STOPS = ", ".join(f"'{w}'" for w in STOP_WORDS)
_TOKENS_SQL = f"""
tok AS (SELECT doc_id, list_filter(string_split_regex(lower(regexp_replace(body, '[\\x20-\\x2D.:;?@^_`\\x{{2212}}]', ' ', 'g')), '\\s+'),
                              lambda t: length(t) > 0 AND NOT list_contains([{_STOPS}], t)) AS tokens FROM articles)"""

ARTICLE_TOKENS_SQL = f"WITH {_TOKENS_SQL.strip()}\nSELECT doc_id, tokens FROM tok"


def corpus_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary with term and document frequencies, indexed by count descending then term."""
    return text.term_counts(_docs(spark, data_dir))


CORPUS_TERM_COUNTS_SQL = f"""
WITH {_TOKENS_SQL.strip()},
e AS (SELECT doc_id, unnest(tokens) AS term FROM tok),
c AS (SELECT term, count(*) AS term_count, count(DISTINCT doc_id) AS doc_count FROM e GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_index, term_count, doc_count
FROM c"""


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, distinct terms, tokens and summed distinct terms per document."""
    return text.corpus_summary(_docs(spark, data_dir))


CORPUS_SUMMARY_SQL = f"""
WITH {_TOKENS_SQL.strip()}
SELECT count(*) AS n_docs, (SELECT count(DISTINCT t) FROM (SELECT unnest(tokens) AS t FROM tok)) AS n_terms,
       sum(len(tokens))::BIGINT AS n_tokens, sum(len(list_distinct(tokens)))::BIGINT AS n_doc_terms FROM tok"""


def lemmatize_articles(spark: SparkSession, data_dir: str, lemma_table: DataFrame, min_length: int = 4) -> DataFrame:
    """Each article's tokens replaced by their lemmas from ``lemma_table(token, lemma)``, short lemmas dropped."""
    return text.lemmatize(_docs(spark, data_dir), lemma_table, min_length=min_length)


def topic_model(spark: SparkSession, data_dir: str, k: int = 5, iterations: int = 100, terms: int = 10) -> DataFrame:
    """Five-topic EM LDA on article term counts (both concentrations 5): each topic's top ten terms with
    weights and their total. The model is saved, its average log likelihood written next to it, and the
    reloaded model scores the corpus without refitting."""
    docs = cut_lineage(_model_docs(spark, data_dir))
    vocab = text.term_counts(docs).cache()
    vocabulary = [r["term"] for r in vocab.orderBy("term_index").select("term").collect()]
    vectors = text.count_vectors(docs, vocabulary)
    model = text.fit_lda(vectors, k=k, iterations=iterations)
    base = work_path(spark, "models", "topic_lda", source=data_dir)
    model.write().overwrite().save(base + "/model")
    n_docs = vectors.count()
    spark.createDataFrame([(float(model.trainingLogLikelihood()) / max(n_docs, 1), n_docs)],
                          "avg_log_likelihood double, n_docs long").write.mode("overwrite").parquet(base + "/likelihood")
    reloaded = text.load_lda(base + "/model")
    reloaded.toLocal().transform(vectors).select("doc_id", "topicDistribution").write.mode("overwrite").parquet(
        base + "/doc_topics")
    return text.top_terms(model, vocab, terms)


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemma of each word in the lexicon files; of several the alphabetically first."""
    parts = F.split("line", "\t")
    words = file_lines(spark, data_dir, "lexicon").where(F.size(parts) > 1)
    return words.groupBy(F.get(parts, 0).alias("token")).agg(F.min(F.get(parts, 1)).alias("lemma"))


def article_topics(spark: SparkSession, data_dir: str, k: int = 5, iterations: int = 100) -> DataFrame:
    """Share of each topic in every article, from a topic model of the lemmas of a hash-chosen 80% of the articles.

    Model and vocabulary are saved and read back to score; the topics' top terms are written next to them. Terms that the
    training articles lack are ignored, and an article of such terms alone has equal shares.
    """
    docs = cut_lineage(text.lemmatize(_model_docs(spark, data_dir), lexicon(spark, data_dir), out="tokens"))
    base = work_path(spark, "models", "article_topics", source=data_dir)
    train = docs.where(hash_fraction(42, "doc_id") < 0.8)
    text.term_counts(train).write.mode("overwrite").parquet(base + "/vocabulary")
    terms = spark.read.parquet(base + "/vocabulary")
    # The vocabulary is as long as the model that is fitted on it.
    vocabulary = [r["term"] for r in terms.orderBy("term_index").select("term").collect()]
    text.fit_lda(text.count_vectors(train, vocabulary), k=k, iterations=iterations).toLocal().write().overwrite().save(base + "/model")
    model = LocalLDAModel.load(base + "/model")
    text.top_terms(model, terms).write.mode("overwrite").parquet(base + "/top_terms")
    known = F.aggregate("shares", F.lit(0.0), lambda a, b: a + b)
    shares = model.transform(text.count_vectors(docs, vocabulary)).select("doc_id", vector_to_array("topicDistribution").alias("shares"))
    return shares.withColumn("total", known).select("doc_id", "total", F.posexplode("shares").alias("topic", "share")).select(
        "doc_id", "topic", F.when(F.col("total") > 0, F.col("share") / F.col("total")).otherwise(1.0 / k).alias("weight"))
