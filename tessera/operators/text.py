"""Corpus operators: tokens, vocabulary with term and document frequencies, lemmas, LDA topics.

Tokens stay one row per document as arrays; corpus statistics explode them and aggregate with
partial aggregation. The vocabulary and the topic matrix are model parameters and the only things
brought to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LocalLDAModel, DistributedLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window, functions as F

from tessera.functions.text import tokens
from tessera.operators.models import deal_out
from tessera.operators.windows import index_rows


def tokenize(df: DataFrame, id_col: str, text_col: str, out: str = "tokens") -> DataFrame:
    """``(id, tokens)`` with cleaned, lower-cased tokens in text order, stop words removed."""
    return df.select(id_col, tokens(text_col).alias(out))


def term_counts(docs: DataFrame, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """Vocabulary: occurrences, documents containing the term, and its index (count descending, then term)."""
    exploded = docs.select(id_col, F.explode(tokens_col).alias("term"))
    per = exploded.groupBy("term").agg(F.count(F.lit(1)).alias("term_count"),
                                       F.count_distinct(id_col).alias("doc_count"))
    ordered = index_rows(per.withColumn("_neg", -F.col("term_count")), ["_neg", "term"], "term_index")
    return ordered.select("term", F.col("term_index").cast("int"), "term_count", "doc_count")


def corpus_summary(docs: DataFrame, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """Documents, distinct terms, tokens, and the sum over documents of their distinct terms."""
    per_doc = docs.select(id_col, F.size(tokens_col).alias("_n"), F.size(F.array_distinct(tokens_col)).alias("_d"))
    totals = per_doc.agg(F.count(F.lit(1)).alias("n_docs"), F.sum("_n").cast("bigint").alias("n_tokens"),
                         F.sum("_d").cast("bigint").alias("n_doc_terms"))
    terms = docs.select(F.explode(tokens_col).alias("t")).agg(F.count_distinct("t").alias("n_terms"))
    from tessera.operators.metrics import attach_one_row
    return attach_one_row(totals, terms).select("n_docs", "n_terms", "n_tokens", "n_doc_terms")


#: Largest lemma table that is sent to every task, with the bytes that a row takes beside its text; tasks for one frequent word beyond it.
LEMMA_BYTES, _ROW_BYTES, SALTS = 64 << 20, 64, 16


def lemmatize(docs: DataFrame, lemma_table: DataFrame, id_col: str = "doc_id", tokens_col: str = "tokens",
              min_length: int = 4, out: str = "lemmas") -> DataFrame:
    """Replace each token by its lemma from ``lemma_table(token, lemma)`` (tokens without an entry are their
    own lemma) and drop lemmas shorter than ``min_length``; order and repeats are kept. Documents whose
    lemmas are all dropped get an empty array.

    A table of at most ``LEMMA_BYTES`` goes to every task, so tokens stay where they are. A larger one is joined on salted
    tokens, so that the occurrences of a frequent word are dealt over ``SALTS`` tasks."""
    pos = docs.select(id_col, F.posexplode(tokens_col).alias("_pos", "token"))
    lemma_table = lemma_table.select("token", "lemma")
    size = lemma_table.agg(F.sum(F.octet_length("token") + F.octet_length("lemma") + _ROW_BYTES)).first()[0] or 0
    if size <= LEMMA_BYTES:
        joined = pos.join(F.broadcast(lemma_table), "token", "left")
    else:
        salted = lemma_table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = pos.withColumn("_salt", F.pmod(F.xxhash64(id_col, "_pos"), F.lit(SALTS)).cast("int")).join(salted, ["token", "_salt"], "left")
    lem = joined.withColumn("lemma", F.coalesce("lemma", "token")).where(F.length("lemma") >= min_length)
    grouped = lem.groupBy(id_col).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "lemma"))), lambda s: s["lemma"]).alias(out))
    return (docs.select(id_col).join(grouped, id_col, "left")
                .select(id_col, F.coalesce(F.col(out), F.array().cast("array<string>")).alias(out)))


def count_vectors(docs: DataFrame, vocabulary: list[str], tokens_col: str = "tokens", out: str = "features") -> DataFrame:
    """Term count vectors over a fixed vocabulary (index = position in ``vocabulary``)."""
    cv = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=tokens_col, outputCol=out)
    return cv.transform(docs)


#: Documents that one task of a fit takes at least.
DOCS_PER_TASK = 500


def fit_lda(vectors: DataFrame, k: int = 5, iterations: int = 100, optimizer: str = "em",
            doc_concentration: float = 5.0, topic_concentration: float = 5.0, seed: int = 42):
    """EM or online LDA on count vectors (the input is dealt out and cached for the iterations)."""
    lda = LDA(k=k, maxIter=iterations, optimizer=optimizer, docConcentration=[doc_concentration],
              topicConcentration=topic_concentration, seed=seed, checkpointInterval=10, featuresCol="features")
    vectors = deal_out(vectors, DOCS_PER_TASK).cache()
    try:
        return lda.fit(vectors)
    finally:
        vectors.unpersist()


def top_terms(model, vocabulary: DataFrame, terms: int = 10) -> DataFrame:
    """Per topic its top terms with weights (rank from 1) and the total weight of those terms."""
    described = model.describeTopics(terms)
    rows = described.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"))
    rows = rows.select("topic", (F.col("pos") + 1).cast("int").alias("rank"), F.col("tw.termIndices").alias("term_index"),
                       F.col("tw.termWeights").alias("weight"))
    total = F.sum("weight").over(Window.partitionBy("topic"))
    return (vocabulary.select("term_index", "term").join(F.broadcast(rows), "term_index")
                .select(F.col("topic").cast("int"), "rank", "term", "weight", total.alias("topic_weight")))


def load_lda(path: str):
    """Reload a saved LDA model (EM models load as distributed, online as local)."""
    try:
        return DistributedLDAModel.load(path)
    except Exception:
        return LocalLDAModel.load(path)
