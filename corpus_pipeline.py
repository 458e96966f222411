"""Prepare a text corpus for training: identify languages, drop near duplicates, remove repeated passages, mask secrets, pack.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it kept. All but the last return the
columns of their input. Ids may be null or repeated: stages tell rows apart by the number that ``numbered`` gives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm import components, language_id, packing, passage_dedup, secret_scan, shingle_join
from tessera.llm.byte_bpe import vocabulary_text
from tessera.llm.components import write_once
from tessera.llm.words import read_documents

#: A document goes if the most likely languages of its words are less certain on average. Texts that mix languages word by word stay well above it.
LEAST_CERTAINTY = 0.5
#: Column with a row's number. Stages take a column of this name as theirs; all other names are free for further columns.
ROW = "_corpus_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number in ``ROW`` that follows the order of ``doc_id``; unchanged if it has one.

    Unique ids are numbers already. Otherwise rows are numbered, those without an id last.
    """
    if ROW in docs.columns:
        return docs
    if components.ids_are_unique(docs, "doc_id"):
        return docs.withColumn(ROW, F.col("doc_id").cast("bigint"))
    return components.numbered(docs, ROW)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or with words of no clear language; the labels in ``docs`` train the model.

    Where no document is labelled, no language can be told from another, and all documents with letters stay.
    """
    rows = numbered(docs)
    model = language_id.train_on(rows)
    found = language_id.identify(rows, model, ROW)
    unclear = F.col("n_words") == 0
    if model.languages:
        unclear |= F.col("certainty") < LEAST_CERTAINTY
    return rows.join(found.where(unclear).select(ROW), ROW, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document, by id, of every group of near duplicates."""
    rows = numbered(docs)
    others = shingle_join.near_duplicates(rows, ROW).where(F.col("class_id") != F.col(ROW)).select(ROW)
    return rows.join(others, ROW, "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    rows = numbered(docs)
    kept = passage_dedup.remove_repeats(rows, ROW).where("n_removed < n_words or n_words = 0")
    rows = rows.drop("text", "n_chars").join(kept.select(ROW, F.col("kept").alias("text")), ROW)
    return rows.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts: live ones and copied examples by different marks."""
    rows, spans = numbered(docs), max(docs.columns, key=len) + "_spans"  # longer than any name in use
    rows = rows.join(secret_scan.scan(rows, ROW, repository_col=ROW).withColumnRenamed("spans", spans), ROW, "left")
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(secret_scan.redact(F.col("text"), F.col(spans)))
    return rows.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.pack(docs, vocabulary_text(name=packing.VOCABULARY))


STAGES = [
    ("language ID", identify_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, each to the written result of the one before."""
    docs = numbered(read_documents(spark, sf_dir).drop(ROW))
    for _, stage in STAGES[:-1]:
        docs = write_once(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
