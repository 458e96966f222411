"""Remove passages that already occur in an earlier document.

A passage counts from ``WINDOW`` words on: a word goes if one of the windows around it also starts in a document with a
smaller id. Most windows of a corpus occur once, and they are sorted out without being shuffled: of the half-length runs
inside a window the one with the least hash is its anchor, equal windows have equal anchors, and neighbouring windows mostly
share theirs. Only windows whose anchor occurs in several documents are compared over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.components import write_once
from tessera.llm.words import Slice, mix, read_documents, slices, sliding_minimum, window_hashes

WINDOW = 50
_NO_ID = -(1 << 63)


def _anchored(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, document, hash and anchor of every window of a slice."""
    owner = part.owners(size)
    at = np.flatnonzero(owner >= 0)
    if not len(at):
        return at, at, at.astype(np.uint64), at.astype(np.uint64)
    words, half = part.word_hashes(), (size + 1) // 2
    anchors = sliding_minimum(window_hashes(words, half), size - half + 1)
    return at, owner[at], window_hashes(words, size)[at], anchors[at]


def _keys(document: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number for a hash within its document."""
    return hashes + mix(document.astype(np.uint64) + np.uint64(1))


def _listed(column: pa.Array, part: Slice) -> np.ndarray:
    """Keys of the hashes that the rows of a slice bring along in a list column."""
    lists = column.slice(part.low, part.high - part.low)
    sizes = np.array(lists.value_lengths().fill_null(0))
    return _keys(np.repeat(np.arange(len(sizes)), sizes), np.asarray(lists.flatten()).astype(np.int64).view(np.uint64))


def _pairs(ids: pa.Array, part: Slice, document: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Distinct hashes of each document."""
    first = np.unique(_keys(document, hashes), return_index=True)[1]
    return pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), ids.take(pa.array(document[first] + part.low))], ["hash", "id"])


def _anchor_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            _, document, _, anchors = _anchored(part, size)
            yield _pairs(batch.column(0), part, document, anchors)


def _window_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            _, document, hashes, anchors = _anchored(part, size)
            shared = np.isin(_keys(document, anchors), _listed(batch.column(2), part))
            yield _pairs(batch.column(0), part, document[shared], hashes[shared])


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Texts without the words of listed windows. A cut ends where the next kept word starts."""
    for batch in batches:
        for part in slices(batch.column(1)):
            at, document, hashes, _ = _anchored(part, size)
            hit = at[np.isin(_keys(document, hashes), _listed(batch.column(2), part))]
            edges = np.zeros(len(part.starts) + 1, dtype=np.int64)
            np.add.at(edges, hit, 1)
            np.add.at(edges, hit + size, -1)
            gone = np.cumsum(edges[:-1]) > 0
            texts = []
            for d in range(part.high - part.low):
                low, high = part.first[d], part.first[d + 1]
                start, end = part.offsets[d], part.offsets[d + 1]
                turn = low + np.flatnonzero(np.diff(gone[low:high], prepend=False, append=False))
                places = np.append(part.starts, len(part.data))[turn]
                if len(turn) and turn[-1] == high:
                    places[-1] = end
                bounds = [start, *places, end]
                texts.append(b"".join(part.data[a:b].tobytes() for a, b in zip(bounds[::2], bounds[1::2], strict=True)))
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[part.first])
            kept = pa.array([t.decode() for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.low, part.high - part.low), kept, pa.array(np.diff(part.first)), pa.array(removed)],
                                             ["id", "kept", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Every document without the passages of earlier ones: ``id_col``, ``kept``, ``n_words`` and ``n_removed``.

    ``kept`` is the text with its own white space, and unchanged where nothing repeats. Windows are compared as they are in
    the input, not in what is left of it. A null text is an empty one. Rows that repeat an id are one document to each other,
    and a null id counts as the smallest.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    anchors = write_once(texts.mapInArrow(lambda b: _anchor_rows(b, window), "hash bigint, id bigint"), "anchors")
    earliest = lambda rows: rows.groupBy("hash").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    per_document = lambda rows: rows.groupBy("id").agg(F.collect_set("hash").alias("hashes"))
    shared = per_document(anchors.join(earliest(anchors), "hash"))
    windows = texts.join(shared, "id").select("id", "text", "hashes").mapInArrow(lambda b: _window_rows(b, window), "hash bigint, id bigint")
    repeated = per_document(windows.join(earliest(windows), "hash").where("id > least"))
    cut = texts.join(repeated, "id", "left").select("id", "text", "hashes").mapInArrow(
        lambda b: _cut(b, window), "id bigint, kept string, n_words bigint, n_removed bigint")
    return cut.select(F.nullif("id", F.lit(_NO_ID)).alias(id_col), "kept", "n_words", "n_removed")


def words_digest(text: Column) -> Column:
    """SHA-256 of a text's words, joined by single spaces."""
    return F.sha2(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")).cast("binary"), 256)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier document, and a digest of the rest."""
    return remove_repeats(read_documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", words_digest(F.col("kept")).alias("kept_sha256"))
