"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the whole text does. Here a document is encoded once, the
character span of each token is joined to the spans of the sections, and every token is counted once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.byte_bpe import shared_codec, vocabulary_text
from tessera.llm.words import read_documents

#: Takes a text, returns the first and past-the-end characters of its sections, in order and without overlap.
Sections = Callable[[str], tuple[np.ndarray, np.ndarray]]


def lines(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lines that are not empty, without their line feeds."""
    sizes = np.array([len(x) for x in text.split("\n")], dtype=np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    return starts[sizes > 0], (starts + sizes)[sizes > 0]


def token_spans(text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters that each token touches, from the byte lengths of a text's tokens."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum(lengths)
    return character[ends - lengths], character[ends - 1] + 1


def attribute(first: np.ndarray, last: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Section of every token, -1 for a token outside all sections.

    A token across a boundary goes to the section that holds most of its characters, the earlier one on a tie.
    """
    low = np.searchsorted(last, starts, side="right")
    high = np.maximum(low, np.searchsorted(first, ends, side="left"))
    section = np.repeat(np.arange(len(starts)), high - low)
    token = np.arange(len(section)) + np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low)
    shared = np.minimum(last[token], ends[section]) - np.maximum(first[token], starts[section])
    order = np.lexsort((section, -shared, token))
    token, section = token[order], section[order]
    best = np.ones(len(token), dtype=bool)
    best[1:] = token[1:] != token[:-1]
    owner = np.full(len(first), -1)
    owner[token[best]] = section[best]
    return owner


def section_tokens(docs: DataFrame, vocabulary: str, sections: Sections = lines, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document and section: ``id_col``, ``section`` (from 0), ``start``, ``end`` and ``n_tokens``.

    ``section`` is -1 for the tokens outside all sections, with null ``start`` and ``end``, so that a document's rows add
    up to its token count. That row is always there, also for a null or empty text, which has no other. Repeated rows
    count each on its own; other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, found = [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    text = text or ""
                    starts, ends = sections(text)
                    owner = attribute(*token_spans(text, codec.lengths[codec.encode(text)]), starts, ends) if text else np.empty(0, int)
                    counts = np.bincount(owner + 1, minlength=len(starts) + 1)
                    rows += [i] * len(counts)
                    found.append(np.stack([np.arange(-1, len(starts)), np.append(-1, starts), np.append(-1, ends), counts]))
                section, start, end, count = np.concatenate(found, axis=1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(section), pa.array(start, mask=section < 0),
                     pa.array(end, mask=section < 0), pa.array(count)], ["id", "section", "start", "end", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"id {kind}, section bigint, start bigint, end bigint, n_tokens bigint").withColumnRenamed("id", id_col)


def document_line_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document, as the tokenizer sees them in the whole text."""
    return section_tokens(read_documents(spark, data_dir), vocabulary_text(tokenizer_dir))
