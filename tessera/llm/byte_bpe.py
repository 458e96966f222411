"""Byte-level BPE encoding by forced boundaries, and decoding.

BPE merges two neighbouring bytes only into a token of the vocabulary. A pair of bytes that occurs inside no token
therefore always has a token boundary between its bytes. ``ByteBpe`` cuts texts at such pairs, encodes each
distinct fragment once and concatenates the ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.words import read_documents

#: How the vocabulary's training split texts before merging, as its tokenizer file states it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Contractions that the pattern splits off.
CONTRACTIONS = [b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"]
#: Whether a character is white space to the pattern, up to the last such character and one beyond.
WHITE = np.array([chr(c).isspace() and not 0x1C <= c <= 0x1F for c in range(0x3002)])
#: Distinct fragments that a worker remembers; beyond it the memory starts anew.
REMEMBERED = 200_000
#: Characters searched for boundaries at a time, which bounds the scratch arrays for texts of any length.
STRETCH = 1 << 14
VOCABULARY = "byte_bpe_50k.json"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and its byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one byte-level vocabulary, given as the text of its tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        symbols = byte_symbols()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(map(symbols.__getitem__, token)): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.core = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = set(special)
        self.tokens = np.empty(max(max(ranks.values()), *special.values(), 0) + 1, dtype=object)
        self.tokens[:] = b""
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.tokens[i] = token
        self.lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)
        self.joined = np.zeros((256, 256), dtype=bool)
        for token in [*self.tokens, *CONTRACTIONS]:
            self.joined[list(token[:-1]), list(token[1:])] = True
        self.joined[:, ord("'")] = True  # after other marks an apostrophe starts no contraction, at the start of a fragment it does
        self.known: dict[str, bytes] = {}

    def _boundaries(self, text: str) -> np.ndarray:
        """Certain boundaries inside a text: each part splits and merges on its own as in the text.

        They lie before white space, and between characters whose neighbouring bytes no token holds. Runs of white space
        lend their last character to what follows, so they aren't cut from it.
        """
        points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        white = WHITE[np.minimum(points, len(WHITE) - 1)]
        first, last = points, points
        if not text.isascii():
            first = np.select([points < 0x80, points < 0x800, points < 0x10000],
                              [points, 0xC0 | points >> 6, 0xE0 | points >> 12], 0xF0 | points >> 18)
            last = np.where(points < 0x80, points, 0x80 | points & 0x3F)
        apart = ~self.joined[last[:-1], first[1:]]
        return np.flatnonzero(np.where(white[1:], apart | ~white[:-1], apart & ~white[:-1])) + 1

    def fragments(self, text: str) -> list[str]:
        """The text in parts, from one certain boundary to the next."""
        ends = [at + cut for at in range(0, len(text), STRETCH) for cut in self._boundaries(text[at:at + STRETCH + 1]).tolist()]
        ends.append(len(text))
        return [text[a:b] for a, b in zip([0, *ends], ends)]

    def _remember(self, fragment: str) -> bytes:
        ids = np.array(self.core.encode(fragment, allowed_special=self.special), dtype="<i4").tobytes()
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if len(fragment) <= 64:
            self.known[fragment] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        known, learn = self.known.get, self._remember
        return np.frombuffer(b"".join([known(f) or learn(f) for f in self.fragments(text or "")]), dtype="<i4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self.tokens[ids]).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def shared_codec(definition: str) -> ByteBpe:
    """One codec for each vocabulary and Python worker, kept between tasks."""
    return ByteBpe(definition)


def vocabulary_text(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A tokenizer file's text, read where the job is defined, so that executors need no such file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def id_lists(found: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.empty(0, np.int32), pa.int32()))


def _portions(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``ids``. A null text has the ids of an empty one: none.

    Special tokens written out in a text get their own id. Rows are independent: repeated ones repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        codec = shared_codec(shared.value)
        for batch in batches:
            for part in _portions(batch):
                ids = [codec.encode(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), id_lists(ids)], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids spell. Bytes that form no character become U+FFFD; null stays null."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        codec = shared_codec(shared.value)
        return column.map(lambda ids: None if ids is None else codec.decode(ids))

    return encoded.withColumn("decoded", text(ids_col))


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ",").cast("binary"), 256)


def document_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = vocabulary_text(tokenizer_dir)
    coded = decode(encode(read_documents(spark, data_dir), vocabulary), vocabulary)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), ids_digest(F.col("ids")).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
