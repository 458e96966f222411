"""Pack tokenised documents into training sequences of a fixed window.

A partition's documents are packed in groups of bounded size. A group's length histogram is matched by repeating
shallow combinations of lengths that fill a window exactly: non-negative least squares finds how often. The
repeat counts are rounded down, and what is left over is packed greedily, cut where a window ends. Only the last
sequence of a group can be short.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from tessera.llm.byte_bpe import REMEMBERED, byte_symbols, id_lists, vocabulary_text
from tessera.llm.words import read_documents

WINDOW = 2048
END_ID = 1
#: Tokens that are packed together; at four bytes each they bound a task's memory.
GROUP_TOKENS = 1 << 22
#: Most pieces of one length in a combination, besides the piece that fills the rest.
REPEATS = 8
VOCABULARY = "word_bpe_49k.json"
#: How this vocabulary splits lower-case text before merging, as its tokenizer file states it.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|[^\s\w]+|_+")


class WordBpe:
    """Token ids of whole texts for a BPE vocabulary that marks word ends and drops white space.

    Every distinct word is encoded once. Words of plain Latin letters, digits and ASCII signs go through a fast
    encoder with the same merges; all others go through the tokenizer itself.
    """

    plain = re.compile(r"[a-zA-Z0-9!-/:-@\[-^`{-~À-ÖØ-öø-ÿ]+").fullmatch

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        symbols, suffix = byte_symbols(), parsed["model"]["end_of_word_suffix"]
        special = {t["content"] for t in parsed["added_tokens"]}
        # The end mark becomes a zero byte, which no plain word holds.
        ranks = {bytes(map(symbols.__getitem__, t.removesuffix(suffix))) + b"\0" * t.endswith(suffix): i
                 for t, i in parsed["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("word-bpe", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_str(definition)
        self.exact.no_truncation()
        self.exact.no_padding()
        self.known: dict[bytes, bytes] = {}

    def _remember(self, word: bytes) -> bytes:
        text = word.decode()
        if self.plain(text) and "<|" not in text:
            ids = self.fast.encode_ordinary("\0".join(PIECES.findall(text.lower())) + "\0")
        else:
            ids = self.exact.encode(text, add_special_tokens=False).ids
        coded = np.array(ids, dtype="<u4").tobytes()
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if len(word) <= 64:
            self.known[word] = coded
        return coded

    def encode(self, text: str | None) -> np.ndarray:
        known, learn = self.known, self._remember
        return np.frombuffer(b"".join([known[w] if w in known else learn(w) for w in (text or "").encode().split()]), "<u4")


@lru_cache(maxsize=2)
def shared_encoder(definition: str) -> WordBpe:
    return WordBpe(definition)


def combinations(window: int, present: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Combinations of present lengths that fill the window: ``times`` pieces of ``length`` and one of ``rest``."""
    length = np.concatenate([present] * REPEATS)
    times = np.repeat(np.arange(1, REPEATS + 1), len(present))
    rest = window - length * times
    fits = (rest > 0) & np.isin(rest, present) & ((times > 1) | (length <= rest))
    return length[fits], times[fits], rest[fits]


def repeat_counts(histogram: np.ndarray, length: np.ndarray, times: np.ndarray, rest: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Non-negative least squares: how often to repeat each combination so that its pieces match the histogram.

    Multiplicative updates keep all counts non-negative. The result is scaled to what the histogram holds, then
    rounded down.
    """
    def used(x):
        size = len(histogram)
        return np.bincount(length, x * times, size) + np.bincount(rest, x, size)

    pull = histogram[length] * times + histogram[rest]
    x = pull / (times + 1.0) ** 2
    for _ in range(rounds):
        now = used(x)
        x *= pull / np.maximum(now[length] * times + now[rest], 1e-9)
    spare = np.minimum(1, histogram / np.maximum(used(x), 1e-9))
    return np.floor(x * np.minimum(spare[length], spare[rest]) + 1e-9).astype(np.int64)


def positions(lengths: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Start of each piece in the group's row of sequences; sequence ``i`` covers ``i * window`` onwards.

    ``lengths`` lie between 1 and ``window``. Pieces follow each other without gaps; those that the greedy step
    places may run over the end of a sequence and are to be cut there.
    """
    out = np.empty(len(lengths), dtype=np.int64)
    order = np.argsort(lengths, kind="stable")
    histogram = np.bincount(lengths, minlength=window + 1)
    low = np.concatenate([[0], np.cumsum(histogram)])
    end, filled = low[1:], low[:-1].copy()

    def place(length: int, count: int, start: int, stride: int) -> None:
        out[order[filled[length]:filled[length] + count]] = start + stride * np.arange(count)
        filled[length] += count

    place(window, histogram[window], 0, window)
    sequence = int(histogram[window])
    shorter = histogram.copy()
    shorter[window] = 0
    length, times, rest = combinations(window, np.flatnonzero(shorter))
    counts = repeat_counts(shorter.astype(float), length, times, rest) if len(length) else np.empty(0, np.int64)
    for i in np.flatnonzero(counts):
        for k in range(times[i]):
            place(length[i], counts[i], sequence * window + k * int(length[i]), window)
        place(rest[i], counts[i], sequence * window + int(times[i] * length[i]), window)
        sequence += int(counts[i])
    at = sequence * window
    for size in np.flatnonzero(end > filled)[::-1]:
        count = int(end[size] - filled[size])
        place(size, count, at, int(size))
        at += count * int(size)
    return out


def _pack_group(group: list[tuple[object, np.ndarray]], window: int) -> dict[str, list]:
    """Pieces of a group's documents: document, start and ids of each, its sequence (from 0) and offset there."""
    document, start, length = [], [], []
    for d, (_, ids) in enumerate(group):
        cuts = range(0, len(ids), window)
        document += [d] * len(cuts)
        start += cuts
        length += [min(window, len(ids) - c) for c in cuts]
    place = positions(np.array(length, dtype=np.int64), window)
    out: dict[str, list] = {"id": [], "start": [], "doc_tokens": [], "sequence": [], "offset": [], "ids": []}
    for d, s, n, at in zip(document, start, length, place.tolist(), strict=True):
        key, ids = group[d]
        while n:
            part = min(n, window - at % window)
            for name, value in zip(out, (key, s, len(ids), at // window, at % window, ids[s:s + part]), strict=True):
                out[name].append(value)
            s, n, at = s + part, n - part, at + part
    return out


def _groups(batches: Iterator[pa.RecordBatch], encode, end_id: int) -> Iterator[list[tuple[object, np.ndarray]]]:
    group, tokens = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                ids = np.append(encode(text), np.uint32(end_id)).astype(np.int32)
                group.append((key, ids))
                tokens += len(ids)
                if tokens >= GROUP_TOKENS:
                    yield group
                    group, tokens = [], 0
    if group:
        yield group


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of at most ``window`` tokens.

    Returns ``id_col``, ``start`` (tokens of the document before the piece), ``ids``, ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset``. Every document ends with ``end_id``, so a null or empty text is one token. Repeated
    rows are packed each on its own; an empty table gives no pieces. Sequence ids are unique, not consecutive.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        encode = shared_encoder(shared.value).encode
        sequence = TaskContext.get().partitionId() << 36
        for group in _groups(batches, encode, end_id):
            found = _pack_group(group, window)
            last = sequence + max(found["sequence"]) + 1
            for at in range(0, len(found["id"]), 2048):
                part = {k: v[at:at + 2048] for k, v in found.items()}
                numbers = [pa.array(part[k], pa.int64()) for k in ("start", "doc_tokens")]
                places = [pa.array(np.array(part["sequence"]) + sequence), pa.array(part["offset"], pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(part["id"], key_type), *numbers, *places, id_lists(part["ids"])],
                                                 ["id", "start", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence = last

    kind = docs.schema[id_col].dataType
    key_type = to_arrow_type(kind)
    schema = f"id {kind.simpleString()}, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids array<int>"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def ids_checksum(ids: str) -> Column:
    """CRC-32 of ids written as little-endian unsigned 32-bit numbers."""
    @F.pandas_udf("bigint")
    def checksum(column: pd.Series) -> pd.Series:
        return column.map(lambda x: zlib.crc32(np.asarray(x, dtype="<u4").tobytes()))

    return checksum(ids)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read_documents(spark, data_dir), vocabulary_text(tokenizer_dir, VOCABULARY))
    return pieces.select("doc_id", "start", F.size("ids").cast("bigint").alias("length"), ids_checksum("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
