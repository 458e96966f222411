"""Vectorised word splitting and hashing of whole Arrow text columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Hashes are 64 bits wide and depend on the bytes alone, so every worker computes the same ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Texts are hashed in slices of about this many bytes, which bounds the scratch arrays.
SLICE_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def read_documents(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def text_pieces(text: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """Consecutive pieces of a text of about ``size`` bytes, cut before white space only."""
    low = 0
    while low < len(text):
        cut = _SPACE.search(text, low + size)
        high = cut.start() if cut else len(text)
        yield text[low:high]
        low = high


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _power_table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, np.uint64(b), dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    return _power_table(base, 1 << max(20, int(n).bit_length()))


def span_sums(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums and inverse powers from which the hash of any span is one subtraction away."""
    up, down = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return sums, down


class Slice:
    """Words of consecutive documents ``low`` to ``high`` of one Arrow batch.

    ``starts`` and ``ends`` are byte positions in ``data``; document ``i`` has words ``first[i]`` to
    ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, low: int, high: int):
        self.low, self.high, self.data, self.offsets = low, high, data, offsets
        solid = ~WHITE[data]
        before = np.zeros(len(data) + 1, dtype=bool)
        before[1:] = solid
        before[offsets] = False
        after = np.zeros(len(data) + 1, dtype=bool)
        after[:-1] = solid
        after[offsets] = False
        self.solid = solid
        self.starts = np.flatnonzero(solid & ~before[:-1])
        self.ends = np.flatnonzero(solid & ~after[1:]) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.sums, self.down = span_sums(data.astype(np.uint64) + np.uint64(1), _BYTE_BASE)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def owners(self, size: int = 1) -> np.ndarray:
        """Document (from 0) in which each ``size``-word window starts, -1 where it leaves the document."""
        counts = np.diff(self.first)
        doc = np.repeat(np.arange(len(counts)), counts)[:max(0, len(self.starts) - size + 1)]
        inside = np.arange(len(doc)) + size <= self.first[1:][doc]
        return np.where(inside, doc, -1)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, by start position."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    sums, down = span_sums(words, _WORD_BASE)
    return mix((sums[size:] - sums[:-size]) * down[:len(words) - size + 1] + np.uint64(size))


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        out = np.minimum(out[:-step], out[step:])
        width += step
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null counts as empty."""
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(filled):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), offsets


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Split a text column into slices of whole documents, about ``size`` bytes each."""
    data, offsets = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        start = offsets[low]
        yield Slice(data[start:offsets[high]], offsets[low:high + 1] - start, low, high)
        low = high
