"""Near duplicates by SimHash fingerprints, found through deletion variants.

A fingerprint of 64 bits is cut into two halves. Two fingerprints that differ in at most three bits differ in at most one
bit of one half, so they agree on that half once the right bit is left out. Every half is therefore indexed whole and
with each of its bits left out, equal entries are joined, and the fingerprints that meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.components import connected_components, join_counted, write_once
from tessera.llm.words import read_documents, text_pieces

BITS = 64
SHINGLE_WORDS = 3
#: Most bits in which linked fingerprints differ. The halves find all such pairs up to this distance.
DISTANCE = 3
SEED = 42
#: Larger buckets are cut further, by the quarters of the other half.
BUCKET = 4096


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """XXH64 of each run of ``size`` lower-cased words, joined by one space; of all words where there are fewer."""
    words, full = [], False
    for piece in text_pieces(text):
        words += piece.lower().split()  # of bytes, both know ASCII only
        if len(words) >= size:
            full = True
            runs = zip(*(words[i:] for i in range(size)))
            yield np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], np.uint64)
            words = words[len(words) - size + 1:]
    if words and not full:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half of the shingle hashes, as a signed number; 0 without words."""
    ones, total = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes(text or b"", size):
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def _segment_entries(low: int, width: int) -> list[Column]:
    """Index entries of the bits from ``low`` on: whole, and with each bit left out.

    ``side`` is the bit that was left out. Only fingerprints on different sides of an entry are worth comparing, as those
    on the same side also meet in the whole segment.
    """
    value = F.col("print")
    segment = F.shiftrightunsigned(value, low).bitwiseAND((1 << width) - 1)
    whole = F.struct(F.lit(low * BITS + width).alias("place"), segment.alias("rest"), value.alias("side"))
    return [whole] + [F.struct(F.lit(low * BITS + i).alias("place"), segment.bitwiseAND(((1 << width) - 1) ^ (1 << i)).alias("rest"),
                               F.shiftrightunsigned(value, low + i).bitwiseAND(1).alias("side")) for i in range(width)]


def _meeting(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Entries in buckets with fingerprints on two sides, with the ``size`` of their bucket.

    Each fingerprint has dozens of entries, which Spark's estimate from the size of the file leaves out. Without the hint it
    would take all of them for a small table and broadcast it.
    """
    sizes = entries.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"), F.min("side").alias("a"), F.max("side").alias("b")).where("a < b")
    return entries.join(sizes.select(*keys, "size").hint("merge"), keys)


def _shared(entries: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Entries in buckets with fingerprints on two sides: those of small buckets, and those of large ones."""
    met = write_once(_meeting(entries, keys), "buckets")
    return met.where(F.col("size") <= BUCKET), met.where(F.col("size") > BUCKET)


def _link(frames: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Of each bucket, every fingerprint with the first one that it hangs together with over links inside the bucket."""
    for frame in frames:
        prints, roots = [], []
        for bucket in frame["prints"]:
            group, bits = np.arange(len(bucket)), bucket.view(np.uint64)  # bits of signed numbers are counted without the sign
            for one in bits:
                near = np.unique(group[np.bitwise_count(bits ^ one) <= distance])
                if len(near) > 1:
                    group[np.isin(group, near)] = near[0]
            linked = group != np.arange(len(bucket))
            prints.append(bucket[linked])
            roots.append(bucket[group[linked]])
        if prints:
            yield pd.DataFrame({"print": np.concatenate(prints), "root": np.concatenate(roots)})


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``print``, ``root`` that connect all distinct fingerprints at ``DISTANCE`` bits or fewer.

    A bucket agrees on 31 bits or more. One with over ``BUCKET`` fingerprints is cut again: the other half differs in three
    bits at most, so one of its quarters differs in one at most. What meets then agrees on 46 bits, and no bucket can
    hold more than the 2^18 fingerprints that the open bits allow.
    """
    half, quarter = BITS // 2, BITS // 4
    entries = prints.select("print", F.inline(F.array(*_segment_entries(0, half), *_segment_entries(half, half))))
    small, large = _shared(entries, ["place", "rest"])
    low_half = F.array(*_segment_entries(0, quarter), *_segment_entries(quarter, quarter))
    high_half = F.array(*_segment_entries(half, quarter), *_segment_entries(half + quarter, quarter))
    other = F.when(F.col("place") < half * BITS, high_half).otherwise(low_half)
    cut = large.select("print", F.col("place").alias("place_1"), F.col("rest").alias("rest_1"), F.inline(other))
    keys = ["place_1", "rest_1", "place", "rest"]
    again, dense = _shared(cut, keys)
    buckets = (small.groupBy("place", "rest").agg(F.collect_list("print").alias("prints")).select("prints")
               .union(again.union(dense).groupBy(*keys).agg(F.collect_list("print").alias("prints")).select("prints")))
    return buckets.mapInPandas(lambda frames: _link(frames, DISTANCE), "print bigint, root bigint")


def _print_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = pa.array([fingerprint(text.as_py(), size) for text in batch.column(1)], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["id", "print"])


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and group of near duplicates of every row: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``.

    Rows whose fingerprints differ in at most three bits are linked, and ``component_id`` is the smallest id reachable over
    links. Only A to Z are lower-cased. A null text, or one without words, has fingerprint zero and is linked like any other.
    Every row comes out once, repeated ones too. A row without an id joins its group but never names it; the
    ``component_id`` of a group without any id is null. Ids are whole numbers. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    printed = write_once(texts.mapInArrow(lambda batches: _print_rows(batches, shingle_words), "id bigint, print bigint"), "prints")
    distinct = write_once(printed.groupBy("print").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct_prints")
    links = write_once(linked_fingerprints(distinct.select("print")), "links")
    groups = connected_components(links, "print", "root").withColumnRenamed("node", "print")
    rooted = distinct.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    known = rooted.join(named, "root").select("print", "copies", "component_id")
    return join_counted(printed, known, "print", "copies").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), BITS // 4, "0")).alias("fingerprint"), "component_id")


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash_groups(read_documents(spark, data_dir))
