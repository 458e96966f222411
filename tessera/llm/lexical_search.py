"""Ranked lexical search: scores of many items against all documents as products of dense blocks.

Documents are read once to count the terms that any item has, and corpus statistics follow from these counts. Items are
dealt into tiles with a small vocabulary of their own. A tile of item terms times a tile of document impacts gives the
scores of all their pairs in one matrix product, of which only each item's best documents are kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.components import write_once
from tessera.llm.ranking import Ranking
from tessera.llm.words import read_documents, text_pieces

BEST = 20
#: Items of a tile, and documents of a tile.
TILE_ITEMS, TILE_DOCS = 64, 2048
#: Items are searched in blocks with at most about this many terms, which bounds what goes to every task.
BLOCK_TERMS = 1 << 20
#: Whole numbers up to here are exact in float64.
EXACT = 1 << 53
#: Slices into which an item's candidates are dealt before its final ranking.
SLICES = 64

#: Letters A to Z become small, other ASCII characters but digits and letters become spaces. Bytes of other letters stay.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def term_counts(text: bytes | None) -> Counter:
    """Occurrences of each term of a text. A term is a run of ASCII letters and digits and characters beyond ASCII."""
    counts: Counter = Counter()
    for piece in text_pieces(text or b""):
        counts.update(piece.translate(_TERM_BYTES).split())
    return counts


@dataclass
class Tile:
    """Some items: their own vocabulary, and slices of it with the number of times each item has each term.

    A slice names its places in ``terms``. The scores that it adds stay below ``EXACT``.
    """

    items: np.ndarray
    terms: np.ndarray
    slices: list[tuple[np.ndarray, np.ndarray]]


def cut_tile(items: list[int], counts: list[dict[int, int]], greatest: int) -> Tile:
    """Lay out items by their term numbers. ``greatest`` is the largest impact that a term can have."""
    terms = np.array(sorted({t for c in counts for t in c}), np.int64)
    at, most = {int(t): i for i, t in enumerate(terms)}, max(1, (EXACT - 1) // max(1, greatest))
    slices, columns, used = [], {}, np.zeros(len(items), np.int64)
    for term in at:
        left = np.array([c.get(term, 0) for c in counts], np.int64)
        while left.any():
            part = np.minimum(left, most)
            if (used + part > most).any():
                slices.append(columns)
                columns, used = {}, np.zeros(len(items), np.int64)
            columns[at[term]] = part
            used, left = used + part, left - part
    slices.append(columns)
    return Tile(np.array(items), terms, [(np.array(list(c), np.int64), np.array(list(c.values()), float).T) for c in slices if c])


def tile_scores(tile: Tile, row: np.ndarray, term: np.ndarray, impact: np.ndarray, rows: int) -> np.ndarray:
    """Exact scores of a tile's items (rows) for a tile of documents (columns) given by its non-zero impacts."""
    place = np.searchsorted(tile.terms, term)
    place[place == len(tile.terms)] = 0
    own = tile.terms[place] == term
    dense = np.zeros((len(tile.terms), rows))
    dense[place[own], row[own]] = impact[own]
    total = np.zeros((len(tile.items), rows), np.int64)
    for places, repeats in tile.slices:
        total += (repeats @ dense[places]).astype(np.int64)
    return total


def _count_known(batches: Iterator[pa.RecordBatch], known: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Id and number of terms of each document that has any, and the counts of the terms in ``known``."""
    for batch in batches:
        for low in range(0, batch.num_rows, TILE_DOCS):
            keep, sizes, ends, terms, times = [], [], [0], [], []
            for at, text in enumerate(batch.column(1).slice(low, TILE_DOCS), low):
                counts = term_counts(text.as_py())
                if counts:
                    found = counts.keys() & known.keys()
                    terms += [known[t] for t in found]
                    times += [counts[t] for t in found]
                    keep.append(at)
                    sizes.append(counts.total())
                    ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind)) for values, kind in ((terms, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keep, pa.int64())), pa.array(sizes, pa.int64()), *lists],
                                             ["id", "size", "terms", "times"])


def _rank_tiles(batches: Iterator[pa.RecordBatch], tiles: list[Tile], weights: np.ndarray, docs: int, total: int, best: int) -> Iterator[pa.RecordBatch]:
    rankings = {int(item): Ranking(best) for tile in tiles for item in tile.items}
    for whole in batches:
        for low in range(0, whole.num_rows, TILE_DOCS):
            batch = whole.slice(low, TILE_DOCS)
            ids = batch.column(0).to_numpy()
            length = np.array([75 + 25 * n * docs // total for n in batch.column(1).to_pylist()], np.int64)
            row = np.repeat(np.arange(len(ids)), np.diff(batch.column(2).offsets.to_numpy()))
            term, times = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[row]))
            for tile in tiles:
                for item, scores in zip(tile.items, tile_scores(tile, row, term, impact, len(ids)), strict=True):
                    rankings[int(item)].add(scores, ids)
    found = [(item, r) for item, r in rankings.items() if len(r.ids)]
    if found:
        yield pa.RecordBatch.from_arrays([np.repeat([i for i, _ in found], [len(r.ids) for _, r in found]),
                                          np.concatenate([r.ids for _, r in found]), np.concatenate([r.scores for _, r in found])],
                                         ["item", "id", "score"])


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, dict[bytes, int]]]]:
    """Items with their terms in blocks of bounded size; the next block is fetched when the one before it is done."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["item"], dict(zip(map(bytes, row["terms"]), row["times"], strict=True))))
        size += len(row["terms"])
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [term_counts(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([list(c) for c in counts], pa.list_(pa.binary())),
                                          pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))], ["item", "terms", "times"])


def _search_block(texts: DataFrame, block: list[tuple[int, dict[bytes, int]]], best: int) -> DataFrame | None:
    known = {term: i for i, term in enumerate(sorted({t for _, terms in block for t in terms}))}
    shared = texts.sparkSession.sparkContext.broadcast(known)
    counted = write_once(texts.mapInArrow(lambda batches: _count_known(batches, shared.value),
                                          "id bigint, size bigint, terms array<int>, times array<bigint>"), "term_counts")
    docs, total = counted.agg(F.count(F.lit(1)), F.sum("size")).first()
    if not docs:
        return None
    weights = np.zeros(len(known), np.int64)
    for term, having in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row for each item term
        weights[term] = math.floor(1000 * math.log((2 * docs + 2) / (2 * having + 1)))
    numbered = [(item, {known[t]: n for t, n in terms.items()}) for item, terms in block if terms]
    tiles = [cut_tile(*zip(*numbered[i:i + TILE_ITEMS], strict=True), int(weights.max()) * 1_000_000) for i in range(0, len(numbered), TILE_ITEMS)]
    laid = texts.sparkSession.sparkContext.broadcast((tiles, weights))
    return counted.where("id is not null").mapInArrow(lambda batches: _rank_tiles(batches, *laid.value, docs, total, best), "item bigint, id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``best`` documents for every item with a score above 0: ``item_col``, ``rank`` (from 1), ``id_col``, ``score``.

    A term weighs more the fewer documents have it, and counts less the longer the document is; an item's repeated terms
    count each time. Scores are whole numbers. Equal ones go to the smaller id. A null text has no terms. Repeated item
    rows are read once; an id with several texts gets a ranking for each text. Repeated documents are ranked one
    by one. Documents without an id count in the statistics but are never returned. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    listed = items.select(F.col(item_col).alias("item_id"), F.col(text_col).cast("binary").alias("text")).distinct()
    listed = write_once(listed.withColumn("item", F.monotonically_increasing_id()), "items")
    counted = write_once(listed.select("item", "text").mapInArrow(_item_terms, "item bigint, terms array<binary>, times array<bigint>"), "item_terms")
    ranked = texts.sparkSession.createDataFrame([], "item bigint, id bigint, score bigint")
    for block in _blocks(counted):
        found = _search_block(texts, block, best)
        ranked = ranked if found is None else ranked.union(write_once(found, "ranked"))
    order = [F.desc("score"), F.asc("id")]
    for keys in (["item", F.pmod(F.xxhash64("id", "score"), F.lit(SLICES))], ["item"]):  # no task ranks all candidates of an item at once
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return ranked.join(listed.select("item", "item_id"), "item").select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
