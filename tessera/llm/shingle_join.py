"""Near-duplicate join on word shingles: an LSH forest of MinHash signatures, then exact Jaccard similarity.

Each document's signature is cut into several label sequences, one per tree. A tree is the prefix trie of its
labels: documents that share a node agree on a prefix. ``prefix_length`` starts at full labels and shortens the
prefix until pairs at the threshold share a node with the target probability. Documents that share a node
are candidates. Candidates that hang together are compared exactly, in blocks: a small component as a whole, a large
one node by node, so that pages of one template, which hang together by chance, aren't all compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.components import connected_components, ids_are_unique, numbered, write_once
from tessera.llm.words import mix, read_documents, slices, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 12
RECALL = 0.998
#: Documents and shingles of a block; two blocks are compared at a time. A component of more blocks than there are trees is
#: compared node by node, which then sends each document to fewer places.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1 << 20


def prefix_length(similarity: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """Longest label prefix at which pairs of this similarity share a node of some tree often enough."""
    length = depth
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def document_shingles(part, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a slice's documents, ordered by document: (document, hash).

    A text with fewer words than a shingle has one shingle of all its words; one without words has none.
    """
    words = part.word_hashes()
    owner = part.owners(size)
    full = np.flatnonzero(owner >= 0)
    hashes, owner = window_hashes(words, size)[full], owner[full]
    count = np.diff(part.first)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = [window_hashes(words[part.first[d]:part.first[d + 1]], count[d])[0] for d in short]
        hashes, owner = np.append(hashes, np.array(whole, np.uint64)), np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], hashes[new]


def _sign(batches: Iterator[pa.RecordBatch], size: int, trees: int, length: int) -> Iterator[pa.RecordBatch]:
    """Row id, 128-bit hash of the shingle set, its size, and the trie node of each tree."""
    seeds = mix(np.arange(1, 2 * trees * length + 1, dtype=np.uint64)).reshape(2, trees, length)
    for batch in batches:
        for part in slices(batch.column(1)):
            owner, hashes = document_shingles(part, size)
            docs, starts = np.unique(owner, return_index=True)
            if not len(docs):
                continue
            nodes = np.empty((len(docs), trees), dtype=np.uint64)
            for t in range(trees):
                node = np.full(len(docs), t, dtype=np.uint64)
                for k in range(length):
                    least = np.minimum.reduceat(hashes * (seeds[0, t, k] | np.uint64(1)) + seeds[1, t, k], starts)
                    node = mix(node ^ least)
                nodes[:, t] = node
            sets = [np.add.reduceat(mix(hashes ^ np.uint64(salt)), starts).view(np.int64) for salt in (1, 2)]
            sizes = np.diff(np.append(starts, len(owner)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, nodes.size + 1, trees, dtype=np.int32)),
                                             pa.array(nodes.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(docs + part.low)), *map(pa.array, sets), pa.array(sizes.astype(np.int64)), lists],
                ["id", "set_a", "set_b", "size", "nodes"])


def _shingle_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            owner, hashes = document_shingles(part, size)
            ends = np.searchsorted(owner, np.arange(part.high - part.low + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).slice(part.low, part.high - part.low) for i in (0, 2, 3, 4)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))],
                ["id", "copies", "nodes", "groups", "shingles"])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets.

    Elements that occur in the same sets are counted as one column with a weight, so near copies need few columns.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    pattern = np.zeros(element.max() + 1, dtype=np.uint64)
    np.add.at(pattern, element, mix(owner.astype(np.uint64) + np.uint64(1)))
    _, first, column, weight = np.unique(pattern, return_index=True, return_inverse=True, return_counts=True)
    keep = np.zeros(len(pattern), dtype=bool)
    keep[first] = True
    chosen = keep[element]
    rows, columns = owner[chosen], column[element[chosen]]
    total, step = np.zeros((len(sets), len(sets)), dtype=np.float32), 4096
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for low in range(0, len(weight), step):
        a, b = np.searchsorted(columns, [low, low + step])
        dense = np.zeros((len(sets), min(step, len(weight) - low)), dtype=np.float32)
        dense[rows[a:b], columns[a:b] - low] = 1
        total += (dense * weight[low:low + step].astype(np.float32)) @ dense.T
    return total


def _compare(frame: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of one pair of blocks: per document how many it has, and the smallest document linked to it here.

    Documents that share nodes of several trees are linked in the first of these only.
    """
    ids, copies, block = frame["id"].to_numpy(), frame["copies"].to_numpy(), frame["block"].to_numpy()
    size = frame["shingles"].map(len).to_numpy()
    common = _overlaps(list(frame["shingles"]))
    linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    if frame["low"].iloc[0] != frame["high"].iloc[0]:
        linked &= block[:, None] != block[None, :]
    if frame["tree"].iloc[0] > 0:
        for node in np.stack(frame["nodes"]).T[:frame["tree"].iloc[0]]:
            linked &= node[:, None] != node[None, :]
    root = np.arange(len(ids))[np.argsort(np.argsort(ids))] if len(ids) > 1 else np.zeros(1, int)
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1))
        if (least == root).all():
            break
        root = least
    out = pd.DataFrame({"id": ids, "links": linked @ copies, "near": np.sort(ids)[root]})
    return out[out["links"] > 0]


def _comparisons(sets: DataFrame) -> DataFrame:
    """Where to compare each candidate: ``first`` and up to one group for each tree, of ``key``, ``tree`` and ``blocks``.

    A group is a whole component (tree -1) or one node of a large component.
    """
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    member = sets.select(F.explode("nodes").alias("node"), "first")
    shared = member.groupBy("node").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most")
    components = connected_components(member.join(shared, "node").select("first", "least"), "first", "least")
    placed = sets.select("first", "size", "nodes").join(components.select(F.col("node").alias("first"), "root"), "first")
    placed = placed.join(placed.groupBy("root").agg(blocks), "root")

    whole = placed.where(F.col("blocks") <= TREES).select("first", F.col("root").alias("key"), F.lit(-1).alias("tree"), "blocks")
    split = placed.where(F.col("blocks") > TREES).select("first", "size", F.posexplode("nodes").alias("tree", "key"))
    nodes = split.groupBy("key", "tree").agg(blocks, F.count(F.lit(1)).alias("members")).where("members > 1")
    split = split.join(nodes, ["key", "tree"]).select("first", "key", "tree", "blocks")
    return whole.union(split).groupBy("first").agg(F.collect_list(F.struct("key", "tree", "blocks")).alias("groups"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group of near duplicates and number of links of every document.

    Returns ``id_col``, ``class_id`` (the smallest id reachable over links; the document's own without any),
    ``n_links`` (other documents whose shingle sets have at least ``similarity``) and ``n_copies`` (those of them
    with the very same shingles). Documents with equal shingle sets are compared once. A null text, or one without
    words, links to nothing. Ids are whole numbers. Rows that share an id, or have none, are documents of their own; a
    class in which no row has an id has a null ``class_id``. Other columns of ``docs`` are ignored.
    """
    given = docs.select(F.col(id_col).cast("bigint").alias("given"), F.col(text_col).alias("text"))
    unique = ids_are_unique(given, "given")
    given = given.withColumn("id", F.col("given")) if unique else numbered(given, "id", "given")
    texts = given.select("id", "text")
    length = prefix_length(similarity)
    signed = write_once(texts.mapInArrow(
        lambda b: _sign(b, shingle_words, TREES, length), "id bigint, set_a bigint, set_b bigint, size bigint, nodes array<bigint>"),
        "signatures")
    sets = signed.groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"),
                                                F.first("size").alias("size"), F.first("nodes").alias("nodes"))
    sets = write_once(sets, "sets")

    chosen = _comparisons(sets).join(sets.select("first", "copies", "nodes"), "first").select(
        F.col("first").alias("id"), "copies", "nodes", "groups")
    shingled = texts.join(chosen, "id").mapInArrow(
        lambda b: _shingle_rows(b, shingle_words),
        "id bigint, copies bigint, nodes array<bigint>, groups array<struct<key:bigint,tree:int,blocks:int>>, shingles array<bigint>")
    paired = (shingled.select("id", "copies", "nodes", "shingles", F.inline("groups"))
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "copies", F.when(F.col("tree") > 0, F.col("nodes")).alias("nodes"), "shingles", "key", "tree", "block",
                      F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    found = write_once(paired.groupBy("key", "tree", "low", "high").applyInPandas(
        lambda frame: _compare(frame, similarity), "id bigint, links bigint, near bigint"), "links")

    group = connected_components(found, "id", "near").select(F.col("node").alias("first"), F.col("root").alias("class"))
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    classes = sets.select("set_a", "set_b", "first", "copies").join(links, "first", "left").join(group, "first", "left")
    known = signed.select("id", "set_a", "set_b").join(classes, ["set_a", "set_b"])
    rows = given.select("id", "given").join(known, "id", "left").withColumn("class", F.coalesce("class", "first", "id"))
    if unique:
        rows = rows.withColumn("class_id", F.col("class"))
    else:
        rows = rows.join(given.select(F.col("id").alias("class"), F.col("given").alias("class_id")), "class")
    return rows.select(
        F.col("given").alias(id_col), "class_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce(F.col("copies") - 1, F.lit(0)).alias("n_copies"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every document, at five-word shingles and similarity 0.8."""
    return near_duplicates(read_documents(spark, data_dir))
