"""Nearest neighbours by cosine: a forest of random-projection trees, searched through one priority queue.

Every level of a tree projects vectors on a random direction and splits each node at its median. A query follows all trees
at once: the queue holds the sides it did not take, nearest first, whatever their tree. The leaves found so are compared
exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.llm.components import write_once
from tessera.llm.words import read_documents

TREES = 4
LEAF_ROWS = 512
#: Splits are fitted to this many vectors. Levels below ``FITTED`` split all their nodes at one common median.
SAMPLE, FITTED = 8192, 11
#: Share of the true neighbours within the sample that the search must find; it sets the number of leaves to visit.
RECALL, TRIALS = 0.97, 100
#: Queries that one task compares with a leaf; a leaf that more queries visit is sent to several tasks.
LEAF_QUERIES = 2048


@dataclass
class Forest:
    """``directions`` by tree and level; ``splits`` by tree and node of the fitted levels; ``medians`` by tree and level."""

    directions: np.ndarray
    splits: np.ndarray
    medians: np.ndarray
    visits: int = 1

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def split(self, tree: int, level: int, node: np.ndarray | int) -> np.ndarray | float:
        return self.splits[tree, node] if level < FITTED else self.medians[tree, level]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree, as one number for the tree and the path."""
        out = np.empty((len(vectors), len(self.directions)), dtype=np.int64)
        for tree, directions in enumerate(self.directions):
            node, at = np.ones(len(vectors), dtype=np.int64), vectors @ directions.T
            for level in range(self.depth):
                node = 2 * node + (at[:, level] > self.split(tree, level, node))
            out[:, tree] = node * len(self.directions) + tree
        return out

    def search(self, vector: np.ndarray) -> Iterator[int]:
        """Leaves of all trees, most promising first."""
        at = self.directions @ vector
        queue = [(0.0, tree, 0, 1) for tree in range(len(self.directions))]
        while queue:
            far, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                margin = float(at[tree, level] - self.split(tree, level, node))
                side = int(margin > 0)
                heapq.heappush(queue, (max(far, abs(margin)), tree, level + 1, 2 * node + 1 - side))
                level, node = level + 1, 2 * node + side
            yield node * len(self.directions) + tree


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit(sample: np.ndarray, rows: int, neighbours: int) -> Forest:
    """Fit a forest for ``rows`` vectors to a sample of them, and find how many leaves a query has to visit."""
    depth = max(0, int(np.ceil(np.log2(max(1, rows) / LEAF_ROWS))))
    trees = TREES if depth else 1
    rng = np.random.default_rng(23)
    directions = rng.normal(size=(trees, depth, sample.shape[1]))
    forest = Forest(directions, np.zeros((trees, 1 << min(depth, FITTED))), np.zeros((trees, depth)))
    for tree in range(trees):
        at, node = sample @ directions[tree].T, np.ones(len(sample), dtype=np.int64)
        for level in range(depth):
            forest.medians[tree, level] = np.median(at[:, level])
            if level < FITTED:
                for n in range(1 << level, 2 << level):
                    inside = at[node == n, level]
                    forest.splits[tree, n] = np.median(inside) if len(inside) > 3 else forest.medians[tree, level]
            node = 2 * node + (at[:, level] > forest.split(tree, level, node))
    own, needed = forest.leaves(sample), []
    for i in range(min(TRIALS, len(sample))):
        near = np.argsort(-(sample @ sample[i]), kind="stable")
        waiting = {int(j) for j in near[:neighbours + 1] if j != i}
        for visited, leaf in enumerate(forest.search(sample[i]), 1):
            found = {j for j in waiting if leaf in own[j]}
            needed += [visited] * len(found)
            waiting -= found
            if not waiting:
                break
    forest.visits = int(np.quantile(needed, RECALL, method="higher")) if needed else trees
    return forest


def _rank(members: pd.DataFrame, probes: pd.DataFrame, most: int) -> pd.DataFrame:
    """Best members of one leaf for each query that visits it, with the exact cosine of the original vectors."""
    if members.empty or probes.empty:
        return pd.DataFrame({"key": [], "ids": [], "scores": []})
    a, b = np.stack(probes["vector"]), np.stack(members["vector"])
    size_a, size_b = np.sqrt((a * a).sum(axis=1)), np.sqrt((b * b).sum(axis=1))
    rough = (a / size_a[:, None]) @ (b / size_b[:, None]).T
    least = np.partition(rough, -min(most, len(b)), axis=1)[:, -min(most, len(b))] - 1e-9
    ids, scores = [], []
    for i in range(len(a)):
        near = np.flatnonzero(rough[i] >= least[i])
        exact = (b[near] * a[i]).sum(axis=1) / (size_a[i] * size_b[near])
        rows = sorted((-s, int(x)) for s, j in zip(exact, near, strict=True) for x in members["copies"].iat[j])[:most]
        ids.append([x for _, x in rows])
        scores.append([-s for s, _ in rows])
    return pd.DataFrame({"key": probes["key"].to_numpy(), "ids": ids, "scores": scores})


def _merge(found: pd.DataFrame, most: int) -> pd.DataFrame:
    best = {int(x): float(s) for ids, scores in zip(found["ids"], found["scores"], strict=True) for x, s in zip(ids, scores, strict=True)}
    rows = sorted(best.items(), key=lambda r: (-r[1], r[0]))[:most]
    return pd.DataFrame({"key": found["key"].iloc[:1], "ids": [[x for x, _ in rows]], "scores": [[s for _, s in rows]]})


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Nearest other rows of every query row: ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the cosine.

    Equal scores go to the smaller id. A vector that is null or zero, has a null or non-finite component or another length
    than most takes no part. Equal vectors are indexed once with their smallest ids: of more copies than neighbours are wanted,
    the others can never be among the nearest. Ids are whole numbers; of rows that share one, the one with the smallest vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    rows = rows.groupBy("id").agg(F.min(F.struct("vector", "is_query")).alias("row")).select("id", "row.*")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = f"query_id bigint, rank int, {id_col} bigint, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == common["size"])
    most = neighbours + 1  # one more, as a query can be its own nearest
    order = Window.partitionBy("vector").orderBy("id")
    distinct = write_once(rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).groupBy("vector").agg(
        F.min("id").alias("key"), F.sort_array(F.collect_list("id")).alias("copies")), "vectors")

    sample = distinct.orderBy(F.xxhash64("key")).limit(SAMPLE).select("vector").toPandas()["vector"]
    forest = fit(unit(np.stack(sample)), distinct.count(), neighbours)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = shared.value.leaves(unit(np.stack(frame["vector"]))) if len(frame) else np.empty((0, 1), np.int64)
            for leaf in found.T:
                yield frame.assign(leaf=leaf)[["leaf", "copies", "vector"]]

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [[leaf for _, leaf in zip(range(shared.value.visits), shared.value.search(unit(vector[None])[0]))] for vector in frame["vector"]]
            yield pd.DataFrame({"key": frame["key"], "leaves": found})

    queries = rows.where("is_query").select("id", "vector").join(distinct.select("vector", "key"), "vector").select("id", "key")
    wanted = distinct.join(queries.select("key").distinct(), "key").select("key", "vector")
    visits = write_once(wanted.mapInPandas(probe, "key bigint, leaves array<bigint>"), "visits").select("key", F.explode("leaves").alias("leaf"))
    blocks = visits.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / LEAF_QUERIES).cast("int").alias("blocks"))
    members = (distinct.select("copies", "vector").mapInPandas(place, "leaf bigint, copies array<bigint>, vector array<double>")
               .join(blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))
    probes = visits.join(blocks, "leaf").join(wanted, "key").select(
        "leaf", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int").alias("block"), "key", "vector")
    listed = "key bigint, ids array<bigint>, scores array<double>"
    ranked = (members.groupBy("leaf", "block").cogroup(probes.groupBy("leaf", "block")).applyInPandas(lambda m, p: _rank(m, p, most), listed)
              .groupBy("key").applyInPandas(lambda found: _merge(found, most), listed))
    pairs = F.filter(F.arrays_zip("ids", "scores"), lambda x: x["ids"] != F.col("id"))
    return queries.join(ranked, "key").select(F.col("id").alias("query_id"), F.posexplode(F.slice(pairs, 1, neighbours)).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("x.ids").alias(id_col), F.col("x.scores").alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest embeddings of every fiftieth one, among all others."""
    return nearest(read_documents(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
