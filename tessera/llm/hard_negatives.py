"""Hard-negative mining: threshold joins of anchors with all rows, with thresholds that fall until windows are full.

Vectors are whole numbers. An index keeps them by component, in slices. From some slice on, a row's remaining components are
too short to reach an anchor's threshold by themselves, so the index leaves them out. Scores add up slice by slice, rows drop
out once their norms cannot make up for what is missing, and what is left is scored in full. An anchor starts with a high
threshold, which falls until its windows hold enough rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.llm.components import write_once
from tessera.llm.ranking import Ranking

POSITIVES, NEGATIVES = 5, 10
#: Negatives score between these percentages of the positive's score.
LOW, HIGH = 30, 90
#: A component becomes the largest whole number up to this many times its value.
SCALE = 256
#: Components of an index slice; rows and anchors that are scored at a time.
SLICE, ROWS, ANCHORS = 8, 8192, 256
#: Most vector components in a block of rows or anchors, and the number of row blocks below that size.
BLOCK_VALUES, ROW_BLOCKS = 1 << 22, 48
#: Thresholds on their way from the best possible score down to the end of a window.
STEPS = (0.7, 0.4, 0.0)
#: Sums of whole numbers up to here are exact in float64. Norms are rounded, so bounds get a little room.
EXACT, ROOM = 1 << 53, 1 + 1e-9
#: Ends of a window that takes every score.
LEAST, MOST = -(1 << 62), 1 << 62


def rest_norms(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector's components from every slice on, the end included."""
    squares = np.add.reduceat(vectors.astype(float) ** 2, np.arange(0, vectors.shape[1], SLICE), axis=1)
    return np.sqrt(np.append(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(vectors), 1)), axis=1)) * ROOM


@dataclass
class SliceIndex:
    """Rows of a block by component, with the norms that bound what is left of them."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    rest: np.ndarray = field(init=False)

    def __post_init__(self):
        self.rest = rest_norms(self.vectors)
        self.slices = [np.ascontiguousarray(self.vectors[:, i:i + SLICE].T) for i in range(0, self.vectors.shape[1], SLICE)]

    def reaching(self, anchors: np.ndarray, rest: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Places of all rows that may score ``least`` or more with its anchor, and few others."""
        if (least <= 0).any():  # no norm can rule out such a score early
            return np.arange(len(self.ids))
        rows, partial, found, least = np.arange(len(self.ids)), np.zeros((len(anchors), len(self.ids))), [], least[:, None]
        for at, components in enumerate(self.slices):
            left = rest[:, at, None] * self.rest[rows, at]
            alive, indexed = (partial + left >= least).any(axis=0), (left >= least).any(axis=0)
            found.append(rows[alive & ~indexed])
            rows, partial = rows[alive & indexed], partial[:, alive & indexed]
            partial = partial + anchors[:, at * SLICE:(at + 1) * SLICE] @ components[:, rows]
        return np.sort(np.concatenate([*found, rows[(partial >= least).any(axis=0)]]))


@dataclass
class Span:
    """A window to fill for an anchor: scores from the ranking's least to ``high``."""

    anchor: int
    slot: int
    high: int
    ranking: Ranking


def fill(index: SliceIndex, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, spans: list[Span], same: bool) -> None:
    """Add the index's best rows to every span, from rows with the anchor's label or from all others."""
    rest = rest_norms(anchors)
    reach = rest[:, 0] * index.rest[:, 0].max() + 1
    waiting = [s for s in spans if s.ranking.least <= min(s.high, reach[s.anchor])]
    for step in STEPS:
        goal = {}
        for i, s in enumerate(waiting):
            floor = max(s.ranking.least, -reach[s.anchor])
            goal[i] = floor if s.ranking.full else floor + step * (min(s.high, reach[s.anchor]) - floor)
        least = np.full(len(anchors), np.inf)
        np.minimum.at(least, [s.anchor for s in waiting], list(goal.values()))
        asked = np.flatnonzero(np.isfinite(least))
        if not len(asked):
            return
        rows = index.reaching(anchors[asked], rest[asked], least[asked])
        place, scores, still = {int(a): i for i, a in enumerate(asked)}, anchors[asked] @ index.vectors[rows].T, []
        for i, s in enumerate(waiting):
            score = scores[place[s.anchor]]
            near = np.flatnonzero((score >= goal[i]) & (score <= s.high))
            near = near[((index.labels[rows[near]] == labels[s.anchor]) == same) & (index.ids[rows[near]] != ids[s.anchor])]
            if step and not s.ranking.full and len(near) < s.ranking.best:
                still.append(s)
            else:
                s.ranking.add(score[near].astype(np.int64), index.ids[rows[near]])
        waiting = still


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(kind)


def _fill_block(asked: pa.Table, rows: pa.Table, same: bool, best: int) -> pa.Table:
    """Rows of one block for the windows of one block of anchors."""
    out = []
    if len(asked) and len(rows):
        anchors, vectors = _matrix(asked["vector"], float), _matrix(rows["vector"], float)
        exact = (rest_norms(anchors)[:, 0].max() * rest_norms(vectors)[:, 0].max()) < EXACT
        kind = float if exact else np.int64
        anchors, vectors = (anchors, vectors) if exact else (_matrix(asked["vector"], kind), _matrix(rows["vector"], kind))
        ids, labels, windows = asked["id"].to_numpy(), asked["label"].to_numpy(), asked["windows"].to_pylist()
        row_ids, row_labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        spans = [[Span(a - low, w["slot"], w["high"], Ranking(best, w["low"])) for a in range(low, min(low + ANCHORS, len(ids))) for w in windows[a]]
                 for low in range(0, len(ids), ANCHORS)]
        for start in range(0, len(rows), ROWS):
            index = SliceIndex(row_ids[start:start + ROWS], row_labels[start:start + ROWS], vectors[start:start + ROWS])
            for at, part in enumerate(spans):
                chosen = slice(at * ANCHORS, (at + 1) * ANCHORS)
                fill(index, ids[chosen], labels[chosen], anchors[chosen], part, same)
        out = [(ids[at * ANCHORS + s.anchor], s.slot, i, score) for at, part in enumerate(spans) for s in part
               for i, score in zip(s.ranking.ids, s.ranking.scores, strict=True)]
    columns = zip(*out, strict=True) if out else [[]] * 4
    return pa.table({name: pa.array(map(int, values), pa.int64()) for name, values in zip(("anchor", "slot", "id", "score"), columns, strict=True)})


def _search(anchors: DataFrame, rows: DataFrame, same: bool, best: int) -> DataFrame:
    """First ``best`` rows of every window: ``anchor``, ``slot``, ``id``, ``score`` and ``rank``.

    Every block of anchors meets every block of rows, each pair in a task of its own. Blocks are bounded in size.
    """
    sizes = (rows.groupBy("size").agg(F.count(F.lit(1)).alias("n_rows")).join(anchors.groupBy("size").agg(F.count(F.lit(1)).alias("n_anchors")), "size")
             .select("size", *[F.ceil(F.greatest(F.col("size") * F.col(n) / BLOCK_VALUES, least)).cast("int").alias(name) for n, least, name in (
                 ("n_rows", F.least(F.lit(ROW_BLOCKS), F.col("n_rows") / ROWS), "row_blocks"), ("n_anchors", F.lit(1), "anchor_blocks"))]))
    blocks = write_once(sizes, "sizes")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    asked = anchors.join(blocks, "size").withColumn("anchor_block", own("anchor_blocks")).withColumn("row_block", every("row_blocks"))
    known = rows.join(blocks, "size").withColumn("row_block", own("row_blocks")).withColumn("anchor_block", every("anchor_blocks"))
    keys, columns = ["size", "row_block", "anchor_block"], ["id", "label", "vector"]
    met = known.select(*[F.col(c).alias(f"row_{c}") for c in keys + columns]).toDF(*keys, *columns)  # the two sides may come from one table
    found = (asked.select(*keys, *columns, "windows").groupBy(*keys).cogroup(met.groupBy(*keys))
             .applyInArrow(lambda a, r: _fill_block(a, r, same, best), "anchor bigint, slot bigint, id bigint, score bigint"))
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _floor_percent(score: Column, percent: int) -> Column:
    return F.floor(score.cast("decimal(19,0)") * F.lit(percent) / F.lit(100)).cast("bigint")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH,
         scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    Components become whole numbers, ``floor(scale * x)``, and the score of a row is its inner product with the anchor. Higher
    scores come first, equal ones by ascending id. An anchor's positives are its first other rows of the same label. For each,
    the first rows of other labels come out that score ``low`` to ``high`` percent of what the positive scores:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if their id, label or vector is null, or a component is null or not finite. Of rows that
    share an id, the one with the smallest label and vector counts. Only vectors of one length are compared with each other; empty
    ones take no part. Scores are 64-bit numbers and must fit. Labels and ids are whole numbers. Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & (F.size(vector) > 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.transform(
        vector, lambda x: F.floor(x * scale)).alias("vector"), is_anchor.alias("is_anchor"), usable.alias("usable"))
    rows = rows.where("id is not null and label is not null and vector is not null and usable").groupBy("id").agg(
        F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    rows = write_once(rows.withColumn("size", F.size("vector")), "vectors")
    anchors = rows.where("is_anchor")
    window = lambda slot, least, most: F.struct(slot.alias("slot"), least.alias("low"), most.alias("high"))
    everything = anchors.withColumn("windows", F.array(window(F.lit(0).cast("bigint"), F.lit(LEAST), F.lit(MOST))))
    near = write_once(_search(everything, rows, True, positives).select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    ends = near.select("anchor", "positive_id", (-_floor_percent(-F.col("positive_score"), low)).alias("least"), _floor_percent(F.col("positive_score"), high).alias("most"))
    windows = ends.where("least <= most").groupBy("anchor").agg(F.collect_list(window(F.col("positive_id"), F.col("least"), F.col("most"))).alias("windows"))
    found = _search(anchors.join(windows.withColumnRenamed("anchor", "id"), "id"), rows, False, negatives)
    return found.withColumnRenamed("slot", "positive_id").join(near, ["anchor", "positive_id"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
