"""Connected components of large graphs, row numbers, and tables written once in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.session import fresh_path


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back with a short plan."""
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ids_are_unique(docs: DataFrame, id_col: str) -> bool:
    """Whether every row has an id of its own."""
    return docs.groupBy(id_col).agg(F.count(F.lit(1)).alias("rows")).where(F.col(id_col).isNull() | (F.col("rows") > 1)).isEmpty()


def numbered(docs: DataFrame, row_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a unique whole number for every row in ``row_col``, in the order of id and text, null ids last.

    The table is written, so that retried tasks see the same numbers.
    """
    place = max(docs.columns, key=len) + "_place"  # longer than any name in use
    order = [F.col(id_col).asc_nulls_last(), F.xxhash64(text_col), F.col(place)]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.withColumn(place, F.monotonically_increasing_id()).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return write_once(rows.drop(place).withColumn(row_col, F.monotonically_increasing_id()), "numbered")


#: A key with more than one of this many rows is joined by broadcast. There can be no more such keys than this.
HOT_KEYS = 10_000


def join_counted(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Join ``rows`` with ``table``, which has every ``key`` of theirs once and its number of rows in ``count``.

    Frequent keys go to all tasks and leave their rows where they are, so that no task gets all rows of one key.
    """
    table = write_once(table, "counted")
    total = table.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) * HOT_KEYS > max(total, HOT_KEYS)
    often, rest = F.broadcast(table.where(hot).drop(count)), table.where(~hot).drop(count)
    return rows.join(often, key).unionByName(rows.join(often.select(key), key, "left_anti").join(rest, key))


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Connect the neighbours of every node to the smallest of them: larger neighbours, or smaller ones."""
    if large:
        near = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = near.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        linked = near.where("other > node").join(least, "node").select("other", "least")
    else:
        near = edges.toDF("node", "other")
        least = near.groupBy("node").agg(F.min("other").alias("least"))
        linked = near.join(least, "node").select("other", "least").union(least.select("node", "least"))
    return linked.toDF("high", "low").where("high > low").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node reachable from each node that has an edge: columns ``node`` and ``root``.

    Alternates two star contractions until the edge set no longer changes, which takes about as many passes as
    the logarithm of the longest path. Self-loops, nulls and repeated edges have no effect.
    """
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low"))).distinct()
    before = None
    while True:
        edges = write_once(_stars(_stars(edges, large=True), large=False), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(edges.select("low", "low").distinct())
