"""A keyed table of versions that grows batch by batch, from which the current row per key is read.

Each batch becomes a partition of its own, so merging it costs its own size whatever the table holds. The partition is
named by a digest of the batch's rows: a batch that is applied again replaces itself. Versions that several batches bring
are dropped when the table is read, so batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.streaming.dedup_sink import read_distinct, write_batch


def merge_versions(table_path: str, batch: DataFrame, cols: list[str]) -> DataFrame:
    """Add the versions in ``batch`` to the table at ``table_path``; returns the distinct versions of all batches so far."""
    rows = batch.select(*cols)
    hashes = F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))
    digest = rows.agg(F.xxhash64(F.count(F.lit(1)), hashes)).first()[0]
    write_batch(rows, digest, table_path)
    return read_distinct(rows, table_path, cols)


def current_versions(versions: DataFrame, key_cols: list[str], order_cols: list[str], keep: list[str],
                     count_name: str = "n_versions") -> DataFrame:
    """One row per key: the version with the greatest ``order_cols`` tuple, and the number of versions."""
    best = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"_k_{c}") for c in keep]))
    return (versions.groupBy(*key_cols).agg(best.alias("_b"), F.count(F.lit(1)).alias(count_name))
                    .select(*key_cols, *[F.col(f"_b._k_{c}").alias(c) for c in keep], count_name))
