"""Repeatable pseudo-random numbers from keys.

Spark's seeded samplers depend on partitioning, so a rerun on a different cluster can split
rows differently. A hash of the key does not: the same key always lands on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def hash_fraction(seed, *keys) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key1>:<key2>...')`` read as an integer, over 2^32.

    Keys are rendered as text (decimal for integers). The value lies in [0, 1).
    """
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def hash_bucket(n: int, *keys) -> Column:
    """A stable bucket number in [0, n) from the keys (used for salting and bucketed layouts)."""
    return F.pmod(F.xxhash64(*[F.col(k) if isinstance(k, str) else k for k in keys]), F.lit(n)).cast("int")
