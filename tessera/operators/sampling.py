"""Repeatable sampling, splits and re-balancing by key hash, so results never depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.hashing import hash_fraction


def sample_by_hash(df: DataFrame, fraction: float, seed, *keys: str) -> DataFrame:
    """Keep rows whose key hash is below ``fraction`` (a Bernoulli sample that reruns identically)."""
    return df.where(hash_fraction(seed, *keys) < fraction)


def split_by_hash(df: DataFrame, weights: list[float], seed, *keys: str, out: str = "part") -> DataFrame:
    """Disjoint parts numbered 0.. by cumulative ``weights`` (normalised) of the key hash."""
    total = float(sum(weights))
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    h = hash_fraction(seed, *keys)
    part: Column = F.lit(len(weights) - 1)
    for i in reversed(range(len(edges))):
        part = F.when(h < edges[i], F.lit(i)).otherwise(part)
    return df.withColumn(out, part)


def shuffle_order(df: DataFrame, seed, *keys: str) -> DataFrame:
    """A repeatable random order: sort by the key hash."""
    return df.orderBy(hash_fraction(seed, *keys), *keys)


def join_by_position(a: DataFrame, b: DataFrame, keys: list[str], order_a: list[str], order_b: list[str],
                     drop_last: int = 0) -> DataFrame:
    """Pair the i-th row of ``a`` with the i-th row of ``b`` within each key (explicit order on both sides),
    optionally dropping each key's last ``drop_last`` positions."""
    from pyspark.sql import Window
    wa, wb = Window.partitionBy(*keys).orderBy(*order_a), Window.partitionBy(*keys).orderBy(*order_b)
    la = a.withColumn("_pos", F.row_number().over(wa)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    lb = b.withColumn("_pos", F.row_number().over(wb))
    joined = la.join(lb, keys + ["_pos"])
    return joined.where(F.col("_pos") <= F.col("_n") - drop_last).drop("_n")


def z_score(df: DataFrame, cols: list[str], keys: list[str] | None = None, suffix: str = "_z") -> DataFrame:
    """``(x - mean) / sample deviation`` per column (within ``keys`` when given); null for a constant column."""
    keys = keys or []
    stats = df.groupBy(*keys).agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols])
    if keys:
        joined = df.join(stats, keys)
    else:
        from tessera.operators.metrics import attach_one_row
        joined = attach_one_row(df, stats)
    for c in cols:
        joined = joined.withColumn(c + suffix, F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")))
    return joined.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def vector_score(values: str, weights: list[float]) -> Column:
    """Dot product of an ``array<double>`` column with fixed weights."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(F.col(values), w, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)


def array_sum(a: str, b: str) -> Column:
    """Sum of two array columns place by place; null past the end of the shorter one."""
    return F.zip_with(F.col(a), F.col(b), lambda x, y: x + y)


def array_ratio(a: str, b: str) -> Column:
    """Quotient of two array columns place by place as doubles; null for a division by zero and past the end of the shorter one."""
    return F.zip_with(F.col(a), F.col(b), lambda x, y: F.try_divide(x.cast("double"), y.cast("double")))


def array_cast(values: str, kind: str) -> Column:
    """Every place of an array column as ``kind``; what can't be cast is null."""
    return F.transform(F.col(values), lambda x: x.try_cast(kind))


def label_sets(text: str, n_classes: int) -> tuple[Column, Column]:
    """Space-separated class ids as a sorted distinct ``array<int>``, and a 0/1 target per class."""
    ids = F.array_sort(F.array_distinct(F.transform(F.filter(F.split(F.trim(F.col(text)), "\\s+"),
                                                              lambda s: F.length(s) > 0), lambda s: s.cast("int"))))
    targets = F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda c: F.array_contains(ids, c).cast("int"))
    return ids, targets
