"""Feature operators fitted per group: likelihood scores, group sizes and fitted min-max scaling.

Group statistics are one aggregation; they are joined back on the group key (a shuffle join that
adaptive execution may turn into a broadcast when the statistics are small).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F


def likelihood_score(df: DataFrame, key: str, col: str, family: str = "gaussian_log", out: str = "score") -> DataFrame:
    """Score each row under its group's fit: ``gaussian`` density, ``gaussian_log`` log density (mean and
    sample deviation; null below two values or with no spread) or ``bernoulli`` probability of a 0/1 value
    (share of ones in the group)."""
    if family.startswith("gaussian"):
        fit = df.groupBy(key).agg(F.avg(col).alias("_m"), F.stddev_samp(col).alias("_s"), F.count(col).alias("_k"))
        s = F.col("_s")
        logd = -F.log(s) - F.lit(0.5 * math.log(2 * math.pi)) - (F.col(col) - F.col("_m")) ** 2 / (2 * s * s)
        value = logd if family == "gaussian_log" else F.exp(logd)
        return df.join(fit, key).withColumn(out, F.when((F.col("_k") >= 2) & (s > 0), value)).drop("_m", "_s", "_k")
    if family == "bernoulli":
        fit = df.groupBy(key).agg(F.avg(F.col(col).cast("double")).alias("_p"))
        value = F.when(F.col(col) == 1, F.col("_p")).when(F.col(col) == 0, F.lit(1.0) - F.col("_p"))
        return df.join(fit, key).withColumn(out, value).drop("_p")
    raise ValueError(f"unknown family {family}")


def with_group_size(df: DataFrame, key: str, out: str = "group_size") -> DataFrame:
    """Attach each row's group row count (an aggregate joined back, not a window over the whole group)."""
    return df.join(df.groupBy(key).agg(F.count(F.lit(1)).alias(out)), key)


def fit_min_max(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Fitted range per column (and group): ``_lo_<col>``, ``_hi_<col>``."""
    keys = keys or []
    return df.groupBy(*keys).agg(*[F.min(c).alias(f"_lo_{c}") for c in cols], *[F.max(c).alias(f"_hi_{c}") for c in cols])


def apply_min_max(df: DataFrame, fitted: DataFrame, cols: list[str], keys: list[str] | None = None,
                  low: float = 0.0, high: float = 1.0, suffix: str = "_scaled") -> DataFrame:
    """Rescale to ``[low, high]`` with a fitted range; new values outside it are clamped; a constant column
    gives null."""
    keys = keys or []
    if keys:
        joined = df.join(fitted, keys)
    else:
        from tessera.operators.metrics import attach_one_row
        joined = attach_one_row(df, fitted)
    for c in cols:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        x = F.least(F.greatest(F.col(c), lo), hi)
        joined = joined.withColumn(c + suffix, F.when(hi > lo, F.lit(low) + (x - lo) / (hi - lo) * F.lit(high - low)))
    return joined.drop(*[f"_lo_{c}" for c in cols], *[f"_hi_{c}" for c in cols])
