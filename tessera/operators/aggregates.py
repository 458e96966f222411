"""Aggregations: column summaries, profiles, exact quantiles, correlations, histograms and shares.

Summaries over many columns are computed in one aggregation pass and then turned into one row
per column, instead of exploding every input row into one row per column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from tessera.operators.relational import join_on_keys
from tessera.operators.windows import prefix_sums


def _stack(single_row: DataFrame, names: list[str], fields: list[str], name_col: str = "column_name") -> DataFrame:
    """Turn a one-row frame with ``<field>__<i>`` columns into one row per name."""
    rows = F.array(*[F.struct(F.lit(n).alias(name_col), *[F.col(f"{f}__{i}").alias(f) for f in fields])
                     for i, n in enumerate(names)])
    return single_row.select(F.inline(rows))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: non-null count, mean, sample deviation (null below two values), minimum and maximum."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n__{i}"), F.avg(x).alias(f"mean__{i}"),
                 F.when(F.count(x) >= 2, F.stddev_samp(x)).alias(f"stddev__{i}"),
                 F.min(x).alias(f"min__{i}"), F.max(x).alias(f"max__{i}")]
    return _stack(df.agg(*aggs), cols, ["n", "mean", "stddev", "min", "max"])


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: row count, null count and exact count of distinct non-null values.

    Rows are stacked into (column, value) pairs. Equal pairs are counted before the shuffle, so what is shuffled follows the
    number of distinct values, and no task holds all values of a column. Columns hold numbers, texts or flags.
    """
    def as_text(field: T.StructField):
        col = F.col(f"`{field.name}`")
        fraction = isinstance(field.dataType, (T.FloatType, T.DoubleType))
        return (col + F.lit(0).cast(field.dataType) if fraction else col).cast("string")  # -0.0 and 0.0 are one value

    pairs = F.array(*[F.struct(F.lit(i).alias("i"), as_text(f).alias("value")) for i, f in enumerate(df.schema.fields)])
    counted = df.select(F.inline(pairs)).groupBy("i", "value").agg(F.count(F.lit(1)).alias("n"))
    per = counted.groupBy("i").agg(F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
                                   F.count("value").alias("n_distinct"))
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "i int, column_name string")
    return names.join(per, "i", "left").select("column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                                for c in ("n_rows", "n_null", "n_distinct")])


def exact_quantiles(df: DataFrame, keys: list[str], col: str, probs: dict[str, float]) -> DataFrame:
    """Per group, for each probability p the smallest value with at least p of the group at or below it.

    Equal values are counted first. The counts are sorted in range partitions and summed up over all groups at once, which gives every
    value its rank, so no task holds a whole group, however many distinct values it has. Null values are left out.
    """
    counted = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = prefix_sums(counted, [*keys, col], {"_upto": F.col("_rows")})
    groups = ranked.groupBy(*keys).agg(F.sum("_rows").alias("n"), F.min(F.col("_upto") - F.col("_rows")).alias("_start"))
    placed = join_on_keys(ranked, groups, keys).withColumn("_share", (F.col("_upto") - F.col("_start")) / F.col("n"))
    return placed.groupBy(*keys).agg(F.max("n").alias("n"), *[F.min(F.when(F.col("_share") >= p, F.col(col))).alias(name) for name, p in probs.items()])


def pair_moments(df: DataFrame, cols: list[str], means: list[float]) -> DataFrame:
    """For every two columns ``i <= j``: rows with both, and sums, squares and products of their distances from ``means``.

    Each partition multiplies its values, with zeros for missing ones, and its masks of known values as matrices, and sends one row
    per pair. Rows of different partitions are added up.
    """
    low, high = np.triu_indices(len(cols))

    def multiply(batches):
        totals = np.zeros((6, len(low)))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float) - means
            known = ~np.isnan(x)
            x, mask = np.where(known, x, 0.0), known.astype(float)
            sums, squares = x.T @ mask, (x * x).T @ mask
            totals += [m[low, high] for m in (mask.T @ mask, sums, sums.T, squares, squares.T, x.T @ x)]
        yield pa.RecordBatch.from_arrays([pa.array(low, pa.int32()), pa.array(high, pa.int32()), *map(pa.array, totals)], ["i", "j", *names])

    names = ["n", "a", "b", "aa", "bb", "ab"]
    parts = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(f"x{i}") for i, c in enumerate(cols)]).mapInArrow(
        multiply, ", ".join(["i int", "j int", *[f"{m} double" for m in names]]))
    return parts.groupBy("i", "j").agg(*[F.sum(m).alias(m) for m in names])


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, each over the rows that have both values.

    A pair without rows, or with a side that never varies, gives null. NaN counts as missing.
    """
    means = df.agg(*[F.avg(F.nanvl(F.col(c).cast("double"), F.lit(None))) for c in cols]).first()
    sums = pair_moments(df, cols, [m or 0.0 for m in means])
    spread = lambda total, squares: F.col(squares) - F.col(total) * F.col(total) / F.col("n")
    varies = lambda total, squares: spread(total, squares) > F.col(squares) * 1e-12  # what is left of a constant is rounding
    corr = F.when((F.col("n") > 0) & varies("a", "aa") & varies("b", "bb"),
                  (F.col("ab") - F.col("a") * F.col("b") / F.col("n")) / F.sqrt(spread("a", "aa") * spread("b", "bb")))
    name = lambda place: F.element_at(F.array(*map(F.lit, cols)), F.col(place) + 1)
    both = F.array(F.struct(name("i").alias("x"), name("j").alias("y")), F.struct(name("j").alias("x"), name("i").alias("y")))
    return sums.select(F.explode(F.array_distinct(both)).alias("pair"), corr.alias("corr")).select("pair.x", "pair.y", "corr")


def fixed_width_histogram(df: DataFrame, col: str, keys: list[str], low: float, high: float, bins: int,
                          out: str = "bin") -> DataFrame:
    """Counts per key and bin: bins 1..bins cover ``[low, high)``, 0 is below, ``bins + 1`` at or above ``high``."""
    width = (high - low) / bins
    x = F.col(col)
    b = (F.when(x < low, F.lit(0))
          .when(x >= high, F.lit(bins + 1))
          .otherwise(F.floor((x - F.lit(low)) / F.lit(width)).cast("int") + 1))
    return df.where(x.isNotNull()).groupBy(*keys, b.alias(out)).agg(F.count(F.lit(1)).alias("n"))


def group_share(df: DataFrame, key: str, flag) -> DataFrame:
    """Per key: rows, rows where ``flag`` holds, their rate, and the key's share of all rows."""
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.count_if(flag).alias("n_yes"))
    total = F.sum("n").over(Window.partitionBy())
    return per.select(key, "n", "n_yes", (F.col("n_yes") / F.col("n")).alias("rate"),
                      (F.col("n") / total).alias("share"))


def sorted_values_per_key(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per key: its values sorted ascending (repeats kept), their count and sum."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(col)).alias("ratings"),
                               F.count(col).alias("n"), F.sum(col).cast("bigint").alias("total"))


def smoothed_mean(df: DataFrame, key: str, col: str, alpha: float = 1.0, dim: int = 5) -> DataFrame:
    """Lidstone-smoothed mean per key: ``(sum + alpha) / (n + alpha * dim)``."""
    return (df.groupBy(key).agg(F.count(col).alias("n"), F.sum(col).cast("bigint").alias("total"))
              .withColumn("smoothed", (F.col("total") + F.lit(alpha)) / (F.col("n") + F.lit(alpha * dim))))


def is_numeric(dtype) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                              T.DecimalType))
