"""Window and time-series operators: sliding averages, moving averages, EMA, lags, folds, row indexes.

Per-key windows partition by the key, so each series is ordered inside one task; a global order
(row indexes, running totals over a whole table) is range-partitioned, so no task ever holds the whole table.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tessera.operators.relational import join_on_keys
from tessera.session import cut_lineage


def sliding_daily_average(df: DataFrame, day_ts: str, size: str = "4 days", slide: str = "2 days",
                          count_name: str = "avg_count") -> DataFrame:
    """Count rows per day (``day_ts`` is the day's midnight as a timestamp), then average the daily
    counts of the days inside each sliding window. Days with no rows are absent, not zero.
    Windows align to the epoch and are labelled by their end."""
    daily = df.groupBy(day_ts).agg(F.count(F.lit(1)).alias("_n"))
    return (daily.groupBy(F.window(day_ts, size, slide).alias("w"))
                 .agg(F.avg("_n").alias(count_name))
                 .select(F.col("w.end").alias("window_end"), count_name))


def trailing_mean(df: DataFrame, keys: list[str], order: list[str], col: str, n: int, out: str) -> DataFrame:
    """Mean of this and the ``n - 1`` previous rows per key; null until ``n`` rows are available."""
    w = Window.partitionBy(*keys).orderBy(*order)
    frame = w.rowsBetween(-(n - 1), 0)
    return df.withColumn(out, F.when(F.row_number().over(w) >= n, F.avg(col).over(frame)))


# Rows of a block: the largest power of a decay factor that the sums below need stays far from overflow.
_EMA_BLOCK = 256


def exponential_moving_average(df: DataFrame, keys: list[str], order: list[str], col: str, n: int,
                               out: str | None = None) -> DataFrame:
    """Weight-normalised EMA over all earlier rows: ``sum(d^(t-i) x_i) / sum(d^(t-i))``, ``d = 1 - 2/(n+1)``.

    Null values keep their position and carry no weight. This is a segmented scan: each series is cut into blocks that are
    summed by themselves, one state is carried from block to block, and every row adds the faded state before its block. The work is
    linear in the length of a series, and no row is left out.
    """
    out = out or f"{col}_ema{n}"
    decay = 1.0 - 2.0 / (n + 1)
    if decay <= 0:
        return df.withColumn(out, F.col(col).cast("double"))
    series = Window.partitionBy(*keys).orderBy(*order)
    rows = df.withColumn("_row", F.row_number().over(series) - 1)
    rows = rows.withColumn("_block", F.floor(F.col("_row") / _EMA_BLOCK)).withColumn("_at", F.col("_row") % _EMA_BLOCK)
    block = Window.partitionBy(*keys, "_block").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    scale = F.pow(F.lit(decay), -F.col("_at"))
    weight = F.when(F.col(col).isNotNull(), scale).otherwise(0.0)
    rows = (rows.withColumn("_sum", F.sum(F.coalesce(F.col(col) * scale, F.lit(0.0))).over(block) / scale)
                .withColumn("_weight", F.sum(weight).over(block) / scale))
    full = rows.where(F.col("_at") == _EMA_BLOCK - 1).select(*keys, "_block", "_sum", "_weight")  # only a full block has a next one
    schema = T.StructType([*full.select(*keys, "_block").schema, T.StructField("_sum_before", T.DoubleType()), T.StructField("_weight_before", T.DoubleType())])
    before = full.groupBy(*keys).applyInPandas(lambda blocks: _carry(blocks, decay ** _EMA_BLOCK), schema)
    rows = join_on_keys(rows, before, [*keys, "_block"], "left")
    faded = F.pow(F.lit(decay), F.col("_at") + 1)
    carried = lambda name: faded * F.coalesce(name, F.lit(0.0))
    value = F.try_divide(F.col("_sum") + carried("_sum_before"), F.col("_weight") + carried("_weight_before"))
    return rows.withColumn(out, F.when(F.col(col).isNotNull(), value)).select(*df.columns, out)


def _carry(blocks: pd.DataFrame, fade: float) -> pd.DataFrame:
    """The state of a series at the end of each full block, given to the block after it."""
    blocks = blocks.sort_values("_block")
    states, total, weight = [], 0.0, 0.0
    for own_total, own_weight in zip(blocks["_sum"], blocks["_weight"], strict=True):
        total, weight = total * fade + own_total, weight * fade + own_weight
        states.append((total, weight))
    return blocks.assign(_block=blocks["_block"] + 1, _sum_before=[s for s, _ in states], _weight_before=[w for _, w in states]).drop(columns=["_sum", "_weight"])


def lagged_window(df: DataFrame, keys: list[str], order: list[str], col: str, width: int, out: str = "features") -> DataFrame:
    """The ``width`` preceding values of ``col`` per key, oldest first; rows with fewer are dropped."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-width, -1)
    return (df.withColumn(out, F.collect_list(F.col(col)).over(w))
              .where(F.size(out) == width))


def shift_pairs(df: DataFrame, keys: list[str], order: list[str], col: str, n: int = 1,
                later: str = "later_close", diff: str = "diff") -> DataFrame:
    """Each value paired with the value ``n`` rows later in its key, and their difference."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(later, F.lead(col, n).over(w))
              .withColumn(diff, F.col(later) - F.col(col)))


def ordered_folds(df: DataFrame, keys: list[str], order: list[str], folds: int = 5, out: str = "fold") -> DataFrame:
    """Contiguous folds 1..folds per key, sizes differing by at most one, larger folds first."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.ntile(folds).over(w))


def min_max_scale(df: DataFrame, keys: list[str], col: str, out: str) -> DataFrame:
    """``(x - min) / (max - min)`` within each key; null for a constant key."""
    w = Window.partitionBy(*keys)
    lo, hi = F.min(col).over(w), F.max(col).over(w)
    return df.withColumn(out, F.when(hi > lo, (F.col(col) - lo) / (hi - lo)))


# Bits of ``monotonically_increasing_id`` that count the rows of a partition; those above name the partition.
_PLACE_BITS = 33


def _in_order(df: DataFrame, order: list[str], descending: bool = False) -> DataFrame:
    """Sort the whole table by ``order``: ``_range`` numbers the sorted partitions, ``_at`` the rows in each from 0.

    The result is written once, so that a retried task cannot number rows anew.
    """
    keys = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    return cut_lineage(placed).withColumns({
        "_range": F.shiftright("_place", _PLACE_BITS), "_at": F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)}).drop("_place")


def _before(ranges: DataFrame, names: list[str]) -> DataFrame:
    """Per range, the sum of each column over all earlier ranges. There is one row per partition, so it is small."""
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(ranges.select("_range", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_off_{n}") for n in names]))


def prefix_sums(df: DataFrame, order: list[str], values: dict[str, Column], descending: bool = False) -> DataFrame:
    """Running totals of ``values`` over the whole table in ``order`` (inclusive of the current row).

    Rows should be unique in ``order``. Each sorted partition is summed in its own task, and the totals of the
    partitions before it are added.
    """
    rows = _in_order(df.withColumns({f"_v_{n}": v for n, v in values.items()}), order, descending)
    totals = rows.groupBy("_range").agg(*[F.sum(f"_v_{n}").alias(n) for n in values])
    running = Window.partitionBy("_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.join(_before(totals, list(values)), "_range").withColumns(
        {n: F.col(f"_off_{n}") + F.sum(f"_v_{n}").over(running) for n in values})
    return summed.drop("_range", "_at", *[f"_v_{n}" for n in values], *[f"_off_{n}" for n in values])


def index_rows(df: DataFrame, order: list[str], out: str = "idx") -> DataFrame:
    """Consecutive row numbers from 0 in ``order`` without gaps. Rows equal in ``order`` follow each other in any order."""
    rows = _in_order(df, order)
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("n"))
    return rows.join(_before(sizes, ["n"]), "_range").withColumn(out, F.col("_off_n") + F.col("_at")).drop("_range", "_at", "_off_n")


def split_row_number(df: DataFrame, keys: list[str], order: list[str], out: str = "seq") -> DataFrame:
    """``row_number()`` per key in ``order`` (from 1), without putting a hot key into one task.

    Rows are numbered over the whole table by key and ``order``; a key's first number is then taken off.
    """
    numbered = index_rows(df, keys + order, "_row")
    first = numbered.groupBy(*keys).agg(F.min("_row").alias("_first"))
    return (numbered.join(first, keys).withColumn(out, (F.col("_row") - F.col("_first") + 1).cast("int"))
                    .drop("_row", "_first"))
