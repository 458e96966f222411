"""Row-level relational operators: de-duplication, arg-max per key, null handling, interval joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

def distinct_rows(df: DataFrame) -> DataFrame:
    """Keep identical rows once (repeated deliveries)."""
    return df.dropDuplicates()


def arg_max_per_key(df: DataFrame, keys: list[str], order: list[Column | str], keep: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, carrying the ``keep`` columns.

    Implemented as a ``max`` over a struct, so partial aggregation combines rows before the shuffle
    and a hot key never has to be sorted in one task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(k) for k in keep]
    best = F.max(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{k}").alias(k) for k in keep])


def arg_min_per_key(df: DataFrame, keys: list[str], order: list[Column | str], keep: list[str],
                    nulls_last: bool = True) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple; null order values sort last by default."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = []
    for i, c in enumerate(order_cols):
        if nulls_last:
            fields.append(c.isNull().alias(f"_n{i}"))
        fields.append(c.alias(f"_o{i}"))
    fields += [F.col(k) for k in keep]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{k}").alias(k) for k in keep])


def _missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null in any column (a NaN floating value counts as missing)."""
    cond = reduce(lambda a, b: a | b, [_missing(df, c) for c in df.columns])
    return df.where(~cond)


def rows_with_nulls(df: DataFrame, id_cols: list[str], name: str = "missing") -> DataFrame:
    """Rows with at least one missing column, with the names of those columns in table order."""
    names = F.array(*[F.when(_missing(df, c), F.lit(c)) for c in df.columns])
    return (df.select(*id_cols, F.filter(names, lambda x: x.isNotNull()).alias(name))
              .where(F.size(name) > 0))


def join_interval(facts: DataFrame, anchors: DataFrame, key_facts: str, key_anchors: str, fact_day: str,
                  anchor_day: str, before: int = 7, after: int = 7) -> DataFrame:
    """Facts of the same key whose day lies within ``[anchor - before, anchor + after]`` (both ends included).

    Days are cut into buckets as long as the interval, and the bucket is a second join key, so the rows of one busy key are
    spread over tasks. A fact is in one bucket and an anchor in the one or two that its interval touches, so no pair is lost or doubled.
    """
    width = before + after + 1
    bucket = lambda day, shift: F.floor((F.unix_date(day) + shift) / width)
    left = facts.withColumn("_fact_bucket", bucket(F.col(fact_day), 0))
    right = anchors.withColumn("_anchor_bucket", F.explode(F.sequence(bucket(F.col(anchor_day), -before), bucket(F.col(anchor_day), after))))
    near = left[fact_day].between(F.date_sub(right[anchor_day], before), F.date_add(right[anchor_day], after))
    same = (left[key_facts] == right[key_anchors]) & (left["_fact_bucket"] == right["_anchor_bucket"])
    return left.join(right, same & near).drop("_fact_bucket", "_anchor_bucket")


def join_on_keys(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where null equals null as in a grouping. The key columns come from ``rows``."""
    named = table.withColumnsRenamed({k: f"_key_{i}" for i, k in enumerate(keys)})
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(named[f"_key_{i}"]) for i, k in enumerate(keys)])
    return rows.join(named, same, how).drop(*[f"_key_{i}" for i in range(len(keys))])


def join_latest(rows: DataFrame, events: DataFrame, keys: list[str], day: str, keep: list[str], most_days: int | None = None) -> DataFrame:
    """Each row with the ``keep`` columns of its key's latest event on or before its ``day``, at most ``most_days`` old.

    Rows without such an event get nulls. ``events`` should have one row per key and day. Both series are merged in
    order and read once, so the work is linear in their length and no row meets more than one event.
    """
    event = F.struct(F.col(day).alias("_at"), *keep)
    row = F.struct(*rows.columns)
    merged = (rows.select(*keys, F.col(day).alias("_day"), F.lit(1).alias("_kind"), row.alias("_row"), F.lit(None).alias("_event"))
              .unionByName(events.select(*keys, F.col(day).alias("_day"), F.lit(0).alias("_kind"), F.lit(None).alias("_row"), event.alias("_event"))))
    so_far = Window.partitionBy(*keys).orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("_event", F.last("_event", ignorenulls=True).over(so_far)).where("_kind = 1")
    fresh = F.lit(True) if most_days is None else F.date_diff("_day", F.col("_event._at")) <= most_days
    return found.select("_row.*", *[F.when(fresh, F.col(f"_event.{c}")).alias(c) for c in keep])


def top_k_by_count(df: DataFrame, key: str, k: int = 10, count_name: str = "n") -> DataFrame:
    """The ``k`` keys with most rows, ties by key, with their rank (1..k)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.orderBy(F.col(count_name).desc(), F.col(key).asc())
    top = counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(k)
    return top.select(F.row_number().over(w).alias("rank"), key, count_name)
