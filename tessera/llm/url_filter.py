"""Filter captured pages by dated URL lists, as each list stood on the day of the capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

ADD, REMOVE = "add", "remove"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Days on which each list entry was active: ``list``, ``pattern``, ``since`` and ``until`` (exclusive, null: still active).

    ``changes`` has ``list``, ``pattern``, ``action`` (add or remove) and ``changed`` (a date). Of several changes on one day the
    removal counts. Changes with a null field or another action are ignored. Days bound the size of a window.
    """
    daily = (changes.where(F.col("action").isin(ADD, REMOVE) & F.col("changed").isNotNull() & F.col("list").isNotNull())
             .groupBy("list", F.lower("pattern").alias("pattern"), "changed").agg(F.max("action").alias("action")))
    order = Window.partitionBy("list", "pattern").orderBy("changed")
    return (daily.where("pattern is not null").withColumn("until", F.lead("changed").over(order)).where(F.col("action") == ADD)
            .select("list", "pattern", F.col("changed").alias("since"), "until"))


def url_patterns(url: Column, fewest: int, most: int, depth: int) -> Column:
    """List patterns that cover a URL: its host and parent domains of ``fewest`` to ``most`` labels, and its host with each leading
    part of the path of up to ``depth`` folders."""
    rest = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]*@)?|[?#].*$", "")
    host = F.regexp_replace(F.element_at(F.split(rest, "/"), 1), r":\d*$|\.$", "")
    labels, folders = F.reverse(F.split(host, r"\.")), F.slice(F.filter(F.split(rest, "/"), lambda part, i: (i > 0) & (part != "")), 1, depth)
    domains = F.transform(F.slice(labels, 1, most), lambda _, i: F.array_join(F.reverse(F.slice(labels, F.lit(1), i + 1)), "."))
    paths = F.transform(folders, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(folders, F.lit(1), i + 1), "/")))
    return F.array_distinct(F.concat(F.filter(domains, lambda _, i: i + 1 >= fewest), paths))


def listed_sizes(entries: DataFrame) -> tuple[int, int, int]:
    """Fewest and most labels of the listed domains, and the most folders of the listed paths; 0 where there are none."""
    labels = F.when(~F.contains("pattern", F.lit("/")), F.size(F.split("pattern", r"\.")))
    return tuple(n or 0 for n in entries.agg(F.min(labels), F.max(labels), F.max(F.size(F.split("pattern", "/")) - 1)).first())


def filter_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    day_col: str = "fetched") -> DataFrame:
    """One row per capture: ``id_col``, ``blocked`` and ``lists``, the sorted names of the lists that held it on its day.

    Only patterns as short and as deep as the listed ones are built from a URL, so a long URL costs little, and ``com`` is no
    join key unless it is listed. A capture with a null URL or day is on no list. Rows that repeat an id share their lists, those
    without an id are on none. Other columns are ignored.
    """
    entries = validity_intervals(changes)
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(day_col).cast("date").alias("day"))
    keys = rows.where("day is not null").select("id", "day", F.explode(url_patterns(F.col("url"), *listed_sizes(entries))).alias("pattern"))
    active = (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    held = keys.join(entries, "pattern").where(active).groupBy("id").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return rows.select("id").join(held, "id", "left").select(F.col("id").alias(id_col), (F.size(lists) > 0).alias("blocked"), lists.alias("lists"))
