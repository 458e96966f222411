"""Input preparation shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def valid_rating(rating: str = "rating", timesp: str = "timesp") -> Column:
    """A usable rating: an integer 1-5 with a known time."""
    return F.col(rating).between(1, 5) & F.col(timesp).isNotNull()


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user, item): the latest valid one, ties on time broken by the higher rating."""
    from tessera.operators.relational import arg_max_per_key
    valid = ratings.where(valid_rating()).select("user_id", "item_id", "rating", "timesp")
    return arg_max_per_key(valid, ["user_id", "item_id"], ["timesp", "rating"], ["rating", "timesp"])


# DuckDB text of the same rule, shared by the SQL checks of jobs built on current ratings.
CURRENT_RATINGS_SQL = """
current_ratings AS (
  SELECT user_id, item_id, arg_max(rating, (timesp, rating)) AS rating, max(timesp) AS timesp
  FROM ratings WHERE rating BETWEEN 1 AND 5 AND timesp IS NOT NULL
  GROUP BY user_id, item_id)"""


def hash_fraction_sql(seed_and_keys: str) -> str:
    """DuckDB text of the key-hash fraction for the ``||``-joined key text ``seed_and_keys``."""
    return f"(('0x' || substr(md5({seed_and_keys}), 1, 8))::BIGINT / 4294967296.0)"
