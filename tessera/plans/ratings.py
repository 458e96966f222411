"""Rating jobs: ingest and validation, current ratings, summaries, item similarity and factorisation.

Raw ratings arrive with repeated deliveries, re-ratings, late rows, null and out-of-range values.
A rating is valid when it is an integer 1-5 with a known time; the *current* rating of a user and
item is its latest valid rating (ties on time go to the higher value).
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions.dates import epoch_to_utc_day, epoch_to_utc_wallclock, format_epoch_in_zone, \
    epoch_date_in_zone
from tessera.functions.hashing import hash_fraction
from tessera.functions.text import normalize_name
from tessera.operators import aggregates, metrics, relational, similarity, windows
from tessera.plans.common import CURRENT_RATINGS_SQL, current_ratings, hash_fraction_sql, valid_rating
from tessera.session import cut_lineage, fresh_path, work_path
from tessera.sources.tables import read_table
from tessera.streaming import dedup_sink, merge_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


# ---------------------------------------------------------------- ingest

def ingest_ratings(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Validate raw ratings, quarantine bad rows with a reason, keep repeated deliveries once and write
    the clean table partitioned by rating day (overwriting any earlier run). Returns the written table."""
    out_path = out_path or work_path(spark, "ratings_clean", source=data_dir)
    raw = _ratings(spark, data_dir)
    reason = (F.when(F.col("rating").isNull(), F.lit("null_rating"))
               .when(~F.col("rating").between(1, 5), F.lit("rating_out_of_range"))
               .when(F.col("timesp").isNull(), F.lit("null_time")))
    (raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
        .write.mode("overwrite").parquet(out_path + "_quarantine"))
    clean = (raw.where(valid_rating()).dropDuplicates()
                .withColumn("rated_at", F.timestamp_seconds("timesp"))
                .withColumn("rated_day", epoch_to_utc_day("timesp")))
    # Range partitioning on (day, user) keeps each task to a few consecutive days (few open files) and
    # splits a busy day over several tasks instead of one.
    (clean.repartitionByRange("rated_day", "user_id").sortWithinPartitions("rated_day")
          .write.mode("overwrite").partitionBy("rated_day").parquet(out_path))
    clean = clean.select("user_id", "item_id", "rating", "timesp", "rated_at", "rated_day")
    return spark.read.schema(clean.schema).parquet(out_path).select(clean.columns)


RATINGS_INGEST_VALIDATED_SQL = """
SELECT DISTINCT user_id, item_id, rating, timesp, make_timestamp(timesp * 1000000) AS rated_at,
       CAST(make_timestamp(timesp * 1000000) AS DATE) AS rated_day
FROM ratings WHERE rating BETWEEN 1 AND 5 AND timesp IS NOT NULL"""


def upsert_latest_ratings(spark: SparkSession, data_dir: str, table_path: str | None = None,
                          batch: DataFrame | None = None) -> DataFrame:
    """Merge a batch of ratings (default: the whole ratings table) into the current-ratings table and
    return one current row per (user, item) with the number of distinct versions seen."""
    table_path = table_path or work_path(spark, "rating_batches", source=data_dir)
    batch = _ratings(spark, data_dir) if batch is None else batch
    versions = merge_table.merge_versions(table_path, batch.where(valid_rating()), ["user_id", "item_id", "rating", "timesp"])
    return merge_table.current_versions(versions, ["user_id", "item_id"], ["timesp", "rating"], ["rating", "timesp"])


RATINGS_UPSERT_LATEST_SQL = """
SELECT user_id, item_id, arg_max(rating, (timesp, rating)) AS rating, max(timesp) AS timesp,
       count(DISTINCT (rating, timesp)) AS n_versions
FROM ratings WHERE rating BETWEEN 1 AND 5 AND timesp IS NOT NULL GROUP BY user_id, item_id"""


def stream_daily_counts(spark: SparkSession, data_dir: str, source: str | None = None,
                        state_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ratings, keep each distinct valid rating once across batches and restarts, and count
    distinct ratings and raters per UTC rating day. Late rows land on their own day (no watermark)."""
    from tessera.sources.tables import stream_table
    base = state_path or work_path(spark, "streams", "ratings_daily_batches", source=source or data_dir)
    stream = (stream_table(spark, data_dir, "ratings", max_files_per_trigger, parts_dir=source)
              .where(valid_rating()).withColumn("rated_day", epoch_to_utc_day("timesp")))
    dedup_sink.run_sink(stream, base + "/table", base + "/checkpoint")
    rows = dedup_sink.read_distinct(stream, base + "/table", ["user_id", "item_id", "rating", "timesp"])
    return rows.groupBy("rated_day").agg(F.count(F.lit(1)).alias("n_ratings"),
                                         F.count_distinct("user_id").alias("n_users"))


RATINGS_STREAM_DAILY_COUNTS_SQL = """
SELECT CAST(make_timestamp(timesp * 1000000) AS DATE) AS rated_day, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users
FROM (SELECT DISTINCT user_id, item_id, rating, timesp FROM ratings
      WHERE rating BETWEEN 1 AND 5 AND timesp IS NOT NULL) GROUP BY 1"""


# ---------------------------------------------------------------- summaries

def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings as delivered, distinct raters and distinct rated items."""
    v = _ratings(spark, data_dir).where(valid_rating())
    return v.agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("item_id").alias("n_items"))


RATINGS_DISTINCT_COUNTS_SQL = """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM ratings WHERE rating BETWEEN 1 AND 5 AND timesp IS NOT NULL"""


def approx_distinct_raters(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct raters per item from mergeable HLL sketches.

    Sketches stay exact while a group is small (they keep the hashed values themselves) and switch
    to ``2^lg_config_k`` registers (relative standard error about ``1.04 / 2^(lg_config_k / 2)``, 0.8% at 14)
    once it grows, so memory per group is bounded whatever the group size.
    """
    v = _ratings(spark, data_dir).where(valid_rating())
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return v.groupBy("item_id").agg(F.hll_sketch_estimate(sketch).alias("approx_raters"))


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated item: highest and lowest valid rating, distinct raters, and its title (if known)."""
    v = _ratings(spark, data_dir).where(valid_rating())
    per = v.groupBy("item_id").agg(F.max("rating").alias("max_rating"), F.min("rating").alias("min_rating"),
                                   F.count_distinct("user_id").alias("n_raters"))
    titles = read_table(spark, data_dir, "titles").select("item_id", "title")
    return (per.join(titles, "item_id", "left")
               .select("item_id", "title", "max_rating", "min_rating", "n_raters"))


ITEM_RATING_SUMMARY_SQL = """
SELECT r.item_id, t.title, max(r.rating) AS max_rating, min(r.rating) AS min_rating,
       count(DISTINCT r.user_id) AS n_raters
FROM ratings r LEFT JOIN titles t ON r.item_id = t.item_id
WHERE r.rating BETWEEN 1 AND 5 AND r.timesp IS NOT NULL GROUP BY r.item_id, t.title"""


def items_lowest_rating_above(spark: SparkSession, data_dir: str, floor: int = 3) -> DataFrame:
    """Items whose lowest in-range rating is above ``floor`` (ranking first, filtering after)."""
    v = _ratings(spark, data_dir).where(F.col("rating").between(1, 5))
    per = v.groupBy("item_id").agg(F.min("rating").alias("min_rating"), F.count(F.lit(1)).alias("n_ratings"))
    return per.where(F.col("min_rating") > floor)


ITEMS_LOWEST_RATING_ABOVE_THREE_SQL = """
SELECT item_id, min(rating) AS min_rating, count(*) AS n_ratings FROM ratings
WHERE rating BETWEEN 1 AND 5 GROUP BY item_id HAVING min(rating) > 3"""


def top_active_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with most valid ratings (as delivered), ties by user id."""
    v = _ratings(spark, data_dir).where(valid_rating())
    return relational.top_k_by_count(v, "user_id", k, "n_ratings").select(
        F.col("rank").cast("int"), "user_id", "n_ratings")


TOP_ACTIVE_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, user_id) AS INTEGER) AS rank, user_id, n_ratings
FROM (SELECT user_id, count(*) AS n_ratings FROM ratings
      WHERE rating BETWEEN 1 AND 5 AND timesp IS NOT NULL GROUP BY user_id)
ORDER BY n_ratings DESC, user_id LIMIT 10"""


def user_top_rated_titles(spark: SparkSession, data_dir: str, user_id: int | None = None,
                          above: int = 4) -> DataFrame:
    """A user's current ratings above ``above`` with titles (default user: the most active one)."""
    ratings = _ratings(spark, data_dir)
    if user_id is None:
        user_id = top_active_users(spark, data_dir, 1).first()["user_id"]
    cur = current_ratings(ratings.where(F.col("user_id") == F.lit(user_id)))
    titles = read_table(spark, data_dir, "titles").select("item_id", "title")
    return (cur.where(F.col("rating") > above).join(titles, "item_id")
               .select("user_id", "item_id", "title", "rating"))


USER_TOP_RATED_TITLES_SQL = f"""
WITH {CURRENT_RATINGS_SQL.strip()},
top AS (SELECT user_id FROM ratings WHERE rating BETWEEN 1 AND 5 AND timesp IS NOT NULL
        GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT c.user_id, c.item_id, t.title, c.rating FROM current_ratings c JOIN top USING (user_id)
JOIN titles t ON t.item_id = c.item_id WHERE c.rating > 4"""


def user_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: current rating values sorted ascending, their count and sum."""
    cur = current_ratings(_ratings(spark, data_dir))
    return aggregates.sorted_values_per_key(cur, "user_id", "rating")


USER_RATING_LISTS_SQL = f"""
WITH {CURRENT_RATINGS_SQL.strip()}
SELECT user_id, list_sort(list(rating)) AS ratings, count(*) AS n, sum(rating)::BIGINT AS total
FROM current_ratings GROUP BY user_id"""


def item_smoothed_mean(spark: SparkSession, data_dir: str, alpha: float = 1.0, dim: int = 5) -> DataFrame:
    """Laplace (``alpha = 1``) or Lidstone smoothed mean of current ratings per item."""
    cur = current_ratings(_ratings(spark, data_dir))
    return aggregates.smoothed_mean(cur, "item_id", "rating", alpha, dim)


ITEM_SMOOTHED_MEAN_RATING_SQL = f"""
WITH {CURRENT_RATINGS_SQL.strip()}
SELECT item_id, count(*) AS n, sum(rating)::BIGINT AS total, (sum(rating) + 1.0) / (count(*) + 5.0) AS smoothed
FROM current_ratings GROUP BY item_id"""


def daily_sliding_average(spark: SparkSession, data_dir: str, size: str = "4 days", slide: str = "2 days") -> DataFrame:
    """Average ratings per day over sliding windows (days with no rows are absent), by window end."""
    rows = _ratings(spark, data_dir).where(F.col("timesp").isNotNull() & F.col("rating").isNotNull())
    day = F.timestamp_seconds(F.floor(F.col("timesp") / 86400) * 86400).alias("day")
    return windows.sliding_daily_average(rows.select(day), "day", size, slide)


RATINGS_DAILY_SLIDING_AVERAGE_SQL = """
WITH daily AS (SELECT (timesp // 86400) * 86400 AS d, count(*) AS c FROM ratings
               WHERE timesp IS NOT NULL AND rating IS NOT NULL GROUP BY 1),
w AS (SELECT (d // 172800) * 172800 AS s, c FROM daily
      UNION ALL SELECT (d // 172800) * 172800 - 172800 AS s, c FROM daily)
SELECT make_timestamp((s + 345600) * 1000000) AS window_end, avg(c) AS avg_count FROM w GROUP BY s"""


def local_time(spark: SparkSession, data_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Each timed rating rendered in UTC and in ``zone``; the session time zone does not matter."""
    r = _ratings(spark, data_dir).where(F.col("timesp").isNotNull())
    return r.select("user_id", "item_id", "timesp",
                    F.date_format(epoch_to_utc_wallclock("timesp"), "yyyy-MM-dd HH:mm:ss").alias("utc_text"),
                    format_epoch_in_zone("timesp", zone).alias("local_text"),
                    epoch_date_in_zone("timesp", zone).alias("local_date"))


RATINGS_LOCAL_TIME_SQL = """
SELECT user_id, item_id, timesp,
       strftime(make_timestamp(timesp * 1000000), '%Y-%m-%d %H:%M:%S') AS utc_text,
       strftime(timezone('Asia/Shanghai', to_timestamp(timesp)), '%Y-%m-%d %H:%M:%S') AS local_text,
       CAST(timezone('Asia/Shanghai', to_timestamp(timesp)) AS DATE) AS local_date
FROM ratings WHERE timesp IS NOT NULL"""


# ---------------------------------------------------------------- splits

def hash_split(spark: SparkSession, data_dir: str, train: float = 0.8, seed: int = 42) -> DataFrame:
    """Repeatable train/test split of current ratings from a hash of (seed, user, item)."""
    cur = current_ratings(_ratings(spark, data_dir))
    h = hash_fraction(seed, "user_id", "item_id")
    return cur.select("user_id", "item_id", "rating",
                      F.when(h < train, F.lit("train")).otherwise(F.lit("test")).alias("split"))


RATINGS_HASH_SPLIT_SQL = f"""
WITH {CURRENT_RATINGS_SQL.strip()}
SELECT user_id, item_id, rating,
       CASE WHEN {hash_fraction_sql("'42:' || user_id || ':' || item_id")} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM current_ratings"""


def distribution_loss(spark: SparkSession, data_dir: str, levels: int = 5) -> DataFrame:
    """How well an item's training ratings foretell its held-out ones: accuracy, log loss and errors of the smoothed
    share of each rating value, and the share of the ratings' variance that the squared error leaves out."""
    split = hash_split(spark, data_dir)
    seen = split.where("split = 'train'").groupBy("item_id").agg(*[F.count_if(F.col("rating") == k).alias(f"n{k}") for k in range(1, levels + 1)])
    counts = [F.coalesce(f"n{k}", F.lit(0)) for k in range(1, levels + 1)]
    total = sum(counts, F.lit(levels))
    test = split.where("split = 'test'").join(seen, "item_id", "left").select(
        (F.col("rating") - 1).alias("label"), F.array(*[(n + 1) / total for n in counts]).alias("probabilities"))
    variance = test.agg(F.var_pop("label").alias("variance"))
    found = metrics.attach_one_row(metrics.class_probability_metrics(test), variance)
    return found.select(F.col("n").alias("n_test"), "accuracy", "log_loss", "mse", "rmse", (1 - F.try_divide("mse", "variance")).alias("r2"))


RATING_DISTRIBUTION_LOSS_SQL = f"""
WITH s AS ({RATINGS_HASH_SPLIT_SQL}),
k AS (SELECT unnest(range(1, 6)) AS k),
c AS (SELECT item_id, rating AS k, count(*) AS n FROM s WHERE split = 'train' GROUP BY ALL),
i AS (SELECT DISTINCT item_id FROM s),
p AS (SELECT i.item_id, k.k, (coalesce(n, 0) + 1) / (sum(coalesce(n, 0)) OVER (PARTITION BY i.item_id) + 5) AS p
      FROM i CROSS JOIN k LEFT JOIN c ON c.item_id = i.item_id AND c.k = k.k),
b AS (SELECT item_id, arg_max(k, (p, -k)) AS best FROM p GROUP BY item_id),
t AS (SELECT s.rating, p.p, best FROM s JOIN p ON p.item_id = s.item_id AND p.k = s.rating JOIN b ON b.item_id = s.item_id
      WHERE split = 'test')
SELECT count(*) AS n_test, avg(CASE WHEN best = rating THEN 1.0 ELSE 0 END) AS accuracy, avg(-ln(p)) AS log_loss,
       avg((1 - p) ** 2) AS mse, sqrt(avg((1 - p) ** 2)) AS rmse,
       CASE WHEN var_pop(rating) > 0 THEN 1 - avg((1 - p) ** 2) / var_pop(rating) END AS r2
FROM t"""


def holdout_per_user(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10) -> DataFrame:
    """Number each user's distinct valid ratings in time order; rows ``start..stop`` are test."""
    v = _ratings(spark, data_dir).where(valid_rating()).dropDuplicates().select("user_id", "item_id", "rating", "timesp")
    numbered = windows.split_row_number(v, ["user_id"], ["timesp", "item_id", "rating"], "seq")
    return numbered.select("user_id", "item_id", "rating", "timesp", "seq").withColumn(
        "split", F.when(F.col("seq").between(start, stop), F.lit("test")).otherwise(F.lit("train")))


RATINGS_HOLDOUT_PER_USER_SQL = """
SELECT user_id, item_id, rating, timesp, CAST(seq AS INTEGER) AS seq,
       CASE WHEN seq BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timesp, item_id, rating) AS seq
      FROM (SELECT DISTINCT user_id, item_id, rating, timesp FROM ratings
            WHERE rating BETWEEN 1 AND 5 AND timesp IS NOT NULL))"""


# ---------------------------------------------------------------- similarity

def item_pair_similarities(spark: SparkSession, data_dir: str, slice_rows: int = 4096) -> DataFrame:
    """Every item pair with a common rater: co-rating sums, rater totals and four similarity scores."""
    # Current ratings feed four branches (rater sizes, both join sides, item counts); materialising them
    # once in the checkpoint folder replaces four aggregations of the raw table with one.
    cur = cut_lineage(current_ratings(_ratings(spark, data_dir)).select("user_id", "item_id", "rating"))
    scored = similarity.with_similarities(similarity.pair_statistics(cur, slice_rows=slice_rows))
    return scored.select("item_a", "item_b", "n", "na", "nb", "pearson", "shrunk", "cosine", "jaccard")


_PAIR_SCORES_SQL = """
pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n,
         sum(a.rating * b.rating)::DOUBLE AS sxy, sum(a.rating)::DOUBLE AS sx, sum(b.rating)::DOUBLE AS sy,
         sum(a.rating * a.rating)::DOUBLE AS sxx, sum(b.rating * b.rating)::DOUBLE AS syy
  FROM current_ratings a JOIN current_ratings b ON a.user_id = b.user_id AND a.item_id < b.item_id
  GROUP BY 1, 2),
cnt AS (SELECT item_id, count(*) AS c FROM current_ratings GROUP BY 1),
scored AS (
  SELECT p.item_a, p.item_b, p.n, ca.c AS na, cb.c AS nb,
         CASE WHEN sqrt(p.n * sxx - sx * sx) > 0 AND sqrt(p.n * syy - sy * sy) > 0
              THEN (p.n * sxy - sx * sy) / (sqrt(p.n * sxx - sx * sx) * sqrt(p.n * syy - sy * sy)) END AS pearson,
         sxy / (sqrt(sxx) * sqrt(syy)) AS cosine,
         p.n / (ca.c + cb.c - p.n) AS jaccard
  FROM pairs p JOIN cnt ca ON ca.item_id = p.item_a JOIN cnt cb ON cb.item_id = p.item_b)"""

ITEM_PAIR_SIMILARITIES_SQL = f"""
WITH {CURRENT_RATINGS_SQL.strip()}, {_PAIR_SCORES_SQL.strip()}
SELECT item_a, item_b, n, na, nb, pearson, pearson * n / (n + 10.0) AS shrunk, cosine, jaccard FROM scored"""


def item_similarity_top(spark: SparkSession, data_dir: str, search: str = "the", k: int = 10, slice_rows: int = 4096) -> DataFrame:
    """For each seed item whose title contains ``search`` (case-insensitive), its ``k`` most similar items
    by shrunk Pearson over current ratings, with titles and all scores.

    Only ratings of seed items are paired (seed side first), so the job never forms the full pair table.
    """
    cur = cut_lineage(current_ratings(_ratings(spark, data_dir)).select("user_id", "item_id", "rating"))
    titles = read_table(spark, data_dir, "titles").select("item_id", "title")
    seeds = titles.where(F.lower(F.col("title")).contains(search.lower())).select(F.col("item_id").alias("seed_id"))
    seed_rows = cur.join(seeds, cur["item_id"] == seeds["seed_id"], "left_semi")
    # A rater's rows are dealt to slices by item, and each seed rating goes to all of the rater's slices.
    slices = cur.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / slice_rows).cast("int").alias("_slices"))
    left = seed_rows.join(slices, "user_id").select(
        "user_id", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"), F.col("item_id").alias("item_a"), F.col("rating").alias("x"))
    right = cur.join(slices, "user_id").select(
        "user_id", F.pmod(F.xxhash64("item_id"), "_slices").cast("int").alias("_slice"), F.col("item_id").alias("item_b"), F.col("rating").alias("y"))
    pairs = left.join(right, ["user_id", "_slice"]).where(F.col("item_a") != F.col("item_b"))
    x, y = F.col("x").cast("double"), F.col("y").cast("double")
    sums = pairs.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x * y).alias("sxy"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"))
    raters = cur.groupBy("item_id").agg(F.count(F.lit(1)).alias("_c"))
    sums = (sums.join(raters.select(F.col("item_id").alias("item_a"), F.col("_c").alias("na")), "item_a")
                .join(raters.select(F.col("item_id").alias("item_b"), F.col("_c").alias("nb")), "item_b"))
    scored = similarity.with_similarities(sums).where(F.col("shrunk").isNotNull())
    w = Window.partitionBy("item_a").orderBy(F.col("shrunk").desc(), F.col("item_b").asc())
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(titles.select(F.col("item_id").alias("item_b"), "title"), "item_b", "left")
               .select(F.col("item_a").alias("seed_id"), F.col("rank").cast("int"), F.col("item_b").alias("item_id"),
                       "title", "shrunk", "pearson", "cosine", "jaccard", "n"))


def liked_title_recommendations(spark: SparkSession, data_dir: str, neighbours: int = 10, k: int = 10, liked_above: int = 4) -> DataFrame:
    """For each user, the ``k`` unrated titles that are most like the titles they liked, with the liked title behind each.

    Every item has its ``neighbours`` most similar items (shrunk Pearson above 0, six decimals, ties to the lower id). A candidate's
    score adds up its similarity to all liked items that it is a neighbour of; ``because_id`` is the most similar of them. What is
    joined to the users grows with the catalog, not with the ratings.
    """
    current = cut_lineage(current_ratings(_ratings(spark, data_dir)).select("user_id", "item_id", "rating"))
    scored = similarity.with_similarities(similarity.pair_statistics(current)).withColumn("similarity", F.round("shrunk", 6)).where("similarity > 0")
    ends = F.array(F.struct(F.col("item_a").alias("liked_id"), F.col("item_b").alias("item_id")), F.struct(F.col("item_b").alias("liked_id"), F.col("item_a").alias("item_id")))
    both = scored.select("similarity", F.inline(ends))
    place = F.row_number().over(Window.partitionBy("liked_id").orderBy(F.desc("similarity"), "item_id"))
    near = both.withColumn("place", place).where(F.col("place") <= neighbours).groupBy("liked_id").agg(
        F.collect_list(F.struct("item_id", "similarity")).alias("near"))
    # Written, so that Spark knows how small the table is and leaves the users' rows where they are.
    near_path = fresh_path(spark, "item_neighbours")
    near.write.parquet(near_path)
    near = spark.read.schema(near.schema).parquet(near_path)
    # Users are dealt out once, by their ratings. Rated items go along with the candidates and cross them out.
    by_user = current.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "user_id")
    rated = F.array(F.struct("item_id", F.lit(None).cast("double").alias("similarity")))
    found = by_user.join(near, (F.col("item_id") == F.col("liked_id")) & (F.col("rating") > liked_above), "left").select(
        "user_id", F.col("item_id").alias("from_id"), F.inline(F.concat(rated, F.coalesce("near", F.array()))))
    is_near = F.col("similarity").isNotNull()
    candidates = found.groupBy("user_id", "item_id").agg(
        F.round(F.sum("similarity"), 6).alias("score"), F.max(F.when(is_near, F.struct("similarity", (-F.col("from_id")).alias("low_id")))).alias("best"),
        F.count_if(~is_near & F.col("user_id").isNotNull()).alias("n_rated"))
    unrated = candidates.where(F.col("best").isNotNull() & (F.col("n_rated") == 0))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id"))
    top = unrated.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.join(read_table(spark, data_dir, "titles").select("item_id", "title"), "item_id", "left").select(
        "user_id", "rank", "item_id", "title", "score", (-F.col("best.low_id")).alias("because_id"))


LIKED_TITLE_RECOMMENDATIONS_SQL = f"""
WITH {CURRENT_RATINGS_SQL.strip()}, {_PAIR_SCORES_SQL.strip()},
alike AS (SELECT item_a, item_b, round(pearson * n / (n + 10.0), 6) AS s FROM scored WHERE round(pearson * n / (n + 10.0), 6) > 0),
near AS (
  SELECT * FROM (SELECT item_a AS liked_id, item_b AS item_id, s FROM alike UNION ALL SELECT item_b, item_a, s FROM alike)
  QUALIFY row_number() OVER (PARTITION BY liked_id ORDER BY s DESC, item_id) <= 10),
candidates AS (
  SELECT user_id, near.item_id, round(sum(s), 6) AS score, arg_max(liked_id, (s, -liked_id)) AS because_id
  FROM current_ratings r JOIN near ON r.item_id = liked_id
  WHERE rating > 4 AND (user_id, near.item_id) NOT IN (SELECT (user_id, item_id) FROM current_ratings)
  GROUP BY user_id, near.item_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank, item_id, title, score, because_id
FROM candidates LEFT JOIN titles USING (item_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) <= 10"""


ITEM_SIMILARITY_TOP10_SQL = f"""
WITH {CURRENT_RATINGS_SQL.strip()}, {_PAIR_SCORES_SQL.strip()},
both_ways AS (
  SELECT item_a AS seed_id, item_b AS item_id, n, pearson, cosine, jaccard FROM scored
  UNION ALL SELECT item_b, item_a, n, pearson, cosine, jaccard FROM scored),
seeds AS (SELECT item_id FROM titles WHERE lower(title) LIKE '%the%'),
ranked AS (
  SELECT b.*, pearson * n / (n + 10.0) AS shrunk,
         row_number() OVER (PARTITION BY seed_id ORDER BY pearson * n / (n + 10.0) DESC, item_id) AS rank
  FROM both_ways b WHERE seed_id IN (SELECT item_id FROM seeds) AND pearson IS NOT NULL)
SELECT r.seed_id, CAST(r.rank AS INTEGER) AS rank, r.item_id, t.title, r.shrunk, r.pearson, r.cosine, r.jaccard, r.n
FROM ranked r LEFT JOIN titles t ON t.item_id = r.item_id WHERE r.rank <= 10"""


# ---------------------------------------------------------------- names

def title_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title as an upper-case storage-safe name, flagging names produced by more than one title."""
    t = read_table(spark, data_dir, "titles").select("item_id", "title").withColumn("normalized", normalize_name("title"))
    origins = t.groupBy("normalized").agg(F.count_distinct("title").alias("_origins"))
    return (t.join(origins, "normalized")
             .select("item_id", "title", "normalized", (F.col("_origins") > 1).alias("collides")))


TITLE_NAME_NORMALIZATION_SQL = """
WITH t AS (SELECT item_id, title,
                  upper(regexp_replace(regexp_replace(title, '[()|]', '', 'g'), '[ /\\\\-]', '_', 'g')) AS normalized
           FROM titles)
SELECT item_id, title, normalized,
       (SELECT count(DISTINCT t2.title) FROM t t2 WHERE t2.normalized = t.normalized) > 1 AS collides
FROM t"""


# ---------------------------------------------------------------- factorisation

def _dense_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """Map 64-bit ids to consecutive 32-bit indexes (ordered by id). The map is written once, so every use sees the same."""
    ids = df.select(col).distinct()
    return windows.index_rows(ids, [col], out).select(col, F.col(out).cast("int").alias(out))


def _als(rank: int, iterations: int, reg: float, seed: int = 42) -> ALS:
    return ALS(rank=rank, maxIter=iterations, regParam=reg, implicitPrefs=False, userCol="u", itemCol="i",
               ratingCol="rating", coldStartStrategy="drop", seed=seed, checkpointInterval=5)


def als_recommendations(spark: SparkSession, data_dir: str, k: int = 10, rank: int = 10, iterations: int = 15,
                        reg: float = 0.1, model_path: str | None = None) -> DataFrame:
    """Fit an explicit-feedback factorisation on current ratings, save it, reload it and return each user's
    top ``k`` items (rated items may appear). 64-bit ids are mapped to dense indexes and back."""
    cur = cut_lineage(current_ratings(_ratings(spark, data_dir)).select("user_id", "item_id", "rating"))
    users, items = _dense_ids(cur, "user_id", "u"), _dense_ids(cur, "item_id", "i")
    train = cur.join(users, "user_id").join(items, "item_id").select("u", "i", F.col("rating").cast("float"))
    model = _als(rank, iterations, reg).fit(train)
    model_path = model_path or work_path(spark, "models", "als", source=data_dir)
    model.write().overwrite().save(model_path)
    users.write.mode("overwrite").parquet(model_path + "_users")
    items.write.mode("overwrite").parquet(model_path + "_items")
    loaded = ALSModel.load(model_path)
    named = lambda factors, ids, index, name: factors.join(ids, F.col("id") == F.col(index)).select(F.col(name).alias("id"), "features")
    user_factors = named(loaded.userFactors, spark.read.parquet(model_path + "_users"), "u", "user_id")
    item_factors = named(loaded.itemFactors, spark.read.parquet(model_path + "_items"), "i", "item_id")
    return similarity.greatest_products(user_factors, item_factors, k).select(
        F.col("id").alias("user_id"), "rank", F.col("other_id").alias("item_id"), F.col("score").cast("double"))


def als_holdout_rmse(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 5, reg: float = 0.1,
                     train_share: float = 0.8) -> DataFrame:
    """Hold out a hash-chosen fifth of current ratings, fit on the rest and report test RMSE.
    Test pairs whose user or item never occurs in training are dropped."""
    cur = current_ratings(_ratings(spark, data_dir))
    h = hash_fraction(42, "user_id", "item_id")
    train_raw, test_raw = cur.where(h < train_share), cur.where(h >= train_share)
    users, items = _dense_ids(train_raw, "user_id", "u"), _dense_ids(train_raw, "item_id", "i")
    train = train_raw.join(users, "user_id").join(items, "item_id").select("u", "i", F.col("rating").cast("float"))
    test = test_raw.join(users, "user_id").join(items, "item_id").select("u", "i", F.col("rating").cast("float"))
    model = _als(rank, iterations, reg).fit(train)
    pred = model.transform(test)
    parts = (train.select(F.lit(True).alias("is_train"), F.lit(None).cast("double").alias("se"))
             .unionByName(pred.select(F.lit(False).alias("is_train"),
                                      ((F.col("prediction") - F.col("rating")) ** 2).cast("double").alias("se"))))
    return parts.agg(F.count_if(F.col("is_train")).alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test"),
                     F.sqrt(F.avg("se")).alias("rmse"))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre (pipe-separated genres of the titles, trimmed, blanks dropped): rated items, current
    ratings, distinct raters and the mean current rating."""
    cur = current_ratings(_ratings(spark, data_dir))
    titles = read_table(spark, data_dir, "titles").select(
        "item_id", F.explode(F.split(F.coalesce("genres", F.lit("")), "\\|")).alias("genre"))
    genres = titles.select("item_id", F.trim("genre").alias("genre")).where(F.length("genre") > 0).distinct()
    joined = cur.join(genres, "item_id")
    return joined.groupBy("genre").agg(F.count_distinct("item_id").alias("n_items"), F.count(F.lit(1)).alias("n_ratings"),
                                       F.count_distinct("user_id").alias("n_users"), F.avg("rating").alias("mean_rating"))


GENRE_RATING_SUMMARY_SQL = f"""
WITH {CURRENT_RATINGS_SQL.strip()},
g AS (SELECT DISTINCT item_id, trim(unnest(string_split(coalesce(genres, ''), '|'))) AS genre FROM titles),
gg AS (SELECT * FROM g WHERE length(genre) > 0)
SELECT genre, count(DISTINCT c.item_id) AS n_items, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM current_ratings c JOIN gg ON gg.item_id = c.item_id GROUP BY genre"""
