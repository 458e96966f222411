import pytest
from pyspark.sql import functions as F

from tessera.plans import ratings as R
from tests.oracle import assert_matches

SQL_CASES = [
    (R.ingest_ratings, R.RATINGS_INGEST_VALIDATED_SQL),
    (R.upsert_latest_ratings, R.RATINGS_UPSERT_LATEST_SQL),
    (R.distinct_counts, R.RATINGS_DISTINCT_COUNTS_SQL),
    (R.item_rating_summary, R.ITEM_RATING_SUMMARY_SQL),
    (R.items_lowest_rating_above, R.ITEMS_LOWEST_RATING_ABOVE_THREE_SQL),
    (R.top_active_users, R.TOP_ACTIVE_USERS_SQL),
    (R.user_top_rated_titles, R.USER_TOP_RATED_TITLES_SQL),
    (R.user_rating_lists, R.USER_RATING_LISTS_SQL),
    (R.item_smoothed_mean, R.ITEM_SMOOTHED_MEAN_RATING_SQL),
    (R.daily_sliding_average, R.RATINGS_DAILY_SLIDING_AVERAGE_SQL),
    (R.local_time, R.RATINGS_LOCAL_TIME_SQL),
    (R.hash_split, R.RATINGS_HASH_SPLIT_SQL),
    (R.holdout_per_user, R.RATINGS_HOLDOUT_PER_USER_SQL),
    (R.item_pair_similarities, R.ITEM_PAIR_SIMILARITIES_SQL),
    (R.item_similarity_top, R.ITEM_SIMILARITY_TOP10_SQL),
    (R.title_name_normalization, R.TITLE_NAME_NORMALIZATION_SQL),
    (R.stream_daily_counts, R.RATINGS_STREAM_DAILY_COUNTS_SQL),
    (R.genre_rating_summary, R.GENRE_RATING_SUMMARY_SQL),
    (R.liked_title_recommendations, R.LIKED_TITLE_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", SQL_CASES[:12], ids=[c[0].__name__ for c in SQL_CASES[:12]])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def test_approx_distinct_within_bounds(spark, sf001):
    from tests.oracle import duck_rows
    got = {r["item_id"]: r["approx_raters"] for r in R.approx_distinct_raters(spark, sf001).collect()}
    _, exact = duck_rows("SELECT item_id, count(DISTINCT user_id) FROM ratings "
                         "WHERE rating BETWEEN 1 AND 5 AND timesp IS NOT NULL GROUP BY 1", sf001)
    assert set(got) == {k for k, _ in exact}
    for k, n in exact:
        assert abs(got[k] - n) <= max(0.06 * n, 0.5)


def test_upsert_order_free_and_idempotent(spark, sf001):
    import tempfile
    table = tempfile.mkdtemp(prefix="upsert-") + "/t"
    raw = spark.read.parquet(f"{sf001}/ratings.parquet")
    h = F.pmod(F.xxhash64("user_id", "item_id", "timesp", "rating"), F.lit(3))
    batches = [raw.where(h == i) for i in range(3)]
    for b in (batches[2], batches[0], batches[2], batches[1]):
        out = R.upsert_latest_ratings(spark, sf001, table_path=table, batch=b)
    assert_matches(out, R.RATINGS_UPSERT_LATEST_SQL, sf001)


def test_split_row_number_equals_plain_row_number(spark, sf001):
    from pyspark.sql import Window
    from tessera.operators import windows
    v = spark.read.parquet(f"{sf001}/ratings.parquet").where("rating between 1 and 5 and timesp is not null").dropDuplicates()
    order = ["timesp", "item_id", "rating"]
    split = windows.split_row_number(v, ["user_id"], order, "seq")
    plain = v.withColumn("seq", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    assert split.count() == plain.count()
    assert split.select(plain.columns).exceptAll(plain).count() == 0


def test_holdout_with_split_users_matches_sql(spark, sf001):
    assert_matches(R.holdout_per_user(spark, sf001), R.RATINGS_HOLDOUT_PER_USER_SQL, sf001)


def test_recommendations_deal_users_out_once(spark, sf0001):
    plan = R.liked_title_recommendations(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 1
