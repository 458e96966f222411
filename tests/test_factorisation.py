import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Window, functions as F

from tessera.functions.hashing import hash_fraction
from tessera.plans import ratings as R
from tessera.plans.common import current_ratings
from tessera.session import work_path


def test_als_recommendations(spark, sf001):
    recs = R.als_recommendations(spark, sf001).cache()
    cur = current_ratings(spark.read.parquet(f"{sf001}/ratings.parquet"))
    users = {r[0] for r in cur.select("user_id").distinct().collect()}
    items = {r[0] for r in cur.select("item_id").distinct().collect()}
    rows = recs.collect()
    assert {r["user_id"] for r in rows} == users
    assert all(r["item_id"] in items and 1 <= r["rank"] <= 10 for r in rows)
    w = Window.partitionBy("user_id").orderBy("rank")
    assert recs.withColumn("prev", F.lag("score").over(w)).where(F.col("prev") < F.col("score")).count() == 0
    assert recs.groupBy("user_id").count().where(F.col("count") != 10).count() == 0
    # The saved model reloads and scores the training pairs the same way; it beats the global mean.
    path = work_path(spark, "models", "als", source=sf001)
    model = ALSModel.load(path)
    umap, imap = spark.read.parquet(path + "_users"), spark.read.parquet(path + "_items")
    train = cur.join(umap, "user_id").join(imap, "item_id").select("u", "i", F.col("rating").cast("float"))
    pred = model.transform(train)
    mse = pred.agg(F.avg((F.col("prediction") - F.col("rating")) ** 2)).first()[0]
    mean = train.agg(F.avg("rating")).first()[0]
    base = train.agg(F.avg((F.col("rating") - F.lit(mean)) ** 2)).first()[0]
    assert mse < base
    again = ALSModel.load(path).transform(train).select("u", "i", F.col("prediction").alias("p2"))
    assert pred.join(again, ["u", "i"]).where(F.abs(F.col("prediction") - F.col("p2")) > 1e-6).count() == 0


def _holdout(spark, sf001):
    row = R.als_holdout_rmse(spark, sf001).first()
    cur = current_ratings(spark.read.parquet(f"{sf001}/ratings.parquet")).withColumn(
        "train", hash_fraction(42, "user_id", "item_id") < 0.8)
    train, test = cur.where("train"), cur.where("not train")
    kept = test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("item_id").distinct(), "item_id", "left_semi")
    mean = train.agg(F.avg("rating")).first()[0]
    base = kept.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    return row, train.count(), kept.count(), base


def test_als_holdout_counts(spark, sf001):
    row, n_train, n_test, _ = _holdout(spark, sf001)
    assert row["n_train"] == n_train and row["n_test"] == n_test and row["rmse"] > 0


@pytest.mark.xfail(strict=True, reason="rank 10, 5 iterations, reg 0.1 give test RMSE 1.60 against 1.14 for the "
                                       "training mean on these ratings (no learnable user-item interaction)")
def test_als_holdout_beats_mean(spark, sf001):
    row, _, _, base = _holdout(spark, sf001)
    assert row["rmse"] < base
