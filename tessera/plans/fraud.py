"""Card-fraud jobs: time bands, amount statistics, re-balancing, clustering, autoencoder anomalies and
a classifier on the autoencoder's code.

Transactions over two days carry 28 anonymised components, an amount (nullable) and the fraud
label; identical copies of a transaction may be delivered.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.dates import day_and_offset
from tessera.functions.hashing import hash_fraction
from tessera.operators import aggregates, anomaly, metrics, models, windows
from tessera.plans.common import hash_fraction_sql
from tessera.session import cut_lineage, work_path
from tessera.sources.tables import CARD_COMPONENTS, read_table, stream_table
from tessera.streaming import dedup_sink
from tessera.streaming.dedup_sink import read_if_exists

AE_FEATURES = CARD_COMPONENTS + ["amount"]


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def time_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day number, second of day and time-of-day band; the band edges are the per-day exact quartiles of
    the second of day, averaged over days (upper edges inclusive)."""
    t = _txns(spark, data_dir)
    day, offset = day_and_offset("time_s")
    t = t.select("txn_id", "time_s", day.alias("day"), offset.alias("offset"))
    per_day = aggregates.exact_quantiles(t, ["day"], "offset", {"q1": 0.25, "q2": 0.5, "q3": 0.75})
    cuts = per_day.agg(F.avg("q1").alias("c1"), F.avg("q2").alias("c2"), F.avg("q3").alias("c3"))
    band = (F.when(F.col("offset") <= F.col("c1"), "q1").when(F.col("offset") <= F.col("c2"), "q2")
             .when(F.col("offset") <= F.col("c3"), "q3").otherwise("q4"))
    return metrics.attach_one_row(t, cuts).select("txn_id", "time_s", "day", "offset", band.alias("band"))


FRAUD_TIME_BANDS_SQL = """
WITH t AS (SELECT txn_id, time_s, CAST(greatest(ceil(time_s / 86400.0), 1) AS INTEGER) AS day FROM card_txns),
o AS (SELECT txn_id, time_s, day, time_s - 86400.0 * (day - 1) AS "offset" FROM t),
q AS (SELECT day, quantile_disc("offset", 0.25) AS q1, quantile_disc("offset", 0.5) AS q2,
             quantile_disc("offset", 0.75) AS q3 FROM o GROUP BY day),
c AS (SELECT avg(q1) AS c1, avg(q2) AS c2, avg(q3) AS c3 FROM q)
SELECT txn_id, time_s, day, "offset",
       CASE WHEN "offset" <= c1 THEN 'q1' WHEN "offset" <= c2 THEN 'q2' WHEN "offset" <= c3 THEN 'q3' ELSE 'q4' END AS band
FROM o, c"""


def amount_histogram(spark: SparkSession, data_dir: str, low: float = 0.0, high: float = 2500.0,
                     bins: int = 10) -> DataFrame:
    """Counts of amounts per class in equal-width bins (0 below ``low``, ``bins + 1`` at or above ``high``)."""
    t = _txns(spark, data_dir).dropDuplicates()
    return aggregates.fixed_width_histogram(t, "amount", ["class"], low, high, bins)


FRAUD_AMOUNT_HISTOGRAM_SQL = """
SELECT class, CASE WHEN amount < 0 THEN 0 WHEN amount >= 2500 THEN 11 ELSE CAST(floor(amount / 250) AS INTEGER) + 1 END AS bin,
       count(*) AS n
FROM (SELECT DISTINCT * FROM card_txns) WHERE amount IS NOT NULL GROUP BY 1, 2"""


def amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of amount per class (always actual values)."""
    t = _txns(spark, data_dir).dropDuplicates()
    return aggregates.exact_quantiles(t, ["class"], "amount", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).select(
        "class", "n", "q25", "q50", "q75")


FRAUD_AMOUNT_QUARTILES_SQL = """
SELECT class, count(amount) AS n, quantile_disc(amount, 0.25) AS q25, quantile_disc(amount, 0.5) AS q50,
       quantile_disc(amount, 0.75) AS q75
FROM (SELECT DISTINCT * FROM card_txns) WHERE amount IS NOT NULL GROUP BY class"""


def oversample_frauds(df: DataFrame, label: str = "class") -> DataFrame:
    """Every class-0 row once and every class-1 row ``k = max(1, floor(n0 / n1))`` times, numbered by ``copy``."""
    counts = df.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))
    k = F.greatest(F.lit(1), F.floor(F.try_divide(F.col("n0"), F.col("n1")))).cast("int")
    with_k = metrics.attach_one_row(df, counts.select(F.coalesce(k, F.lit(1)).alias("_k")))
    copies = F.when(F.col(label) == 1, F.sequence(F.lit(1), F.col("_k"))).otherwise(F.array(F.lit(1)))
    return with_k.withColumn("copy", F.explode(copies)).drop("_k")


def oversampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance by repeating each fraud transaction ``floor(n0 / n1)`` times."""
    t = _txns(spark, data_dir).dropDuplicates()
    return oversample_frauds(t).select("txn_id", "class", "copy")


FRAUD_OVERSAMPLED_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_txns),
k AS (SELECT greatest(1, CAST(floor(count(*) FILTER (WHERE class = 0) / count(*) FILTER (WHERE class = 1)) AS INTEGER)) AS k FROM t)
SELECT txn_id, class, CAST(c AS INTEGER) AS copy
FROM t, k, LATERAL unnest(CASE WHEN class = 1 THEN range(1, k + 1) ELSE [1] END) AS u(c)"""


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive row numbers from 0 by time (then id), computed range by range."""
    t = _txns(spark, data_dir).select("txn_id", "time_s")
    return windows.index_rows(t, ["time_s", "txn_id"]).select("idx", "txn_id", "time_s")


CARD_TXNS_ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY time_s, txn_id) - 1 AS idx, txn_id, time_s FROM card_txns"""


def stream_hourly(spark: SparkSession, data_dir: str, source: str | None = None, state_path: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream transactions, keep each id once across batches and restarts, and total count and amount per
    hour and class."""
    base = state_path or work_path(spark, "streams", "card_hourly_batches", source=source or data_dir)
    stream = (stream_table(spark, data_dir, "card_txns", max_files_per_trigger, parts_dir=source)
              .select("txn_id", "time_s", "amount", "class",
                      F.floor(F.col("time_s") / 3600).cast("bigint").alias("hour")))
    dedup_sink.run_sink(stream, base + "/table", base + "/checkpoint")
    rows = dedup_sink.read_distinct(stream, base + "/table", ["txn_id"])
    return rows.groupBy("hour", "class").agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("amount", F.lit(0.0))).alias("amount"))


CARD_TXNS_STREAM_HOURLY_SQL = """
SELECT CAST(floor(time_s / 3600) AS BIGINT) AS hour, class, count(*) AS n, sum(coalesce(amount, 0)) AS amount
FROM (SELECT DISTINCT ON (txn_id) * FROM card_txns) GROUP BY 1, 2"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual class against ``sum of squared components > its mean`` as a prediction."""
    t = _txns(spark, data_dir).dropDuplicates()
    s = sum((F.col(c) * F.col(c) for c in CARD_COMPONENTS[1:]), F.col(CARD_COMPONENTS[0]) * F.col(CARD_COMPONENTS[0]))
    scored = t.select(F.col("class").alias("label"), s.alias("s"))
    mean = scored.agg(F.avg("s").alias("_mean"))
    flagged = metrics.attach_one_row(scored, mean).select("label", (F.col("s") > F.col("_mean")).cast("int").alias("prediction"))
    return metrics.confusion_matrix(flagged)


FRAUD_CONFUSION_MATRIX_SQL = f"""
WITH s AS (SELECT class, {" + ".join(f"{c} * {c}" for c in CARD_COMPONENTS)} AS s FROM (SELECT DISTINCT * FROM card_txns))
SELECT class AS actual, CASE WHEN s > (SELECT avg(s) FROM s) THEN 1 ELSE 0 END AS predicted, count(*) AS n
FROM s GROUP BY 1, 2"""


def kmeans_two_clusters(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """k-means (k = 2) on (v1, v2) with the squared-Euclidean silhouette of the assignment."""
    t = _txns(spark, data_dir).dropDuplicates(["txn_id"])
    feats = VectorAssembler(inputCols=["v1", "v2"], outputCol="features").transform(t.select("txn_id", "v1", "v2"))
    feats = feats.cache()
    model = KMeans(k=k, seed=42, maxIter=50, tol=1e-6).fit(feats)
    assigned = model.transform(feats).withColumnRenamed("prediction", "cluster")
    sil = ClusteringEvaluator(predictionCol="cluster", distanceMeasure="squaredEuclidean").evaluate(assigned)
    out = assigned.select("txn_id", F.col("cluster").cast("int"), F.lit(float(sil)).alias("silhouette"))
    return out


def _autoencoder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _txns(spark, data_dir).dropDuplicates().where(F.col("amount").isNotNull())
    return anomaly.standardized_array(t, AE_FEATURES)


def _fit_or_load(spark: SparkSession, data_dir: str, rows: DataFrame, steps: int) -> anomaly.Autoencoder:
    model, _ = anomaly.fit_autoencoder(rows, [len(AE_FEATURES), 10, 2, 10, len(AE_FEATURES)], steps=steps)
    path = work_path(spark, "models", "fraud_autoencoder", source=data_dir)
    anomaly.save_autoencoder(spark, model, path)
    return anomaly.load_autoencoder(spark, path)


def autoencoder_flags(spark: SparkSession, data_dir: str, steps: int = 150) -> DataFrame:
    """Train the 29-10-2-10-29 tanh autoencoder, score mean squared reconstruction error per transaction
    and flag errors strictly above the mean error; confusion counts of the flag are written next to the model."""
    rows = _autoencoder_rows(spark, data_dir)
    model = _fit_or_load(spark, data_dir, rows, steps)
    scored = cut_lineage(anomaly.reconstruction_error(rows.select("txn_id", "class", "x"), model).drop("x"))
    mean = scored.agg(F.avg("error").alias("_mean"))
    out = metrics.attach_one_row(scored, mean).select("txn_id", "class", "error", (F.col("error") > F.col("_mean")).alias("flagged"))
    metrics.confusion_matrix(out.select(F.col("class").alias("label"), F.col("flagged").cast("int").alias("prediction"))) \
        .write.mode("overwrite").parquet(work_path(spark, "models", "fraud_autoencoder_confusion", source=data_dir))
    return out


#: Seconds of the first day, whose transactions train the model that scores later ones.
TRAINING_SECONDS = 86_400


def _scorer(spark: SparkSession, data_dir: str, base: str, steps: int) -> tuple[anomaly.Autoencoder, list[float], list[float], float]:
    """Model, feature means, deviations and threshold, as saved. They are fitted once: a restarted stream scores on with them."""
    if read_if_exists(spark, base + "/scales") is None:
        first_day = _txns(spark, data_dir).where((F.col("time_s") <= TRAINING_SECONDS) & F.col("amount").isNotNull()).dropDuplicates(["txn_id"])
        means, deviations = anomaly.column_scales(first_day, AE_FEATURES)
        rows = anomaly.scaled_array(first_day, AE_FEATURES, means, deviations).select("txn_id", "x")
        model, _ = anomaly.fit_autoencoder(rows, [len(AE_FEATURES), 10, 2, 10, len(AE_FEATURES)], steps=steps)
        anomaly.save_autoencoder(spark, model, base + "/model")
        threshold = anomaly.reconstruction_error(rows, model).agg(F.avg("error")).first()[0]
        # Written last: it tells that the model is complete.
        spark.createDataFrame([(means, deviations, threshold)], "means array<double>, deviations array<double>, threshold double") \
             .write.mode("overwrite").parquet(base + "/scales")
    saved = spark.read.parquet(base + "/scales").first()
    return anomaly.load_autoencoder(spark, base + "/model"), saved["means"], saved["deviations"], saved["threshold"]


def stream_scoring(spark: SparkSession, data_dir: str, source: str | None = None, state_path: str | None = None,
                   max_files_per_trigger: int | None = None, steps: int = 150) -> DataFrame:
    """Stream transactions, score those after the first day with an autoencoder trained on the first day, and flag
    errors above the mean error of the training rows. A transaction counts once across batches and restarts."""
    base = state_path or work_path(spark, "streams", "card_scoring", source=source or data_dir)
    model, means, deviations, threshold = _scorer(spark, data_dir, base, steps)
    later = (stream_table(spark, data_dir, "card_txns", max_files_per_trigger, parts_dir=source)
             .where((F.col("time_s") > TRAINING_SECONDS) & F.col("amount").isNotNull()))
    scaled = anomaly.scaled_array(later, AE_FEATURES, means, deviations).select("txn_id", "class", "x")
    stream = anomaly.reconstruction_error(scaled, model).drop("x")
    dedup_sink.run_sink(stream, base + "/table", base + "/checkpoint")
    rows = dedup_sink.read_distinct(stream, base + "/table", ["txn_id"])
    return rows.select("txn_id", "class", "error", F.lit(threshold).alias("threshold"), (F.col("error") > threshold).alias("flagged"))


def pretrained_classifier(spark: SparkSession, data_dir: str, steps: int = 150) -> DataFrame:
    """Logistic regression on the autoencoder's frozen 2-wide code, trained on a class-balanced hash split."""
    rows = _autoencoder_rows(spark, data_dir)
    model = _fit_or_load(spark, data_dir, rows, steps)
    coded = anomaly.hidden_features(rows.select("txn_id", "class", "x"), model, layer=1).drop("x")
    coded = coded.withColumn("features", array_to_vector("code")).withColumn("is_train", hash_fraction(42, "txn_id") < 0.8)
    train = oversample_frauds(coded.where("is_train")).withColumn("label", F.col("class").cast("double")).cache()
    lr = LogisticRegression(maxIter=100, regParam=0.0).fit(train)
    train.unpersist()
    test = coded.where(~F.col("is_train"))
    return (lr.transform(test).select("txn_id", "class", models.positive_probability().alias("score"))
              .withColumn("prediction", (F.col("score") > 0.5).cast("int")))
