"""Bank-marketing jobs: subscription rates, category indexes, threshold curves and a feed-forward classifier.

A call record carries ten categorical columns ("unknown" is a level of its own), ten numeric
columns and the outcome ``y``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions.hashing import hash_fraction
from tessera.operators import aggregates, metrics, models
from tessera.session import work_path
from tessera.sources.tables import read_table

CATEGORIES = ["job", "marital", "education", "default", "housing", "loan", "contact", "month", "day_of_week",
              "poutcome"]
NUMERIC = ["age", "duration", "campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx", "cons_conf_idx",
           "euribor3m", "nr_employed"]


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_calls")


def _duration_score(calls: DataFrame) -> DataFrame:
    """Duration-based score ``duration / (duration + 250)`` and label ``y = 'yes'``."""
    return calls.select((F.col("duration") / (F.col("duration") + F.lit(250.0))).alias("score"),
                        (F.col("y") == "yes").cast("int").alias("label"))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and specificity at each distinct score threshold."""
    c = metrics.threshold_curve(_duration_score(_calls(spark, data_dir)))
    return c.select("threshold", "tp", "fp", "tn", "fn", "precision", "recall", "specificity")


_SCORE_SQL = "SELECT duration / (duration + 250.0) AS score, CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label FROM bank_calls"
_CURVE_SQL = f"""
s AS ({_SCORE_SQL}),
per AS (SELECT score AS threshold, sum(label) AS pos, count(*) - sum(label) AS neg FROM s GROUP BY score),
tot AS (SELECT sum(label) AS P, count(*) - sum(label) AS N FROM s),
run AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS tp,
               sum(neg) OVER (ORDER BY threshold DESC) AS fp FROM per)"""

BANK_THRESHOLD_CURVE_SQL = f"""
WITH {_CURVE_SQL.strip()}
SELECT threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, (N - fp)::BIGINT AS tn, (P - tp)::BIGINT AS fn,
       tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall,
       CASE WHEN N > 0 THEN (N - fp) / N END AS specificity
FROM run, tot"""


def binary_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid ROC and precision-recall areas of the duration-based score."""
    return metrics.binary_auc(_duration_score(_calls(spark, data_dir)))


BANK_BINARY_AUC_SQL = f"""
WITH {_CURVE_SQL.strip()},
pts AS (SELECT tp, fp, tp - pos AS ptp, fp - neg AS pfp, P, N FROM run, tot)
SELECT sum((fp / N - pfp / N) * (tp / P + ptp / P) / 2) AS roc_auc,
       sum((tp / P - ptp / P) * (tp / (tp + fp) + CASE WHEN ptp + pfp > 0 THEN ptp / (ptp + pfp) ELSE tp / (tp + fp) END) / 2) AS pr_auc
FROM pts"""


def subscription_rate_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, subscriptions, rate and share of all calls per job value."""
    return aggregates.group_share(_calls(spark, data_dir), "job", F.col("y") == "yes")


BANK_SUBSCRIPTION_RATE_BY_JOB_SQL = """
SELECT job, count(*) AS n, count(*) FILTER (WHERE y = 'yes') AS n_yes,
       count(*) FILTER (WHERE y = 'yes') / count(*) AS rate, count(*) / sum(count(*)) OVER () AS share
FROM bank_calls GROUP BY job"""


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each level of each categorical column, most frequent first, ties by level."""
    calls = _calls(spark, data_dir)
    long = calls.unpivot([], [F.col(f"`{c}`") for c in CATEGORIES], "column_name", "level")
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("level").asc())
    return counts.select("column_name", "level", (F.row_number().over(w) - 1).cast("int").alias("idx"), "n")


BANK_CATEGORY_INDEX_SQL = "WITH long AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS level FROM bank_calls" for c in CATEGORIES) + """)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level COLLATE "C") - 1 AS INTEGER) AS idx,
       count(*) AS n
FROM long GROUP BY column_name, level"""


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of ``previous``-based guesses of the previous outcome."""
    calls = _calls(spark, data_dir)
    guess = F.when(F.col("previous") == 0, F.lit("nonexistent")).otherwise(F.lit("failure"))
    return metrics.multiclass_metrics(calls.select(F.col("poutcome").alias("label"), guess.alias("prediction")))


BANK_MULTICLASS_METRICS_SQL = """
WITH s AS (SELECT poutcome AS a, CASE WHEN previous = 0 THEN 'nonexistent' ELSE 'failure' END AS p FROM bank_calls),
classes AS (SELECT a AS c, count(*) AS n_actual, count(*) FILTER (WHERE a = p) AS n_correct FROM s GROUP BY a),
preds AS (SELECT p AS c, count(*) AS n_pred FROM s GROUP BY p),
per AS (SELECT c.c, n_actual, n_correct, coalesce(n_pred, 0) AS n_pred,
               CASE WHEN coalesce(n_pred, 0) > 0 THEN n_correct / n_pred ELSE 0 END AS prec,
               n_correct / n_actual AS rec FROM classes c LEFT JOIN preds p ON p.c = c.c)
SELECT sum(n_correct) / sum(n_actual) AS accuracy, 1 - sum(n_correct) / sum(n_actual) AS error,
       sum(prec * n_actual) / sum(n_actual) AS precision, sum(rec * n_actual) / sum(n_actual) AS recall,
       sum(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END * n_actual) / sum(n_actual) AS f1
FROM per"""


def subscription_mlp(spark: SparkSession, data_dir: str, hidden: tuple[int, ...] = (32, 8, 32),
                     iteration_choices: tuple[int, ...] = (10, 25, 50, 100)) -> DataFrame:
    """Feed-forward classifier of subscription: scaled numeric columns (nulls filled with the training mean)
    and one-hot categories (every level kept), hash split 60/20/20. The number of training iterations is
    picked by ROC area on the validation part (early stopping). The model is saved and reloaded; the
    held-out part is scored, and its threshold curve and confusion matrix are written next to the model."""
    from pyspark.ml import PipelineModel
    calls = _calls(spark, data_dir).withColumn("label", (F.col("y") == "yes").cast("int"))
    for c in NUMERIC:
        calls = calls.withColumn(c, F.col(c).cast("double"))
    h = hash_fraction(42, "call_id")
    calls = calls.withColumn("part", F.when(h < 0.6, "train").when(h < 0.8, "validation").otherwise("test"))
    filled = [f"{c}__filled" for c in NUMERIC]
    idx = [f"{c}__idx" for c in CATEGORIES]
    oh = [f"{c}__oh" for c in CATEGORIES]
    stages = [StringIndexer(inputCols=CATEGORIES, outputCols=idx, handleInvalid="keep"),
              OneHotEncoder(inputCols=idx, outputCols=oh, dropLast=False, handleInvalid="keep"),
              Imputer(inputCols=NUMERIC, outputCols=filled, strategy="mean"),
              VectorAssembler(inputCols=filled, outputCol="num_raw"),
              StandardScaler(inputCol="num_raw", outputCol="num", withMean=True, withStd=True),
              VectorAssembler(inputCols=["num"] + oh, outputCol="features")]
    prep = Pipeline(stages=stages).fit(calls.where(F.col("part") == "train"))
    featured = prep.transform(calls.where(F.col("part") != "test")).select("part", "label", "features")
    width = featured.schema["features"].metadata["ml_attr"]["num_attrs"]
    featured = models.deal_out(featured, rows_per_task=10_000).cache()
    train, valid = featured.where(F.col("part") == "train"), featured.where(F.col("part") == "validation")
    best = None
    for iterations in iteration_choices:
        mlp = MultilayerPerceptronClassifier(layers=[width, *hidden, 2], maxIter=iterations, seed=42, blockSize=128)
        fitted = mlp.fit(train)
        auc = metrics.roc_auc_value(fitted.transform(valid).select("label", models.positive_probability().alias("score")))
        if best is None or auc > best[0]:
            best = (auc, fitted)
    featured.unpersist()
    base = work_path(spark, "models", "bank_mlp", source=data_dir)
    model = models.save_and_reload(PipelineModel(stages=prep.stages + [best[1]]), base + "/model")
    scored = (model.transform(calls.where(F.col("part") == "test"))
                   .select("call_id", "label", models.positive_probability().alias("score"))
                   .withColumn("prediction", (F.col("score") > 0.5).cast("int")))
    metrics.threshold_curve(scored).write.mode("overwrite").parquet(base + "/test_threshold_curve")
    metrics.confusion_matrix(scored).write.mode("overwrite").parquet(base + "/test_confusion")
    return scored
