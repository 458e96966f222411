"""Model evaluation over tables of labels and scores.

Every metric is an aggregate over named columns, so it can be checked against SQL and runs
distributed. Threshold curves order the distinct scores through ``prefix_sums`` (range by range),
never in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.operators.windows import prefix_sums


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """MSE, RMSE, MAE, R2 and explained variance ``mean((prediction - mean(label))^2)`` in one pass."""
    l, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    err = p - l
    one = df.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                 F.sum(err * err).alias("_sse"), F.var_pop(l).alias("_vl"), F.count(l).alias("_n"),
                 F.var_pop(p).alias("_vp"), F.avg(p).alias("_mp"), F.avg(l).alias("_ml"))
    return one.select("mse", F.sqrt("mse").alias("rmse"), "mae",
                      (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_vl") * F.col("_n"))).alias("r2"),
                      (F.col("_vp") + (F.col("_mp") - F.col("_ml")) ** 2).alias("explained_variance"))


def threshold_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """TP, FP, TN, FN, precision, recall and specificity at each distinct score taken as threshold
    (predicted positive when ``score >= threshold``). Also returns the counts at each score (``pos``, ``neg``)."""
    per = df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    totals = df.agg(F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) != 1).alias("N"))
    run = prefix_sums(per, ["threshold"], {"tp": F.col("pos").cast("bigint"), "fp": F.col("neg").cast("bigint")},
                      descending=True)
    run = attach_one_row(run, totals)
    return run.select(
        "threshold", "tp", "fp", (F.col("N") - F.col("fp")).alias("tn"), (F.col("P") - F.col("tp")).alias("fn"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
        F.when(F.col("N") > 0, (F.col("N") - F.col("fp")) / F.col("N")).alias("specificity"),
        "pos", "neg", "P", "N")


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row, as one scalar subquery (computed once,
    then inlined into every task as a constant)."""
    packed = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("_v")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in one_row.columns])


def binary_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoid areas under the ROC curve (from (0, 0)) and the precision-recall curve (from recall 0 at
    the precision of the highest threshold). Each curve segment is computed from its own row: the
    previous point is this point minus the counts at this score."""
    c = threshold_curve(df, label, score)
    tp, fp, P, N = F.col("tp"), F.col("fp"), F.col("P"), F.col("N")
    ptp, pfp = tp - F.col("pos"), fp - F.col("neg")
    tpr, fpr, ptpr, pfpr = tp / P, fp / N, ptp / P, pfp / N
    prec = tp / (tp + fp)
    pprec = F.when(ptp + pfp > 0, ptp / (ptp + pfp)).otherwise(prec)
    roc = (fpr - pfpr) * (tpr + ptpr) / 2
    pr = (tpr - ptpr) * (prec + pprec) / 2
    return c.agg(F.sum(roc).alias("roc_auc"), F.sum(pr).alias("pr_auc"))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Row counts per (actual, predicted) pair present."""
    return df.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))


def confusion_ratios(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of all rows that are correct, wrong, and in each cell (label 1 is positive)."""
    l, p = F.col(label), F.col(prediction)
    one = df.agg(F.count(F.lit(1)).alias("n"), F.count_if((l == 1) & (p == 1)).alias("_tp"),
                 F.count_if((l == 0) & (p == 1)).alias("_fp"), F.count_if((l == 0) & (p == 0)).alias("_tn"),
                 F.count_if((l == 1) & (p == 0)).alias("_fn"))
    n = F.col("n")
    return one.select("n", ((F.col("_tp") + F.col("_tn")) / n).alias("correct"),
                      ((F.col("_fp") + F.col("_fn")) / n).alias("wrong"), (F.col("_tp") / n).alias("tp"),
                      (F.col("_fp") / n).alias("fp"), (F.col("_tn") / n).alias("tn"), (F.col("_fn") / n).alias("fn"))


def multiclass_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, error, and precision, recall and F1 averaged over actual classes weighted by their size."""
    cells = df.groupBy(F.col(label).alias("c_actual"), F.col(prediction).alias("c_pred")).agg(
        F.count(F.lit(1)).alias("n"))
    actual = cells.groupBy(F.col("c_actual").alias("c")).agg(F.sum("n").alias("n_actual"))
    predicted = cells.groupBy(F.col("c_pred").alias("c")).agg(F.sum("n").alias("n_pred"))
    correct = cells.where(F.col("c_actual") == F.col("c_pred")).select(F.col("c_actual").alias("c"),
                                                                      F.col("n").alias("n_correct"))
    per = (actual.join(correct, "c", "left").join(predicted, "c", "left")
                 .fillna(0, ["n_correct", "n_pred"]))
    prec = F.when(F.col("n_pred") > 0, F.col("n_correct") / F.col("n_pred")).otherwise(F.lit(0.0))
    rec = F.col("n_correct") / F.col("n_actual")
    per = per.withColumn("precision", prec).withColumn("recall", rec).withColumn(
        "f1", F.when(F.col("precision") + F.col("recall") > 0,
                     2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
               .otherwise(F.lit(0.0)))
    total = F.sum("n_actual")
    one = per.agg((F.sum("n_correct") / total).alias("accuracy"),
                  (F.sum(F.col("precision") * F.col("n_actual")) / total).alias("precision"),
                  (F.sum(F.col("recall") * F.col("n_actual")) / total).alias("recall"),
                  (F.sum(F.col("f1") * F.col("n_actual")) / total).alias("f1"))
    return one.select("accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error"), "precision", "recall", "f1")


def class_probability_metrics(df: DataFrame, label: str = "label", probabilities: str = "probabilities") -> DataFrame:
    """Quality of class probabilities, in one row: ``n``, accuracy of the likeliest class (ties to the lowest), log loss,
    and mean squared error of the true class's probability and its root.

    ``label`` counts classes from 0. A true class of probability 0 counts as 1e-15, which keeps the log loss finite.
    """
    p = F.get(probabilities, F.col(label).cast("int"))
    likeliest = F.array_position(probabilities, F.array_max(probabilities)) - 1
    one = df.agg(F.count(label).alias("n"), F.avg((likeliest == F.col(label)).cast("double")).alias("accuracy"),
                 F.avg(-F.log(F.greatest(p, F.lit(1e-15)))).alias("log_loss"), F.avg((1 - p) ** 2).alias("mse"))
    return one.withColumn("rmse", F.sqrt("mse"))


def roc_auc_value(df: DataFrame, label: str = "label", score: str = "score") -> float:
    """ROC area as a number (for reports and checks)."""
    return binary_auc(df, label, score).first()["roc_auc"]
