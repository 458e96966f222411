"""Per-row, per-feature Shapley values of any fitted model that scores a feature vector.

Sampling estimator over permutations (Strumbelj and Kononenko, 2014). For each row and each of
``m`` background rows, a pseudo-random feature order (from a hash of row, sample and feature) is
walked from the background row to the row itself, switching one feature at a time; the change in
the model output at each step is that feature's contribution. Each row is walked once from every
background row, so per row the values plus the base value (mean model output over the background)
add up to the row's own prediction exactly. Work is ``rows x m x (features + 1)`` model evaluations,
all done by ``model.transform`` in the executors; the background is a small, bounded table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window, functions as F


def shapley_values(model, rows: DataFrame, background: DataFrame, id_col: str, feature_names: list[str],
                   x_col: str = "x", features_col: str = "features", prediction_col: str = "prediction",
                   seed: int = 7) -> DataFrame:
    """Rows ``(id, feature, phi, base_value, prediction)``.

    ``rows`` and ``background`` hold the feature values as ``array<double>`` in ``x_col`` (in the order
    of ``feature_names``); ``background`` has at most a few dozen rows and is broadcast.
    """
    d = len(feature_names)
    bg = background.select(F.col(x_col).alias("_z")).withColumn("_m", F.row_number().over(Window.orderBy(F.col("_z").cast("string"))) - 1)
    m = bg.count()
    bg = F.broadcast(bg)
    walks = (rows.select(F.col(id_col).alias("_id"), F.col(x_col).alias("_x"))
                 .withColumn("_m", F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
                 .join(bg, "_m"))
    # Rank of each feature in this walk's order: sort features by a hash of (row, sample, feature).
    keyed = F.transform(F.sequence(F.lit(0), F.lit(d - 1)),
                        lambda j: F.struct(F.xxhash64(F.lit(seed), F.col("_id"), F.col("_m"), j).alias("h"), j.alias("j")))
    order = F.transform(F.array_sort(keyed), lambda s: s["j"])
    walks = walks.withColumn("_order", order)
    steps = walks.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(d))))
    # Features placed before step k take the row's value, the rest the background value.
    placed = F.slice(F.col("_order"), 1, F.col("_k"))
    point = F.transform(F.sequence(F.lit(0), F.lit(d - 1)),
                        lambda j: F.when(F.array_contains(placed, j), F.element_at(F.col("_x"), j + 1))
                                   .otherwise(F.element_at(F.col("_z"), j + 1)))
    steps = steps.withColumn(features_col, array_to_vector(point))
    scored = model.transform(steps).select("_id", "_m", "_k", "_order", F.col(prediction_col).alias("_f"))
    w = Window.partitionBy("_id", "_m").orderBy("_k")
    whole = Window.partitionBy("_id", "_m")
    delta = (scored.withColumn("_df", F.col("_f") - F.lag("_f").over(w))
                   .withColumn("_f0", F.min(F.when(F.col("_k") == 0, F.col("_f"))).over(whole))
                   .withColumn("_fx", F.min(F.when(F.col("_k") == d, F.col("_f"))).over(whole)))
    contrib = delta.where(F.col("_k") > 0).withColumn("_j", F.element_at("_order", F.col("_k")))
    names = F.array(*[F.lit(n) for n in feature_names])
    per = contrib.groupBy("_id", "_j").agg(F.avg("_df").alias("phi"), F.avg("_f0").alias("base_value"),
                                           F.avg("_fx").alias("prediction"))
    return per.select(F.col("_id").alias(id_col), F.element_at(names, F.col("_j") + 1).alias("feature"),
                      "phi", "base_value", "prediction")


def linear_shapley_values(rows: DataFrame, id_col: str, slots: list[str], coefficients: np.ndarray, means: np.ndarray,
                          intercept: float, features_col: str = "features") -> DataFrame:
    """Exact Shapley values of a linear model: rows ``(id, feature, phi, base_value, prediction)``.

    ``slots`` names the feature behind each place of the vector; places of one feature are added up. ``means`` are the
    vector's means over the background, whose mean prediction is the base value.
    """
    names = sorted(set(slots), key=slots.index)
    groups = np.zeros((len(slots), len(names)))
    groups[np.arange(len(slots)), [names.index(s) for s in slots]] = coefficients
    shift, base = means @ groups, float(intercept + means @ coefficients)

    def explain(batches):
        for pdf in batches:
            phi = np.stack(pdf["x"].to_numpy()) @ groups - shift if len(pdf) else np.zeros((0, len(names)))
            yield pd.DataFrame({"id": np.repeat(pdf["id"].to_numpy(), len(names)), "feature": names * len(pdf), "phi": phi.reshape(-1),
                                "base_value": base, "prediction": np.repeat(phi.sum(axis=1) + base, len(names))})

    kind = rows.schema[id_col].dataType.simpleString()
    found = rows.select(F.col(id_col).alias("id"), vector_to_array(features_col).alias("x")).mapInPandas(
        explain, f"id {kind}, feature string, phi double, base_value double, prediction double")
    return found.withColumnRenamed("id", id_col)


def mean_abs_by_feature(values: DataFrame) -> DataFrame:
    """Mean absolute Shapley value per feature (global importance)."""
    return values.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
