import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import models
from tessera.plans import claims as K
from tessera.plans.common import hash_fraction_sql
from tests.oracle import assert_matches, duck_rows

SQL_CASES = [
    (K.loss_summary, K.CLAIMS_LOSS_SUMMARY_SQL),
    (K.complete_claims, K.CLAIMS_COMPLETE_ROWS_SQL),
    (K.claims_with_nulls, K.CLAIMS_ROWS_WITH_NULLS_SQL),
    (K.feature_selection, K.CLAIMS_FEATURE_SELECTION_SQL),
    (K.correlation_matrix, K.CLAIMS_CORRELATION_MATRIX_SQL),
    (K.regression_metrics, K.CLAIMS_REGRESSION_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, d), sql, d)


def _test_ids(d):
    cond = " AND ".join(f"{c} IS NOT NULL" for c in K._ALL_COLUMNS)
    _, ids = duck_rows(f"SELECT DISTINCT id FROM claims WHERE {cond} "
                       f"AND {hash_fraction_sql(chr(39) + '42:' + chr(39) + ' || id')} >= 0.75", d)
    return sorted(i for (i,) in ids)


# Quality is asserted at sf0.1; at sf0.01 the training part holds about 440 claims for ~125 features.
@pytest.mark.parametrize("job", [K.severity_linear, K.severity_forest, K.severity_gbt])
def test_regressors_beat_the_mean(spark, job):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = job(spark, sf001).cache()
    assert scored.columns == ["id", "label", "prediction"]
    assert sorted(r[0] for r in scored.select("id").collect()) == _test_ids(sf001)
    prepared = K.prepared_claims(spark, sf001)
    mean = prepared.where("is_train").agg(F.avg("loss")).first()[0]
    mse = scored.agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0]
    base = scored.agg(F.avg((F.col("label") - F.lit(mean)) ** 2)).first()[0]
    assert mse < base


def test_forest_importances(spark, sf001):
    imp = K.forest_importance(spark, sf001).collect()
    assert {r["feature"] for r in imp} == set(K.CLAIM_NUMERICS + K.MODEL_CATEGORIES)
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert all(r["importance"] >= 0 for r in imp)
    top5 = {r["feature"] for r in imp if r["rank"] <= 5}
    assert {"cont2", "cat1"} <= top5
    assert sorted(r["rank"] for r in imp) == list(range(1, len(imp) + 1))


def test_shapley_values_add_up(spark, sf0001):
    values = K.shapley_values(spark, sf0001).cache()
    per_row = values.groupBy("id").agg(F.sum("phi").alias("s"), F.first("base_value").alias("b"),
                                       F.first("prediction").alias("p"), F.count("*").alias("n"))
    assert per_row.where(F.col("n") != len(K.CLAIM_NUMERICS + K.MODEL_CATEGORIES)).count() == 0
    # Efficiency: per row the values plus the base value give the prediction.
    assert per_row.where(F.abs(F.col("s") + F.col("b") - F.col("p")) > 1e-6 * F.abs(F.col("p")) + 1e-6).count() == 0
    bases = [r[0] for r in values.select("base_value").distinct().collect()]
    assert max(bases) - min(bases) < 1e-6 * abs(bases[0])
    # Mean |value| is consistent per feature.
    mean_abs = values.groupBy("feature").agg(F.avg(F.abs("phi")).alias("m"), F.first("mean_abs_phi").alias("r"))
    assert mean_abs.where(F.abs(F.col("m") - F.col("r")) > 1e-9).count() == 0


def test_sampled_shapley_values_are_exact_for_a_linear_model(spark):
    """Walks from every background row give ``coefficient * (x - mean)``, whatever the order of the features."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression
    from tessera.operators import explain
    rows = spark.createDataFrame([(i, [float(i), float(i * i % 7)], 3.0 * i - 2.0 * (i * i % 7) + 1) for i in range(12)], "id int, x array<double>, label double")
    model = LinearRegression().fit(rows.withColumn("features", array_to_vector("x")))
    values = explain.shapley_values(model, rows.select("id", "x"), rows.where("id < 2").select("x"), "id", ["a", "b"]).collect()
    for r in values:
        x = r["id"] if r["feature"] == "a" else r["id"] ** 2 % 7
        assert abs(r["phi"] - (3 if r["feature"] == "a" else -2) * (x - 0.5)) < 1e-6


def test_boosted_trees_choose_between_bins_that_all_fit_their_categories(spark, sf001):
    prepared = K.prepared_claims(spark, sf001)
    encoded = K._few_bins_encoder(prepared).fit(prepared).transform(prepared)
    attributes = encoded.schema["features"].metadata["ml_attr"]["attrs"]
    assert attributes["nominal"] and all(len(a["vals"]) <= min(K.GBT_BINS) for a in attributes["nominal"])
    assert encoded.where("features is null").count() == 0 and encoded.count() == prepared.count()


def test_large_fits_run_in_no_more_tasks_than_cores():
    assert [models.training_tasks(n, 10_000, 12) for n in (0, 45_000, 450_000, 2_700_000, 10_000_000)] == [1, 5, 12, 14, 51]
