import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import anomaly, metrics
from tessera.plans import fraud as Q
from tessera.plans.common import hash_fraction_sql
from tests.oracle import assert_matches, duck_rows

SQL_CASES = [
    (Q.time_bands, Q.FRAUD_TIME_BANDS_SQL),
    (Q.amount_histogram, Q.FRAUD_AMOUNT_HISTOGRAM_SQL),
    (Q.amount_quartiles, Q.FRAUD_AMOUNT_QUARTILES_SQL),
    (Q.oversampled, Q.FRAUD_OVERSAMPLED_SQL),
    (Q.row_index, Q.CARD_TXNS_ROW_INDEX_SQL),
    (Q.confusion_matrix, Q.FRAUD_CONFUSION_MATRIX_SQL),
    (Q.stream_hourly, Q.CARD_TXNS_STREAM_HOURLY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, d), sql, d)


def test_day_and_offset_hand_worked(spark):
    from tessera.functions.dates import day_and_offset
    df = spark.createDataFrame([(0.0,), (86400.0,), (86401.0,)], "s double")
    d, o = day_and_offset("s")
    assert [(r[0], r[1]) for r in df.select(d, o).collect()] == [(1, 0.0), (1, 86400.0), (2, 1.0)]


def test_autoencoder_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(7, 5))
    m = anomaly.Autoencoder([5, 4, 2, 4, 5], seed=3)
    _, g = m.loss_and_grad(x)
    flat = m.flat()
    eps = 1e-6
    for i in rng.choice(flat.size, 12, replace=False):
        up, dn = flat.copy(), flat.copy()
        up[i] += eps
        dn[i] -= eps
        m.set_flat(up)
        lu, _ = m.loss_and_grad(x)
        m.set_flat(dn)
        ld, _ = m.loss_and_grad(x)
        assert abs((lu - ld) / (2 * eps) - g[i]) < 1e-5 * max(1.0, abs(g[i]))


def test_equal_rows_weigh_as_often_as_they_occur():
    x, m = np.random.default_rng(7).normal(size=(4, 6)), anomaly.Autoencoder([6, 3, 6])
    loss, gradient = m.loss_and_grad(np.repeat(x, [1, 3, 2, 1], axis=0))
    weighted = m.loss_and_grad(x, np.array([1, 3, 2, 1]))
    assert np.isclose(weighted[0], loss) and np.allclose(weighted[1], gradient)


def test_autoencoder_flags(spark, sf001):
    out = Q.autoencoder_flags(spark, sf001, steps=150).cache()
    _, ids = duck_rows("SELECT DISTINCT txn_id FROM card_txns WHERE amount IS NOT NULL", sf001)
    assert sorted(r[0] for r in out.select("txn_id").collect()) == sorted(i for (i,) in ids)
    assert out.where(F.col("error") < 0).count() == 0
    mean = out.agg(F.avg("error")).first()[0]
    assert out.where((F.col("error") > mean) != F.col("flagged")).count() == 0
    assert metrics.roc_auc_value(out.select(F.col("class").alias("label"), F.col("error").alias("score"))) > 0.8


def test_pretrained_classifier(spark, sf001):
    out = Q.pretrained_classifier(spark, sf001, steps=150).cache()
    _, ids = duck_rows(f"SELECT DISTINCT txn_id FROM card_txns WHERE amount IS NOT NULL AND "
                       f"{hash_fraction_sql(chr(39) + '42:' + chr(39) + ' || txn_id')} >= 0.8", sf001)
    assert sorted(r[0] for r in out.select("txn_id").collect()) == sorted(i for (i,) in ids)
    assert metrics.roc_auc_value(out.select(F.col("class").alias("label"), "score")) > 0.75


def test_kmeans_assignment_is_nearest_centre(spark, sf001):
    out = Q.kmeans_two_clusters(spark, sf001)
    t = spark.read.parquet(os.path.join(sf001, "card_txns.parquet")).dropDuplicates(["txn_id"]).select("txn_id", "v1", "v2")
    j = out.join(t, "txn_id").cache()
    centres = {r["cluster"]: (r["a"], r["b"]) for r in j.groupBy("cluster").agg(F.avg("v1").alias("a"), F.avg("v2").alias("b")).collect()}
    assert set(centres) == {0, 1}
    rows = j.collect()
    for r in rows:
        d = {c: (r["v1"] - a) ** 2 + (r["v2"] - b) ** 2 for c, (a, b) in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9
    sil = rows[0]["silhouette"]
    assert -1 <= sil <= 1


def test_stream_hourly_types(spark, sf001):
    assert [f.dataType.simpleString() for f in Q.stream_hourly(spark, sf001).schema.fields] == [
        "bigint", "int", "bigint", "double"]


def test_stream_scores_survive_a_restart(spark, sf0001, tmp_path):
    from tessera.plans import fraud
    rows = spark.read.parquet(f"{sf0001}/card_txns.parquet")
    parts = str(tmp_path / "parts")
    rows.where("txn_id % 2 = 0").coalesce(1).write.parquet(parts)
    fraud.stream_scoring(spark, sf0001, source=parts, state_path=str(tmp_path / "state"), steps=5).count()
    rows.where("txn_id % 2 = 1 or txn_id % 3 = 0").coalesce(1).write.mode("append").parquet(parts)
    got = fraud.stream_scoring(spark, sf0001, source=parts, state_path=str(tmp_path / "state"), steps=5)
    once = fraud.stream_scoring(spark, sf0001, source=f"{sf0001}/card_txns.parq[u]et", state_path=str(tmp_path / "other"), steps=5)
    assert got.count() == rows.where("time_s > 86400 and amount is not null").select("txn_id").distinct().count()
    far = got.alias("a").join(once.alias("b"), "txn_id").where("abs(a.error - b.error) > 1e-6 or a.class <> b.class")
    assert once.count() == got.count() and far.count() == 0


def test_gradient_of_many_rows_takes_little_memory():
    x = np.random.default_rng(4).normal(size=(200_000, 30))
    model = anomaly.Autoencoder([30, 10, 2, 10, 30])
    tracemalloc.start()
    loss, gradient = model.loss_and_grad(x, np.full(len(x), 2.0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    halves = [model.loss_and_grad(part) for part in np.array_split(x, 20)]
    assert peak < x.nbytes
    assert np.isclose(loss, 2 * sum(h[0] for h in halves)) and np.allclose(gradient, 2 * sum(h[1] for h in halves))
