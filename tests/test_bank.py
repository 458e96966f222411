import os

import pytest

from tessera.operators import metrics, models
from tessera.plans import bank as B
from tessera.plans.common import hash_fraction_sql
from tests.oracle import assert_matches, duck_rows

SQL_CASES = [
    (B.threshold_curve, B.BANK_THRESHOLD_CURVE_SQL),
    (B.binary_auc, B.BANK_BINARY_AUC_SQL),
    (B.subscription_rate_by_job, B.BANK_SUBSCRIPTION_RATE_BY_JOB_SQL),
    (B.category_index, B.BANK_CATEGORY_INDEX_SQL),
    (B.multiclass_metrics, B.BANK_MULTICLASS_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, d), sql, d)


def test_auc_hand_worked(spark):
    df = spark.createDataFrame([(1, 1.0), (0, 1.0), (1, 0.0), (0, 0.0), (0, 0.0)], "label int, score double")
    r = metrics.binary_auc(df).first()
    assert abs(r["roc_auc"] - 0.583333) < 1e-6 and abs(r["pr_auc"] - 0.475) < 1e-9


# Quality is asserted at sf0.1 (6,000 training calls); sf0.01 trains on about 600.
def test_mlp_scores_test_calls(spark):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = B.subscription_mlp(spark, sf001).cache()
    _, ids = duck_rows(f"SELECT call_id FROM bank_calls WHERE {hash_fraction_sql(chr(39) + '42:' + chr(39) + ' || call_id')} >= 0.8", sf001)
    assert sorted(r[0] for r in scored.select("call_id").collect()) == sorted(i for (i,) in ids)
    assert metrics.roc_auc_value(scored) > 0.75


def test_classifier_trains_on_calls_that_are_dealt_out(spark, sf0001, monkeypatch):
    class Dealt(Exception):
        pass

    def deal_out(rows, rows_per_task):
        assert rows.columns == ["part", "label", "features"]
        raise Dealt

    monkeypatch.setattr(models, "deal_out", deal_out)
    with pytest.raises(Dealt):
        B.subscription_mlp(spark, sf0001)
