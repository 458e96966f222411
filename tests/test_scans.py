"""Quantiles, correlations and moving averages against plain versions, on small rows made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import aggregates, anomaly, relational, windows


def test_quantiles_of_groups_with_ties_and_nulls(spark):
    rng = np.random.default_rng(2)
    rows = [("hot", float(x)) for x in rng.integers(0, 400, 900)] + [(None, float(x)) for x in range(30)] + [("one", 5.0), ("one", None), ("none", None)]
    probs = {"low": 0.1, "half": 0.5, "all": 1.0}
    found = aggregates.exact_quantiles(spark.createDataFrame(rows, "k string, x double").repartition(5), ["k"], "x", probs).collect()
    expected = {}
    for key in ("hot", None, "one"):
        values = sorted(x for k, x in rows if k == key and x is not None)
        expected[key] = (len(values), *(next(v for i, v in enumerate(values, 1) if i / len(values) >= p) for p in probs.values()))
    assert {r["k"]: tuple(r)[1:] for r in found} == expected


def test_correlations_over_the_rows_that_both_columns_have(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 4)) + 1e6
    x[:, 1] += 0.5 * x[:, 0]
    x[:, 3] = 0.1
    x[rng.random((400, 4)) < 0.2] = np.nan
    rows = [tuple(None if math.isnan(v) and i % 2 else float(v) for v in row) + (None,) for i, row in enumerate(x)]
    names = ["a", "b", "c", "same", "empty"]
    found = aggregates.correlation_matrix(spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)).repartition(7), names)
    got = {(r["x"], r["y"]): r["corr"] for r in found.collect()}
    assert len(got) == 25 == found.count()
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if {a, b} & {"same", "empty"}:
                assert got[a, b] is None
            else:
                both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
                assert math.isclose(got[a, b], np.corrcoef(x[both, i], x[both, j])[0, 1], rel_tol=1e-6)


def test_moving_average_carries_its_state_over_blocks(spark):
    rng = np.random.default_rng(4)
    values = {"long": rng.normal(size=1500), "short": rng.normal(size=3), None: rng.normal(size=600)}
    rows = [(k, i, None if i % 9 == 4 else float(v), "kept") for k, series in values.items() for i, v in enumerate(series)]
    df = spark.createDataFrame(rows, "k string, t int, x double, _other string")
    found = {(r["k"], r["t"]): r["ema"] for r in windows.exponential_moving_average(df, ["k"], ["t"], "x", 900, "ema").collect()}
    decay, state = 1 - 2 / 901, {}
    for k, t, x, _ in rows:
        total, weight = (s * decay for s in state.get(k, (0.0, 0.0)))
        state[k] = (total, weight) if x is None else (total + x, weight + 1)
        assert found[k, t] is None if x is None else math.isclose(found[k, t], state[k][0] / state[k][1], rel_tol=1e-9, abs_tol=1e-12)


def test_autoencoder_does_not_depend_on_partitions(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 2)) @ rng.normal(size=(2, 5))
    rows = spark.createDataFrame([(v,) for v in [*x.tolist(), *[x[0].tolist()] * 100]], "x array<double>")
    fitted = [anomaly.fit_autoencoder(rows.repartition(parts), [5, 2, 5], steps=40, lr=0.05) for parts in (1, 5)]
    for model, losses in fitted:
        assert len(losses) == 40 and losses[-1] < 0.5 * losses[0]
        assert np.allclose(model.flat(), fitted[0][0].flat(), atol=1e-9)
    start = anomaly.Autoencoder([5, 2, 5])
    assert math.isclose(fitted[0][1][0], start.loss_and_grad(np.vstack([x, np.repeat(x[:1], 100, axis=0)]))[0] / 400)
    assert anomaly.fit_autoencoder(rows.limit(0), [5, 2, 5], steps=3)[1] == []


def test_interval_join_finds_each_pair_once(spark):
    rng = np.random.default_rng(8)
    facts = [(i, "hot" if i % 3 else None, int(d)) for i, d in enumerate(rng.integers(-60, 60, 300))]
    anchors = [(i, ("hot", "cold", None)[i % 3], int(d)) for i, d in enumerate(rng.integers(-60, 60, 60))] + [(99, "hot", None)]
    day = lambda c: F.date_add(F.lit("1970-01-05").cast("date"), F.col(c)).alias(c)
    left = spark.createDataFrame(facts, "fact int, key string, fact_day int").select("fact", "key", day("fact_day"))
    right = spark.createDataFrame(anchors, "anchor int, name string, anchor_day int").select("anchor", "name", day("anchor_day"))
    for before, after in ((7, 7), (0, 0), (2, 30)):
        found = relational.join_interval(left, right, "key", "name", "fact_day", "anchor_day", before, after)
        assert found.columns == ["fact", "key", "fact_day", "anchor", "name", "anchor_day"]
        expected = sorted((f, a) for f, k, d in facts for a, n, e in anchors if k == n and k and e is not None and -before <= d - e <= after)
        assert sorted((r["fact"], r["anchor"]) for r in found.collect()) == expected
