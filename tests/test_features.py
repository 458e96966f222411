import math

import numpy as np
import pandas as pd

from tessera.operators import features


def test_likelihood_scores_match_brute_force(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"k": rng.integers(0, 4, 200), "x": rng.normal(size=200), "b": rng.integers(0, 2, 200)})
    pdf.loc[pdf.index[:3], "k"] = 9  # a group with three rows
    df = spark.createDataFrame(pdf)
    got = features.likelihood_score(df, "k", "x", "gaussian_log").toPandas()
    for _, r in got.iterrows():
        g = pdf[pdf.k == r.k].x
        m, s = g.mean(), g.std(ddof=1)
        expect = -math.log(s) - 0.5 * math.log(2 * math.pi) - (r.x - m) ** 2 / (2 * s * s)
        assert abs(r.score - expect) < 1e-9
    bern = features.likelihood_score(df, "k", "b", "bernoulli").toPandas()
    for _, r in bern.iterrows():
        p = pdf[pdf.k == r.k].b.mean()
        assert abs(r.score - (p if r.b == 1 else 1 - p)) < 1e-12


def test_group_size_and_fitted_min_max(spark):
    train = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("b", 5.0), ("b", 5.0)], "k string, x double")
    new = spark.createDataFrame([("a", -5.0), ("a", 2.5), ("a", 20.0), ("b", 7.0)], "k string, x double")
    sizes = {(r.k, r.x): r.group_size for r in features.with_group_size(train, "k").collect()}
    assert sizes[("a", 0.0)] == 2 and sizes[("b", 5.0)] == 2
    fitted = features.fit_min_max(train, ["x"], ["k"])
    got = sorted((r.k, r.x, r.x_scaled) for r in features.apply_min_max(new, fitted, ["x"], ["k"]).collect())
    assert got == [("a", -5.0, 0.0), ("a", 2.5, 0.25), ("a", 20.0, 1.0), ("b", 7.0, None)]
