import os

import pytest

from tessera.operators import models, windows
from tests.oracle import duck_rows


def test_ema_hand_worked(spark):
    df = spark.createDataFrame([("s", i, float(x)) for i, x in enumerate([1, 4, 6, 3, 10])], "k string, t int, x double")
    got = [r["e"] for r in windows.exponential_moving_average(df, ["k"], ["t"], "x", 2, "e").orderBy("t").collect()]
    for g, e in zip(got, [1, 3.25, 5.153846, 3.7, 7.917355]):
        assert abs(g - e) < 1e-6


def test_lagged_window_hand_worked(spark):
    df = spark.createDataFrame([("s", i, float(d)) for i, d in enumerate([1, -2, 3, 0])], "k string, t int, d double")
    rows = windows.lagged_window(df, ["k"], ["t"], "d", 2).orderBy("t").collect()
    assert [r["features"] for r in rows] == [[1.0, -2.0], [-2.0, 3.0]]
