"""Photo operators on small made-up images and inputs, some of them missing."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.operators import windows


def test_moving_average_covers_a_long_series(spark):
    rows = spark.range(1500).select("id", F.lit("a").alias("key"), F.when(F.col("id") % 97 != 5, F.col("id") % 13 + 0.5).alias("x"))
    got = {r["id"]: r["ema"] for r in windows.exponential_moving_average(rows, ["key"], ["id"], "x", 400, "ema").collect()}
    total = weight = 0.0
    for i in range(1500):
        missing = i % 97 == 5
        total, weight = total * (1 - 2 / 401) + (0 if missing else i % 13 + 0.5), weight * (1 - 2 / 401) + (not missing)
        assert got[i] is None if missing else abs(got[i] - total / weight) < 1e-9
