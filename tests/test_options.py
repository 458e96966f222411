import datetime as dt
import os

import pytest

from tessera.operators import relational

day = lambda n: dt.date(2019, 3, n)


def test_latest_event_on_or_before_a_day(spark):
    rows = spark.createDataFrame([("a", day(n), n) for n in (1, 2, 5, 20)] + [("b", day(5), 9), (None, day(5), 7)], "symbol string, bar_date date, x int")
    events = spark.createDataFrame([("a", day(2), 1.0), ("a", day(4), 2.0), ("c", day(1), 3.0), (None, day(5), 4.0)], "symbol string, bar_date date, price double")
    found = relational.join_latest(rows, events, ["symbol"], "bar_date", ["price"], 7)
    assert found.columns == ["symbol", "bar_date", "x", "price"]
    assert {r["x"]: r["price"] for r in found.collect()} == {1: None, 2: 1.0, 5: 2.0, 20: None, 9: None, 7: 4.0}
    assert {r["x"]: r["price"] for r in relational.join_latest(rows, events, ["symbol"], "bar_date", ["price"]).collect()}[20] == 2.0
