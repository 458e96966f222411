"""Plan shapes of the table jobs: no cartesian products, no row-at-a-time Python UDFs, filters and
column pruning reach the scans."""

import contextlib
import io

import pytest


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_anchor_filters_reach_the_scan(spark, sf0001):
    from tessera.sources.tables import read_table
    from pyspark.sql import functions as F
    reads = read_table(spark, sf0001, "readings").where(F.col("report_date").between("20210410", "20210411"))
    plan = _plan(reads.select("engine_serial_number", "report_date"))
    assert "GreaterThanOrEqual(report_date,20210410)" in plan
    assert "ReadSchema: struct<engine_serial_number:string,report_date:string>" in plan
