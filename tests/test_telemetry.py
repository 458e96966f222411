import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import telemetry as T
from tessera.plans import ratings as R
from tessera.plans import fraud as Q
from tessera.sources import sinks
from tests.oracle import assert_matches

SQL_CASES = [
    (T.first_anchor_per_engine, T.FIRST_ANCHOR_PER_ENGINE_SQL),
    (T.anchor_window_extract, T.ANCHOR_WINDOW_EXTRACT_SQL),
    (T.ingest_readings, T.READINGS_INGEST_VALIDATED_SQL),
    (T.stream_daily_stats, T.READINGS_STREAM_DAILY_STATS_SQL),
    (T.weekly_moving_average, T.WEEKLY_READING_MOVING_AVERAGE_SQL),
    (T.gaussian_likelihood, T.READINGS_GAUSSIAN_LIKELIHOOD_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, d), sql, d)


def test_layer_paths():
    assert sinks.layered_path("/w", "Sales_raw", "Orders") == ("raw", "/w/raw/sales/orders")
    assert sinks.layer_of("x_misc") == ("na", "x_misc")
    assert sinks.layer_of("m_feature") == ("features", "m")
    assert sinks.layer_of("m_modeloutput") == ("mo", "m")


def test_layered_table_save_rerun(spark, sf001):
    root = tempfile.mkdtemp(prefix="layers-")
    first = T.layered_table_save(spark, sf001, root=root).first()
    again = T.layered_table_save(spark, sf001, root=root).first()
    n = spark.read.parquet(os.path.join(sf001, "readings.parquet")).count()
    assert first["layer"] == "raw" and first["path"] == f"{root}/raw/telemetry/readings".lower()
    assert first["n_rows"] == again["n_rows"] == n
    cols = spark.read.parquet(first["path"]).columns
    assert cols == [c.upper() for c in spark.read.parquet(os.path.join(sf001, "readings.parquet")).columns]


def _split_into_files(spark, src, name, parts, out):
    """Write table ``name`` of ``src`` as ``parts`` files in arrival order, returning their paths."""
    import pyarrow.parquet as pq
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(piece, p)
        paths.append(p)
    return paths


@pytest.mark.parametrize("job,name,sql", [
    (R.stream_daily_counts, "ratings", R.RATINGS_STREAM_DAILY_COUNTS_SQL),
    (T.stream_daily_stats, "readings", T.READINGS_STREAM_DAILY_STATS_SQL),
    (Q.stream_hourly, "card_txns", Q.CARD_TXNS_STREAM_HOURLY_SQL),
])
def test_stream_survives_restart_and_batch_splits(spark, sf001, job, name, sql):
    staging = tempfile.mkdtemp(prefix="stream-src-")
    source = tempfile.mkdtemp(prefix="stream-in-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    files = _split_into_files(spark, sf001, name, 5, staging)
    # First run sees two files, one per batch; the restart picks up the rest from the checkpoint.
    for p in files[:2]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    job(spark, sf001, source=source, state_path=state, max_files_per_trigger=1).count()
    for p in files[2:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    result = job(spark, sf001, source=source, state_path=state, max_files_per_trigger=2)
    assert_matches(result, sql, sf001)
    # A rerun with nothing new changes nothing.
    assert_matches(job(spark, sf001, source=source, state_path=state), sql, sf001)
