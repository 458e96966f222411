"""Engine telemetry jobs: anchors (in-service events), reading ingest and streams, windows around the
in-service date, weekly moving averages, likelihood scores and layered table saves.

Readings carry a ``yyyyMMdd`` report date (a few are written ``yyyy-MM-dd`` and are malformed), may
arrive late or twice, and some engines have no anchor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions.dates import dates_as_text, parse_compact_date, parse_day, parse_day_prefix, week_start
from tessera.operators import relational, windows
from tessera.session import shared_dir, work_path
from tessera.sources import sinks
from tessera.sources.tables import read_table
from tessera.streaming import dedup_sink

READING_COLUMNS = ["engine_serial_number", "report_date", "received_at", "oil_temp", "coolant_temp", "rpm",
                   "fuel_rate", "fault_code"]
CLEAN_COLUMNS = ["engine_serial_number", "report_day", "received_at", "oil_temp", "coolant_temp", "rpm",
                 "fuel_rate", "fault_code"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def first_anchors(anchors: DataFrame) -> DataFrame:
    """Each engine's earliest in-service row (date part only, nulls last), kept only when that date is
    known and later than the build date. An engine whose first row is bad is dropped, not repaired."""
    parsed = anchors.select("esn", parse_day_prefix("actual_in_service_date").alias("service_date"),
                            parse_day_prefix("rel_build_date").alias("build_date"))
    first = relational.arg_min_per_key(parsed, ["esn"], ["service_date"], ["service_date", "build_date"])
    return first.where(F.col("service_date").isNotNull() & (F.col("service_date") > F.col("build_date")))


def first_anchor_per_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid first in-service date and build date per engine."""
    return first_anchors(read_table(spark, data_dir, "anchors"))


FIRST_ANCHOR_PER_ENGINE_SQL = """
WITH p AS (SELECT esn, try_cast(substr(actual_in_service_date, 1, 10) AS DATE) AS service_date,
                  try_cast(substr(rel_build_date, 1, 10) AS DATE) AS build_date FROM anchors),
f AS (SELECT esn, arg_min(service_date, (service_date IS NULL, service_date)) AS service_date,
             arg_min(build_date, (service_date IS NULL, service_date, build_date)) AS build_date FROM p GROUP BY esn)
SELECT esn, service_date, build_date FROM f WHERE service_date IS NOT NULL AND service_date > build_date"""


def anchor_window_extract(spark: SparkSession, data_dir: str, start: str = "2021-04-10", end: str = "2021-04-11",
                          out_path: str | None = None) -> DataFrame:
    """Readings within seven days of each engine's first valid in-service date, for report dates in
    ``[start, end]`` and anchors within eight days of that range. Both inputs are cut to the range before
    the join (the report-date range is a plain string range on ``yyyyMMdd`` text, pushed to the scan).
    The rows are appended to a folder partitioned by the in-service date and returned."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    anchors = first_anchors(read_table(spark, data_dir, "anchors"))
    anchors = anchors.where(F.col("service_date").between(F.lit(s - dt.timedelta(days=8)), F.lit(e + dt.timedelta(days=8))))
    lo, hi = s.strftime("%Y%m%d"), e.strftime("%Y%m%d")
    reads = (_readings(spark, data_dir).where(F.col("report_date").between(lo, hi))
             .withColumn("_day", parse_compact_date("report_date"))
             .where(F.col("_day").between(F.lit(s), F.lit(e))))
    joined = relational.join_interval(reads, anchors, "engine_serial_number", "esn",
                                      "_day", "service_date", 7, 7)
    out = joined.select(*READING_COLUMNS, F.col("service_date").alias("actual_in_service_date"))
    out_path = out_path or work_path(spark, "anchor_window_extract", source=data_dir)
    sinks.append_orc_partitioned(out, out_path, ["actual_in_service_date"])
    return out


ANCHOR_WINDOW_EXTRACT_SQL = """
WITH p AS (SELECT esn, try_cast(substr(actual_in_service_date, 1, 10) AS DATE) AS service_date,
                  try_cast(substr(rel_build_date, 1, 10) AS DATE) AS build_date FROM anchors),
f AS (SELECT esn, arg_min(service_date, (service_date IS NULL, service_date)) AS service_date,
             arg_min(build_date, (service_date IS NULL, service_date, build_date)) AS build_date FROM p GROUP BY esn),
a AS (SELECT esn, service_date FROM f WHERE service_date IS NOT NULL AND service_date > build_date
        AND service_date BETWEEN DATE '2021-04-02' AND DATE '2021-04-19'),
r AS (SELECT *, try_strptime(report_date, '%Y%m%d')::DATE AS d FROM readings
      WHERE regexp_full_match(report_date, '[0-9]{8}'))
SELECT r.engine_serial_number, r.report_date, r.received_at, r.oil_temp, r.coolant_temp, r.rpm, r.fuel_rate,
       r.fault_code, a.service_date AS actual_in_service_date
FROM r JOIN a ON r.engine_serial_number = a.esn
WHERE r.d BETWEEN DATE '2021-04-10' AND DATE '2021-04-11' AND r.d BETWEEN a.service_date - 7 AND a.service_date + 7"""


def service_dates_export(spark: SparkSession, data_dir: str, prefix: str = "eng_", table: str = "service_dates_export") -> DataFrame:
    """Engine service and build dates as text under prefixed names, once each, saved as a catalog table."""
    anchors = read_table(spark, data_dir, "anchors").select(
        "esn", parse_day("actual_in_service_date").alias("actual_in_service_date"), parse_day("rel_build_date").alias("rel_build_date"))
    rows = sinks.prefixed_columns(dates_as_text(anchors.distinct()), prefix)
    path = work_path(spark, "exports", table, source=data_dir)
    rows.write.mode("overwrite").option("path", path).saveAsTable(table)
    return spark.read.schema(rows.schema).parquet(path)


SERVICE_DATES_EXPORT_SQL = """
WITH d AS (SELECT DISTINCT esn,
    CASE WHEN regexp_matches(actual_in_service_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[ T])') THEN try_cast(left(actual_in_service_date, 10) AS DATE) END AS s,
    CASE WHEN regexp_matches(rel_build_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[ T])') THEN try_cast(left(rel_build_date, 10) AS DATE) END AS b
  FROM anchors)
SELECT esn AS "eng_ESN", s::VARCHAR || ' 00:00:00' AS "eng_ACTUAL_IN_SERVICE_DATE", b::VARCHAR || ' 00:00:00' AS "eng_REL_BUILD_DATE" FROM d"""


def _valid_distinct_readings(readings: DataFrame) -> DataFrame:
    day = parse_compact_date("report_date")
    return readings.withColumn("report_day", day).where(F.col("report_day").isNotNull()).dropDuplicates()


def ingest_readings(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Quarantine malformed report dates, keep repeated deliveries once and write a table partitioned by
    report day (overwriting an earlier run). Returns the written table."""
    out_path = out_path or work_path(spark, "readings_clean", source=data_dir)
    raw = _readings(spark, data_dir)
    (raw.where(parse_compact_date("report_date").isNull()).withColumn("reason", F.lit("malformed_report_date"))
        .write.mode("overwrite").parquet(out_path + "_quarantine"))
    clean = _valid_distinct_readings(raw).drop("report_date")
    (clean.repartitionByRange("report_day", "engine_serial_number").sortWithinPartitions("report_day")
          .write.mode("overwrite").partitionBy("report_day").parquet(out_path))
    return spark.read.schema(clean.select(*CLEAN_COLUMNS).schema).parquet(out_path).select(*CLEAN_COLUMNS)


_VALID_READINGS_SQL = """
v AS (SELECT DISTINCT engine_serial_number, try_strptime(report_date, '%Y%m%d')::DATE AS report_day, received_at,
             oil_temp, coolant_temp, rpm, fuel_rate, fault_code
      FROM readings WHERE regexp_full_match(report_date, '[0-9]{8}') AND try_strptime(report_date, '%Y%m%d') IS NOT NULL)"""

READINGS_INGEST_VALIDATED_SQL = f"WITH {_VALID_READINGS_SQL.strip()}\nSELECT * FROM v"


def stream_daily_stats(spark: SparkSession, data_dir: str, source: str | None = None, state_path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream readings, keep valid distinct rows once across batches and restarts (late rows included),
    and report per engine and day the count, mean oil temperature and latest arrival."""
    from tessera.sources.tables import stream_table
    base = state_path or work_path(spark, "streams", "readings_daily_batches", source=source or data_dir)
    stream = (stream_table(spark, data_dir, "readings", max_files_per_trigger, parts_dir=source)
              .withColumn("report_day", parse_compact_date("report_date")).where(F.col("report_day").isNotNull()))
    dedup_sink.run_sink(stream, base + "/table", base + "/checkpoint")
    rows = dedup_sink.read_distinct(stream, base + "/table", READING_COLUMNS)
    return rows.groupBy("engine_serial_number", "report_day").agg(
        F.count(F.lit(1)).alias("n"), F.avg("oil_temp").alias("mean_oil"), F.max("received_at").alias("last_received"))


READINGS_STREAM_DAILY_STATS_SQL = f"""
WITH {_VALID_READINGS_SQL.strip()}
SELECT engine_serial_number, report_day, count(*) AS n, avg(oil_temp) AS mean_oil, max(received_at) AS last_received
FROM v GROUP BY 1, 2"""


def weekly_moving_average(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per engine: readings per Monday-start week over a calendar from its first to its last observed week
    (empty weeks count 0), and the mean of this and the ``n - 1`` previous weeks (null for the first
    ``n - 1`` weeks)."""
    v = _valid_distinct_readings(_readings(spark, data_dir))
    weekly = v.groupBy("engine_serial_number", week_start("report_day").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_readings"))
    span = weekly.groupBy("engine_serial_number").agg(F.min("week_start").alias("w0"), F.max("week_start").alias("w1"))
    calendar = span.select("engine_serial_number",
                           F.explode(F.sequence("w0", "w1", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    filled = (calendar.join(weekly, ["engine_serial_number", "week_start"], "left")
                      .fillna(0, ["n_readings"]))
    out = windows.trailing_mean(filled, ["engine_serial_number"], ["week_start"], "n_readings", n, f"count_ma{n}")
    return out.select("engine_serial_number", "week_start", "n_readings", f"count_ma{n}")


WEEKLY_READING_MOVING_AVERAGE_SQL = f"""
WITH {_VALID_READINGS_SQL.strip()},
w AS (SELECT engine_serial_number, date_trunc('week', report_day)::DATE AS week_start, count(*) AS c FROM v GROUP BY 1, 2),
span AS (SELECT engine_serial_number, min(week_start) AS w0, max(week_start) AS w1 FROM w GROUP BY 1),
cal AS (SELECT engine_serial_number, unnest(generate_series(w0, w1, INTERVAL 7 DAY))::DATE AS week_start FROM span),
f AS (SELECT c.engine_serial_number, c.week_start, coalesce(w.c, 0) AS n_readings
      FROM cal c LEFT JOIN w USING (engine_serial_number, week_start))
SELECT engine_serial_number, week_start, n_readings,
       CASE WHEN row_number() OVER (PARTITION BY engine_serial_number ORDER BY week_start) >= 3
            THEN avg(n_readings) OVER (PARTITION BY engine_serial_number ORDER BY week_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
       END AS count_ma3
FROM f"""


def gaussian_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log density of each reading's oil temperature under its engine's normal fit (mean, sample deviation);
    null when the engine has fewer than two readings or no spread."""
    from tessera.operators.features import likelihood_score
    v = _valid_distinct_readings(_readings(spark, data_dir)).where(F.col("oil_temp").isNotNull())
    scored = likelihood_score(v.select("engine_serial_number", "received_at", "oil_temp"), "engine_serial_number",
                              "oil_temp", "gaussian_log", "log_density")
    return scored.select("engine_serial_number", "received_at", "oil_temp", "log_density")


READINGS_GAUSSIAN_LIKELIHOOD_SQL = f"""
WITH {_VALID_READINGS_SQL.strip()},
x AS (SELECT * FROM v WHERE oil_temp IS NOT NULL),
fit AS (SELECT engine_serial_number, avg(oil_temp) AS m, stddev_samp(oil_temp) AS s, count(*) AS k FROM x GROUP BY 1)
SELECT x.engine_serial_number, x.received_at, x.oil_temp,
       CASE WHEN k >= 2 AND s > 0 THEN -ln(s) - 0.5 * ln(2 * pi()) - (oil_temp - m) ^ 2 / (2 * s * s) END AS log_density
FROM x JOIN fit USING (engine_serial_number)"""


def layered_table_save(spark: SparkSession, data_dir: str, root: str | None = None, db: str = "telemetry_raw",
                       table: str = "Readings") -> DataFrame:
    """Save all readings with upper-case column names at the layered path chosen by the database name's
    marker (``root`` defaults to a folder under the shared checkpoint folder), overwriting on rerun."""
    root = root or shared_dir(spark) + "/layers"
    layer, path = sinks.save_layered_table(spark, _readings(spark, data_dir), root, db, table)
    written = spark.read.parquet(path)
    return written.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(layer).alias("layer"), F.lit(path).alias("path"), "n_rows")
