"""Company fundamentals: raw delimited files to one row of scaled ratios per company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.metrics import attach_one_row
from tessera.session import work_path
from tessera.sources.tables import file_lines

#: Fields of a line, in order.
FIELDS = ["ticker", "start_price", "end_price", "rel_price_change", "debt_to_equity", "dividend_coverage", "operating_margin",
          "short_interest", "cash_per_share", "cash_per_share_to_price", "eps_trend", "dividend_yield", "dividend_trend"]
RATIOS = ["rel_price_change", "debt_to_equity", "dividend_coverage", "short_interest", "cash_per_share_to_price", "eps_trend",
          "dividend_yield", "dividend_trend"]
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number(field) -> F.Column:
    value = F.when(field.rlike(NUMBER), F.trim(field).try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def ingest_fundamentals(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write and return the ratios of every company, each scaled to 0-1 over all companies (null if it never varies).

    Lines with a wrong number of fields or no ticker, and all lines of a ticker that has several, go to a
    quarantine table with the reason.
    """
    out_path = out_path or work_path(spark, "fundamentals", source=data_dir)
    fields = F.split("line", ",")
    lines = file_lines(spark, data_dir, "fundamentals").where("line_no > 1").withColumns(
        {"fields": fields, "ticker": F.upper(F.regexp_replace(F.get(fields, 0), r"^\s+|\s+$", ""))})
    broken = F.when(F.size("fields") != len(FIELDS), "field_count").when(F.col("ticker") == "", "no_ticker")
    lines = lines.withColumn("reason", broken)
    repeated = lines.where("reason is null").groupBy("ticker").count().where("count > 1").select("ticker", F.lit("repeated_ticker").alias("again"))
    lines = lines.join(repeated, "ticker", "left").withColumn("reason", F.coalesce("reason", "again"))
    lines.where("reason is not null").select("file_name", "line_no", "line", "reason").write.mode("overwrite").parquet(out_path + "_quarantine")
    rows = lines.where("reason is null").select("ticker", *[_number(F.get("fields", FIELDS.index(r))).alias(r) for r in RATIOS])
    ends = rows.agg(*[f(r).alias(f"{r}_{name}") for r in RATIOS for name, f in (("min", F.min), ("max", F.max))])
    low, width = (lambda r: F.col(f"{r}_min")), (lambda r: F.col(f"{r}_max") - F.col(f"{r}_min"))
    scaled = attach_one_row(rows, ends).select("ticker", *[F.when(width(r) > 0, (F.col(r) - low(r)) / width(r)).alias(r) for r in RATIOS])
    scaled.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(scaled.schema).parquet(out_path)


FUNDAMENTALS_INGEST_SQL = f"""
WITH l AS (SELECT DISTINCT ON (file_name, line_no) string_split(line, ',') AS f FROM file_lines
           WHERE file_name LIKE 'fundamentals/%' AND line_no > 1),
g AS (SELECT upper(trim(f[1])) AS ticker, f FROM l WHERE len(f) = 13 AND trim(f[1]) <> ''),
n AS (SELECT ticker, {", ".join(f"try_cast(CASE WHEN regexp_matches(f[{FIELDS.index(r) + 1}], '[0-9]') THEN f[{FIELDS.index(r) + 1}] END AS DOUBLE) AS {r}" for r in RATIOS)}
      FROM g WHERE ticker IN (SELECT ticker FROM g GROUP BY ticker HAVING count(*) = 1))
SELECT ticker, {", ".join(f"({r} - min({r}) OVER ()) / nullif(max({r}) OVER () - min({r}) OVER (), 0) AS {r}" for r in RATIOS)} FROM n"""
