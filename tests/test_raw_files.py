"""Jobs over raw text files, photos and sensor windows, on small rows made up for the tests and on the odd tables."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import dates_as_text
from tessera.operators import metrics
from tessera.plans import activity, fundamentals, genomics, ratings, telemetry
from tessera.sources import files, sinks
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [(fundamentals.ingest_fundamentals, fundamentals.FUNDAMENTALS_INGEST_SQL),
                                     (ratings.distribution_loss, ratings.RATING_DISTRIBUTION_LOSS_SQL),
                                     (telemetry.service_dates_export, telemetry.SERVICE_DATES_EXPORT_SQL)])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def test_genotype_lines(spark):
    head = "#CHROM\tPOS\tID\tREF\tALT\tQ\tF\tI\tFORMAT"
    line = lambda pos, alt, fmt, *calls: "\t".join(["1", pos, ".", "AC", alt, ".", ".", ".", fmt, *calls])
    good = line("5", "G,T", "GT:DP", "0|2:7", "./1")
    bad = {line("0", "G", "GT", "0|0", "0|0"): "position", line("x", "G", "GT", "0|0", "0|0"): "position", line("5", "G", "DP", "1", "2"): "format",
           line("5", "G", "GT", "0|2", "0|0"): "allele", line("5", "G", "GT", "0|0"): "field_count", "": "field_count"}
    rows = [("a", "##x"), ("a", f"{head}\ts1\ts2"), ("a", good), ("b", f"{head}\ts3"), ("b", line("7", "G", "GT", "1")), ("c", good)]
    calls, rejected = files.parse_genotypes(spark.createDataFrame(rows + [("a", b) for b in bad], "file_name string, line string"))
    assert sorted(tuple(r) for r in calls.collect()) == [
        ("s1", "1", 4, 6, "AC", "G", ["REF", "OTHER_ALT"]), ("s1", "1", 4, 6, "AC", "T", ["REF", "ALT"]),
        ("s2", "1", 4, 6, "AC", "G", ["NO_CALL", "ALT"]), ("s2", "1", 4, 6, "AC", "T", ["NO_CALL", "OTHER_ALT"]),
        ("s3", "1", 6, 8, "AC", "G", ["ALT"])]
    assert {(r["file_name"], r["line"], r["reason"]) for r in rejected.collect()} == {("c", good, "no_header")} | {("a", b, why) for b, why in bad.items()}


def test_genotype_files_are_read_whole(spark, sf001):
    calls = genomics.ingest_genotype_files(spark, sf001)
    lines = {(r["file_name"], r["line_no"]): r["line"] for r in spark.read.parquet(f"{sf001}/file_lines.parquet").where("file_name like 'genotypes/%'").collect()}
    samples = {f: len(x.split("\t")) for (f, _), x in lines.items() if x.startswith("#CHROM")}
    expected = sum((samples[f] - 9) * len(x.split("\t")[4].split(",")) for (f, _), x in lines.items()
                   if not x.startswith("#") and len(x.split("\t")) == samples[f])
    assert calls.count() == expected > 0


def test_activities_of_held_out_samples(spark, sf001):
    signals = spark.read.parquet(f"{sf001}/sensor_signals.parquet").dropDuplicates(["sample_id", "channel"]).toPandas()
    whole = signals[[len(s) == 128 and not np.isnan(np.array(s, dtype=float)).any() for s in signals["signal"]]].groupby("sample_id").size()
    rows = activity.recognise_activities(spark, sf001).collect()
    assert {r["sample_id"] for r in rows} <= set(whole[whole == 9].index) and len(rows) > 0.2 * (whole == 9).sum()
    assert all(len(r["probabilities"]) == 6 and math.isclose(sum(r["probabilities"]), 1) for r in rows)
    assert np.mean([r["label"] == r["prediction"] for r in rows]) > 0.5


def test_probability_metrics_by_hand(spark):
    rows = spark.createDataFrame([(0, [0.5, 0.5]), (1, [0.75, 0.25])], "label int, probabilities array<double>")
    got = metrics.class_probability_metrics(rows).first()
    assert (got["n"], got["accuracy"], got["mse"]) == (2, 0.5, (0.25 + 0.5625) / 2)
    assert math.isclose(got["log_loss"], -(math.log(0.5) + math.log(0.25)) / 2)


def test_text_dates_and_prefixed_names(spark):
    rows = spark.sql("select date'2020-03-29' as `a (b)`, cast(null as date) as c")
    assert list(dates_as_text(rows).first()) == ["2020-03-29 00:00:00", None]
    assert sinks.prefixed_columns(rows, "p_").columns == ["p_A_B", "p_C"]
    with pytest.raises(ValueError, match=re.escape("collide")):
        sinks.prefixed_columns(rows.select(F.lit(1).alias("x|"), F.lit(2).alias("X")), "")
