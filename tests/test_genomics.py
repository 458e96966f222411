import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import genotypes
from tessera.plans import genomics as G
from tessera.plans.common import hash_fraction_sql
from tests.oracle import assert_matches, duck_rows

SQL_CASES = [
    (G.allele_counts, G.GENOTYPE_ALLELE_COUNTS_SQL),
    (G.variants_by_frequency, G.VARIANTS_BY_FREQUENCY_SQL),
    (G.genotype_matrix, G.GENOTYPE_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, d), sql, d)


def test_population_forest(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    out = G.population_forest(spark, d).cache()
    _, ids = duck_rows(f"SELECT DISTINCT sample_id FROM genotype_calls WHERE sample_id IN (SELECT sample FROM panel) "
                       f"AND {hash_fraction_sql(chr(39) + '42:' + chr(39) + ' || sample_id')} >= 0.8", d)
    assert sorted(r[0] for r in out.select("sample_id").collect()) == sorted(i for (i,) in ids)
    pops = {r[0] for r in spark.read.parquet(f"{d}/panel.parquet").select("pop").distinct().collect()}
    rows = out.collect()
    assert all(r["predicted"] in pops for r in rows)
    acc = sum(r["pop"] == r["predicted"] for r in rows) / len(rows)
    top = out.groupBy("pop").count().agg(F.max("count")).first()[0] / len(rows)
    assert acc > top


def test_population_kmeans_elbow(spark, sf001):
    out = G.population_kmeans_elbow(spark, sf001).orderBy("k").collect()
    n = spark.read.parquet(f"{sf001}/genotype_calls.parquet").join(
        spark.read.parquet(f"{sf001}/panel.parquet"), F.col("sample_id") == F.col("sample"), "left_semi").select("sample_id").distinct().count()
    assert [r["k"] for r in out] == list(range(2, min(20, n - 1) + 1))
    for a, b in zip(out, out[1:]):
        assert b["cost"] >= 0 and b["cost"] <= a["cost"] * 1.05 + 1e-9


def exact_coordinates(x, k):
    u, s, _ = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    return u[:, :k] * s[:k]


def test_principal_coordinates_match_a_direct_decomposition(spark):
    rng = np.random.default_rng(5)
    groups = rng.integers(0, 3, (4, 300))
    x = np.where(rng.random((90, 300)) < 0.7, groups[rng.integers(4, size=90)], rng.integers(0, 3, (90, 300))).astype(float)
    x[7] = x[3]
    counts = spark.createDataFrame([(f"s{i:02}", f"v{j}", int(x[i, j])) for i in range(90) for j in range(300)], "sample_id string, variant string, alt_count int")
    for k, spare in ((3, 5), (12, 10), (89, 10)):
        samples, found = genotypes.principal_coordinates(counts.repartition(3), counts.select("variant").distinct(), k, spare)
        exact = exact_coordinates(x, k)
        assert samples == [f"s{i:02}" for i in range(90)] and found.shape == exact.shape
        assert (exact ** 2).sum() * 0.995 <= (found ** 2).sum() <= (exact ** 2).sum() * 1.000001
        assert np.allclose(found[7], found[3])
        if k != 12:  # these components stand apart from the next ones
            assert np.allclose(np.abs(found), np.abs(exact), atol=0.2 if k == 3 else 1e-6)


def test_components_of_all_samples(spark, sf001):
    found = G.population_components(spark, sf001).collect()
    calls = spark.read.parquet(f"{sf001}/genotype_calls.parquet")
    assert sorted(r["sample_id"] for r in found) == sorted(r[0] for r in calls.select("sample_id").distinct().collect())
    assert len({len(r["components"]) for r in found}) == 1 and any(r["pop"] is None for r in found)


def vcf(samples, variants):
    """Lines of a made-up VCF file: ``variants`` are (position, alternate alleles, genotypes)."""
    lines = ["##fileformat=VCFv4.2", "\t".join(["#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT", *samples])]
    return lines + ["\t".join(["1", str(at), ".", "A", alts, ".", ".", ".", "GT", *calls]) for at, alts, calls in variants]


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    """The given jobs' input, made by the ingest job from VCF lines of which every third has two alternate alleles."""
    rng, folder = np.random.default_rng(1), str(tmp_path_factory.mktemp("calls"))
    samples = [f"S{i:02}" for i in range(30)]
    variants = [(10 * v, "C,G" if v % 3 == 0 else "C", [f"{rng.integers(0, 2 + (v % 3 == 0))}|{int(i % 2 and v % 2)}" for i in range(30)]) for v in range(1, 41)]
    lines = [("genotypes/a.vcf", n, line) for n, line in enumerate(vcf(samples, variants), 1)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{folder}/file_lines.parquet")
    spark.createDataFrame([(s, "XY"[i % 2], "Z", None) for i, s in enumerate(samples)], "sample string, pop string, super_pop string, gender string").write.parquet(f"{folder}/panel.parquet")
    G.ingest_genotype_files(spark, folder, f"{folder}/genotype_calls.parquet")
    return folder, variants


def test_jobs_on_variants_with_two_alternate_alleles(spark, ingested):
    folder, variants = ingested
    counts = {(f"S{i:02}", f"1:{at - 1}:{at}"): 2 - call.count("0") for at, _, calls in variants for i, call in enumerate(calls)}
    assert sorted(map(tuple, G.allele_counts(spark, folder).collect())) == sorted((*k, n) for k, n in counts.items())
    carriers = {f"1:{at - 1}:{at}": sum(c != "0|0" for c in calls) for at, _, calls in variants}
    assert {r["variant"]: r["carriers"] for r in G.variants_by_frequency(spark, folder, 0, 30).collect()} == carriers
    matrix = {r["sample_id"]: r["counts"] for r in G.genotype_matrix(spark, folder).collect()}
    assert matrix == {f"S{i:02}": [counts[f"S{i:02}", f"1:{at - 1}:{at}"] for at, _, _ in variants] for i in range(30)}
    assert G.population_kmeans_elbow(spark, folder, 4).count() == 3
    assert G.population_forest(spark, folder).count() > 0
    assert len(G.population_components(spark, folder).first()["components"]) == 29


def test_allele_frequencies_by_hand(spark, tmp_path):
    first = vcf(["a", "b", "c", "x"], [(5, "C,G", ["0|1", "2/1", "./.", "1|1"]), (9, "T", [".|.", ".|.", "0|0:7", "1|1"])])
    second = vcf(["a"], [(5, "C", ["1|1"]), (0, "C", ["1|1"])])
    lines = [(f"genotypes/{name}", n, line) for name, rows in (("1", first), ("2", second)) for n, line in enumerate(rows, 1)]
    spark.createDataFrame(lines + lines[-2:], "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/file_lines.parquet")
    spark.createDataFrame([("a", "P", "Z", None), ("b", "P", "Z", None), ("c", "Q", "Z", None)], "sample string, pop string, super_pop string, gender string").write.parquet(f"{tmp_path}/panel.parquet")
    found = sorted(map(tuple, G.population_allele_frequencies(spark, str(tmp_path)).collect()))
    assert found == [("1", 4, 5, "A", "C", "P", 2, 6, 4, 4 / 6), ("1", 4, 5, "A", "C", "Q", 1, 0, 0, None), ("1", 4, 5, "A", "G", "P", 2, 4, 1, 0.25),
                     ("1", 4, 5, "A", "G", "Q", 1, 0, 0, None), ("1", 8, 9, "A", "T", "P", 2, 0, 0, None), ("1", 8, 9, "A", "T", "Q", 1, 2, 0, 0.0)]


def test_calls_are_not_broadcast(spark, tmp_path):
    spark.range(1000).select((F.col("id") % 10).cast("string").alias("variant"), F.lit(1).alias("alt_count")).write.parquet(f"{tmp_path}/counts")
    counts = spark.read.parquet(f"{tmp_path}/counts")
    found = genotypes._called_at(counts, counts.select("variant").distinct())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Broadcast" not in plan
    assert found.count() == 1000


def test_forest_learns_from_a_matrix_that_is_made_once(spark, sf001, monkeypatch):
    seen = []

    def stop(pipeline, grid, evaluator, train, **_):
        seen.append(train._jdf.queryExecution().executedPlan().toString())
        raise InterruptedError

    monkeypatch.setattr(G.models, "cross_validate", stop)
    with pytest.raises(InterruptedError):
        G.population_forest(spark, sf001)
    assert "genotype_calls" not in seen[0]  # fits and scoring don't go back to the calls
