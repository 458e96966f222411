"""Population genomics jobs: allele counts of panel samples, complete variants, the genotype matrix, and
population classification and clustering from it."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.hashing import hash_fraction
from tessera.operators import genotypes, metrics, models
from tessera.session import cut_lineage, work_path
from tessera.sources.files import parse_genotypes
from tessera.sources.tables import file_lines, read_table


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return genotypes.allele_counts(read_table(spark, data_dir, "genotype_calls"), read_table(spark, data_dir, "panel"))


def allele_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-reference allele count per panel sample and variant."""
    return _counts(spark, data_dir).select("sample_id", "variant", "alt_count")


GENOTYPE_ALLELE_COUNTS_SQL = """
SELECT sample_id, contig || ':' || start_pos || ':' || end_pos AS variant,
       CAST(max(len(list_filter(alleles, lambda a: a <> 'REF'))) AS INTEGER) AS alt_count
FROM genotype_calls WHERE sample_id IN (SELECT sample FROM panel) GROUP BY sample_id, contig, start_pos, end_pos"""


def variants_by_frequency(spark: SparkSession, data_dir: str, low: int = 11, high: int = 11) -> DataFrame:
    """Complete variants whose carrier count lies in ``[low, high]``."""
    complete = genotypes.complete_variants(_counts(spark, data_dir))
    return complete.where(F.col("carriers").between(low, high)).select("variant", "n_samples", "carriers")


_COMPLETE_SQL = """
c AS (SELECT sample_id, contig, start_pos, end_pos,
             CAST(max(len(list_filter(alleles, lambda a: a <> 'REF'))) AS INTEGER) AS alt_count
      FROM genotype_calls WHERE sample_id IN (SELECT sample FROM panel) GROUP BY 1, 2, 3, 4),
v AS (SELECT contig, start_pos, end_pos, contig || ':' || start_pos || ':' || end_pos AS variant,
             count(DISTINCT sample_id) AS n_samples, count(*) FILTER (WHERE alt_count > 0) AS carriers
      FROM c GROUP BY 1, 2, 3),
complete AS (SELECT * FROM v WHERE n_samples = (SELECT count(DISTINCT sample_id) FROM c))"""

VARIANTS_BY_FREQUENCY_SQL = f"""
WITH {_COMPLETE_SQL.strip()}
SELECT variant, n_samples, carriers FROM complete WHERE carriers BETWEEN 11 AND 11"""


def genotype_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per called panel sample: alt counts over all complete variants in a fixed order, and its population."""
    counts = _counts(spark, data_dir)
    complete = genotypes.complete_variants(counts)
    contigs = sorted(r[0] for r in complete.select("contig").distinct().collect())
    matrix = genotypes.genotype_matrix(counts, complete, contigs)
    panel = read_table(spark, data_dir, "panel").select(F.col("sample").alias("sample_id"), "pop")
    return matrix.join(panel, "sample_id").select("sample_id", "pop", "counts")


GENOTYPE_MATRIX_SQL = f"""
WITH {_COMPLETE_SQL.strip()}
SELECT c.sample_id, p.pop, list(c.alt_count ORDER BY k.contig, k.start_pos, k.end_pos) AS counts
FROM c JOIN complete k USING (contig, start_pos, end_pos) JOIN panel p ON p.sample = c.sample_id
GROUP BY c.sample_id, p.pop"""


def ingest_genotype_files(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Read raw VCF files into the table of genotype calls, write it and return it; malformed lines are quarantined."""
    out_path = out_path or work_path(spark, "genotype_calls", source=data_dir)
    calls, rejected = parse_genotypes(file_lines(spark, data_dir, "genotypes"))
    rejected.write.mode("overwrite").parquet(out_path + "_quarantine")
    calls.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(calls.schema).parquet(out_path)


def population_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of population from allele counts (hash split 80/20 on the sample, 3-fold CV by
    accuracy over a small grid); test samples with their predicted population. Accuracy, weighted
    precision, recall and F1 on the test samples are written next to the model."""
    # Every fit and the scoring read the matrix, so it is made once. Its rows hold all variants and are dealt over many tasks.
    m = cut_lineage(genotype_matrix(spark, data_dir).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "sample_id"))
    m = m.withColumn("features", array_to_vector(F.transform("counts", lambda c: c.cast("double"))))
    m = m.withColumn("is_train", hash_fraction(42, "sample_id") < 0.8)
    indexer = StringIndexer(inputCol="pop", outputCol="label").fit(m)
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", seed=42)
    to_pop = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    pipe = Pipeline(stages=[indexer, rf, to_pop])
    grid = ParamGridBuilder().addGrid(rf.numTrees, [20, 50]).addGrid(rf.maxDepth, [5]).build()
    cv = models.cross_validate(pipe, grid, MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"),
                               m.where("is_train"), rows_per_task=1)  # a row holds all variants
    base = work_path(spark, "models", "population_forest", source=data_dir)
    model = models.save_and_reload(cv.bestModel, base + "/model")
    out = model.transform(m.where(~F.col("is_train"))).select("sample_id", "pop", "predicted")
    metrics.multiclass_metrics(out, "pop", "predicted").write.mode("overwrite").parquet(base + "/test_metrics")
    return out


def population_kmeans_elbow(spark: SparkSession, data_dir: str, k_max: int = 20, components: int = 50) -> DataFrame:
    """Within-cluster squared distance of k-means for each k in 2..k_max (below the sample count), on the
    leading principal components of the genotype matrix."""
    counts = cut_lineage(_counts(spark, data_dir))
    _, places = genotypes.principal_coordinates(counts, genotypes.complete_variants(counts), components)
    projected = spark.createDataFrame([(p,) for p in places.tolist()], "place array<double>").select(array_to_vector("place").alias("features")).cache()
    rows = []
    for k in range(2, min(k_max, len(places) - 1) + 1):
        rows.append((k, float(KMeans(k=k, seed=42, maxIter=50).fit(projected).summary.trainingCost)))
    projected.unpersist()
    return spark.createDataFrame(rows, "k int, cost double")


def population_components(spark: SparkSession, data_dir: str, components: int = 50) -> DataFrame:
    """Every genotyped sample on the principal components of the genotypes, with its population where that is known.

    Samples of unknown population are placed next to those they resemble, which is what the components are for.
    """
    counts = cut_lineage(genotypes.allele_counts(read_table(spark, data_dir, "genotype_calls")))
    samples, places = genotypes.principal_coordinates(counts, genotypes.complete_variants(counts), components)
    placed = spark.createDataFrame(list(zip(samples, places.tolist(), strict=True)), "sample_id string, components array<double>")
    panel = read_table(spark, data_dir, "panel").select(F.col("sample").alias("sample_id"), "pop")
    return placed.join(panel, "sample_id", "left").select("sample_id", "pop", "components")


def population_allele_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every alternate allele in each population, straight from raw VCF files."""
    calls, _ = parse_genotypes(file_lines(spark, data_dir, "genotypes"))
    return genotypes.allele_frequencies(calls, read_table(spark, data_dir, "panel"))
