"""Recognise activities from windows of motion sensor readings."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.functions.hashing import hash_fraction
from tessera.operators import metrics, models
from tessera.session import cut_lineage, work_path
from tessera.sources.tables import read_table

CHANNELS = [f"{sensor}_{axis}" for sensor in ("body_acc", "body_gyro", "total_acc") for axis in "xyz"]
STEPS = 128
ACTIVITIES = 6


def usable_samples(signals: DataFrame) -> DataFrame:
    """Samples with all readings of all channels and one activity: ``sample_id``, ``label`` from 0 and ``channels``, a map
    from each channel to the moments of its signal.

    Signals are described where they are read, so only a few numbers for each of them are shuffled.
    """
    complete = (F.size("signal") == STEPS) & ~F.exists("signal", lambda x: x.isNull())
    described = F.struct("channel", _moments(F.col("signal")).alias("moments"))
    rows = signals.select("sample_id", "channel", "activity", F.when(complete & F.col("channel").isin(CHANNELS), described).alias("reading"))
    rows = rows.dropDuplicates(["sample_id", "channel"])
    samples = rows.groupBy("sample_id").agg(F.min("activity").alias("activity"), F.max("activity").alias("other"),
                                            F.map_from_entries(F.collect_list("reading")).alias("channels"))
    usable = (F.col("activity") == F.col("other")) & F.col("activity").between(1, ACTIVITIES) & (F.size("channels") == len(CHANNELS))
    return samples.where(usable).select("sample_id", (F.col("activity") - 1).alias("label"), "channels")


def _moments(signal: Column) -> Column:
    """Mean of a signal and the logarithms of its spread and of its mean step, which tell movement from rest."""
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    spread = lambda mean: F.sqrt(total(F.transform(signal, lambda x: (x - mean) ** 2)) / STEPS)
    steps = F.zip_with(F.slice(signal, 2, STEPS - 1), F.slice(signal, 1, STEPS - 1), lambda a, b: F.abs(a - b))
    step = F.log(total(steps) / (STEPS - 1) + 1e-6)
    # As the element of an array the mean is worked out once for a signal, not again for each reading.
    return F.transform(F.array(total(signal) / STEPS), lambda mean: F.array(mean, F.log(spread(mean) + 1e-6), step))[0]


def recognise_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on a hash-chosen 70% of the usable samples and give every other one its activity probabilities.

    The model is saved and read back to score. Accuracy and probability losses are written next to it.
    """
    samples = usable_samples(read_table(spark, data_dir, "sensor_signals"))
    features = F.concat(*[F.col("channels")[c] for c in CHANNELS])
    # Scaling, fitting and scoring all read the samples, which are short by now.
    samples = cut_lineage(samples.select("sample_id", "label", features.alias("raw"), (hash_fraction(42, "sample_id") < 0.7).alias("is_train")))
    samples = samples.withColumn("raw", array_to_vector("raw"))
    pipeline = Pipeline(stages=[StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                                LogisticRegression(family="multinomial", regParam=0.01, maxIter=100)])
    base = work_path(spark, "models", "activity", source=data_dir)
    model = models.save_and_reload(pipeline.fit(samples.where("is_train")), base + "/model")
    # Activities after the last one that was trained on have no place in the model's vector.
    missing = F.array_repeat(F.lit(0.0), F.lit(ACTIVITIES) - F.size("p"))
    scored = model.transform(samples.where("not is_train")).select("sample_id", "label", vector_to_array("probability").alias("p"))
    scored = scored.select("sample_id", "label", F.concat("p", missing).alias("probabilities"))
    scored = scored.withColumn("prediction", (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("int"))
    metrics.class_probability_metrics(scored).write.mode("overwrite").parquet(base + "/test_metrics")
    return scored
