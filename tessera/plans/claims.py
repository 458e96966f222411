"""Insurance claim-severity jobs: cleaning, feature selection, regressors, importances and explanations.

Claims carry 116 categorical codes, 14 continuous values and a heavy-tailed ``loss`` target.
Model jobs share one preparation: identical copies once, incomplete rows dropped, the continuous
columns and the categorical columns except the five high-cardinality ones as features, categories
indexed over train and test together, and a hash split (75% train) on the claim id.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.hashing import hash_fraction
from tessera.operators import aggregates, explain, metrics, models, relational
from tessera.session import work_path
from tessera.sources import sinks
from tessera.sources.tables import CLAIM_CATEGORIES, CLAIM_NUMERICS, SCHEMAS, read_table

# High-cardinality categorical columns left out of the model features.
EXCLUDED_CATEGORIES = ["cat109", "cat110", "cat112", "cat113", "cat116"]
MODEL_CATEGORIES = [c for c in CLAIM_CATEGORIES if c not in EXCLUDED_CATEGORIES]
# Numbers of bins that the boosted trees choose from.
GBT_BINS = [5, 7, 9]


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claims")


def prepared_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete claims once each, categories indexed over all rows, with ``label`` and ``is_train``."""
    clean = relational.complete_rows(_claims(spark, data_dir).dropDuplicates())
    idx = [f"{c}__idx" for c in MODEL_CATEGORIES]
    indexer = StringIndexer(inputCols=MODEL_CATEGORIES, outputCols=idx, handleInvalid="keep",
                            stringOrderType="frequencyDesc").fit(clean)
    return (indexer.transform(clean).withColumn("label", F.col("loss"))
                   .withColumn("is_train", hash_fraction(42, "id") < 0.75))


def _tree_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=CLAIM_NUMERICS + [f"{c}__idx" for c in MODEL_CATEGORIES], outputCol="features")


def _levels(prepared: DataFrame) -> dict[str, int]:
    """Levels of every indexed category, with one for unseen values."""
    return {c: len(prepared.schema[f"{c}__idx"].metadata["ml_attr"].get("vals", [])) + 1 for c in MODEL_CATEGORIES}


def _max_bins(prepared: DataFrame, wanted: int) -> int:
    return max(wanted, *_levels(prepared).values())


def _export(spark: SparkSession, data_dir: str, name: str, model, prepared: DataFrame, single_file: bool) -> DataFrame:
    """Save the model, reload it, score the test claims, write them as CSV and a metrics table."""
    base = work_path(spark, "models", name, source=data_dir)
    model = models.save_and_reload(model, base + "/model")
    scored = model.transform(prepared.where(~F.col("is_train"))).select("id", "label", "prediction")
    sinks.write_csv(scored, base + "/scored_csv", single_file=single_file)
    metrics.regression_metrics(scored).write.mode("overwrite").parquet(base + "/test_metrics")
    return scored


def severity_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net (1000 iterations, reg 0.001, mix 0.001, tol 1e-6) over the continuous columns and the
    indexed categories, 3-fold CV; held-out claims scored with the saved best model and exported as CSV."""
    prepared = prepared_claims(spark, data_dir)
    lr = LinearRegression(maxIter=1000, regParam=0.001, elasticNetParam=0.001, tol=1e-6)
    pipe = Pipeline(stages=[_tree_assembler(), lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.001]).addGrid(lr.elasticNetParam, [0.001]).build()
    cv = models.cross_validate(pipe, grid, RegressionEvaluator(metricName="rmse"), prepared.where("is_train"))
    return _export(spark, data_dir, "claims_linear", cv.bestModel, prepared, single_file=False)


def _forest(prepared: DataFrame) -> RandomForestRegressor:
    return RandomForestRegressor(numTrees=5, maxDepth=10, maxBins=_max_bins(prepared, 23), seed=42)


def severity_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (5 trees, depth 10, 23 bins or the largest category count); importances written too."""
    prepared = prepared_claims(spark, data_dir)
    train = prepared.where("is_train").cache()
    model = Pipeline(stages=[_tree_assembler(), _forest(prepared)]).fit(train)
    train.unpersist()
    scored = _export(spark, data_dir, "claims_forest", model, prepared, single_file=False)
    _importances(spark, model, prepared).write.mode("overwrite").parquet(
        work_path(spark, "models", "claims_forest", source=data_dir) + "/importances")
    return scored


def _few_bins_encoder(prepared: DataFrame) -> Pipeline:
    """Features for trees with few bins: a category with more levels than ``GBT_BINS`` allow becomes one 0/1 feature a level."""
    many = [c for c, n in _levels(prepared).items() if n > min(GBT_BINS)]
    encode = OneHotEncoder(inputCols=[f"{c}__idx" for c in many], outputCols=[f"{c}__levels" for c in many])
    few = [f"{c}__idx" for c in MODEL_CATEGORIES if c not in many]
    join = VectorAssembler(inputCols=CLAIM_NUMERICS + few + encode.getOutputCols(), outputCol="features")
    return Pipeline(stages=[encode, join] if many else [join])


def severity_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (10 rounds, depth 10), bins picked from {5, 7, 9} by 3-fold CV; scored rows go to one
    CSV file with a header. Claims are encoded once, before the folds, and the saved model holds the encoding too."""
    prepared = prepared_claims(spark, data_dir)
    encoding = _few_bins_encoder(prepared).fit(prepared)
    train = encoding.transform(prepared.where("is_train")).select("label", "features")
    # Leaves of at least 50 claims keep depth-10 trees from fitting the heavy tail of the loss to single claims.
    gbt = GBTRegressor(maxIter=10, maxDepth=10, minInstancesPerNode=50, seed=42)
    grid = ParamGridBuilder().addGrid(gbt.maxBins, GBT_BINS).build()
    best = models.cross_validate(Pipeline(stages=[gbt]), grid, RegressionEvaluator(metricName="rmse"), train).bestModel
    return _export(spark, data_dir, "claims_gbt", PipelineModel(encoding.stages + best.stages), prepared, single_file=True)


def _importances(spark: SparkSession, model, prepared: DataFrame) -> DataFrame:
    """Importances paired with feature names first (indexed categories under their source column), then ranked."""
    names = models.feature_names(model.transform(prepared.limit(1)), "features")
    names = [n[:-5] if n.endswith("__idx") else n for n in names]
    imp = model.stages[-1].featureImportances.toArray().tolist()
    pairs = spark.createDataFrame(list(zip(names, [float(v) for v in imp])), "feature string, importance double")
    per = pairs.groupBy("feature").agg(F.sum("importance").alias("importance"))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return per.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked importances of the claim-severity forest (one row per selected feature, summing to 1)."""
    prepared = prepared_claims(spark, data_dir)
    train = prepared.where("is_train").cache()
    model = Pipeline(stages=[_tree_assembler(), _forest(prepared)]).fit(train)
    train.unpersist()
    return _importances(spark, model, prepared)


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley value of every feature for every complete claim under a linear loss model, the base value (mean
    prediction over the training claims), and each feature's mean absolute value.

    For a linear model the value is exactly ``coefficient * (x - training mean)``; a category sums those of its levels.
    """
    prepared = prepared_claims(spark, data_dir)
    encode = OneHotEncoder(inputCols=[f"{c}__idx" for c in MODEL_CATEGORIES], outputCols=[f"{c}__levels" for c in MODEL_CATEGORIES])
    join = VectorAssembler(inputCols=CLAIM_NUMERICS + encode.getOutputCols(), outputCol="features")
    encoded = Pipeline(stages=[encode, join]).fit(prepared).transform(prepared).select("id", "is_train", "label", "features").cache()
    train = encoded.where("is_train")
    model = LinearRegression(regParam=0.1, elasticNetParam=0.0).fit(train)
    means = train.select(Summarizer.mean(F.col("features")).alias("m")).first()["m"]
    slots = [n.split("__levels")[0] for n in models.feature_names(encoded, "features")]
    values = explain.linear_shapley_values(encoded, "id", slots, model.coefficients.toArray(), means.toArray(), model.intercept)
    encoded.unpersist()
    mean_abs = explain.mean_abs_by_feature(values)
    return values.join(F.broadcast(mean_abs), "feature").select("id", "feature", "phi", "base_value", "prediction",
                                                                 "mean_abs_phi")


# ---------------------------------------------------------------- table work

def loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum loss of distinct claims. Rows that share an id are copies."""
    c = _claims(spark, data_dir).select("id", "loss").dropDuplicates(["id"])
    return c.agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("mean_loss"), F.min("loss").alias("min_loss"),
                 F.max("loss").alias("max_loss"))


CLAIMS_LOSS_SUMMARY_SQL = """
SELECT count(*) AS n, avg(loss) AS mean_loss, min(loss) AS min_loss, max(loss) AS max_loss
FROM (SELECT DISTINCT * FROM claims)"""

_ALL_COLUMNS = [c.split()[0] for c in SCHEMAS["claims"].split(", ")]


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c.startswith("cont") or c == "loss" else f"{c} IS NULL"


def complete_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims (as delivered) with no missing value in any column; NaN counts as missing."""
    return relational.complete_rows(_claims(spark, data_dir)).select("id", "loss")


CLAIMS_COMPLETE_ROWS_SQL = ("SELECT id, loss FROM claims WHERE NOT ("
                            + " OR ".join(_missing_sql(c) for c in _ALL_COLUMNS) + ")")


def claims_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with at least one missing value, naming the missing columns in table order."""
    return relational.rows_with_nulls(_claims(spark, data_dir), ["id"])


CLAIMS_ROWS_WITH_NULLS_SQL = ("SELECT id, missing FROM (SELECT id, list_filter([" + ", ".join(
    f"CASE WHEN {_missing_sql(c)} THEN '{c}' END" for c in _ALL_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS missing FROM claims) WHERE len(missing) > 0")


def feature_selection(spark: SparkSession, data_dir: str, max_levels: int = 50) -> DataFrame:
    """Kind of every claim column and whether it is a model feature (categoricals up to ``max_levels``)."""
    claims = _claims(spark, data_dir)
    levels = aggregates.profile_columns(claims.select(*CLAIM_CATEGORIES)).select("column_name", F.col("n_distinct").alias("n_levels"))
    kinds = [(c, "categorical" if c in CLAIM_CATEGORIES else "numeric" if c in CLAIM_NUMERICS else "label" if c == "loss" else "id")
             for c in claims.columns]
    selected = F.when(F.col("kind") == "categorical", F.col("n_levels") <= max_levels).otherwise(F.col("kind") == "numeric")
    return (spark.createDataFrame(kinds, "column_name string, kind string").join(levels, "column_name", "left")
                 .select("column_name", "kind", "n_levels", selected.alias("selected")))


CLAIMS_FEATURE_SELECTION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    + ("'id' AS kind, NULL::BIGINT AS n_levels, false AS selected" if c == "id"
       else "'label' AS kind, NULL::BIGINT AS n_levels, false AS selected" if c == "loss"
       else "'numeric' AS kind, NULL::BIGINT AS n_levels, true AS selected" if c.startswith("cont")
       else f"'categorical' AS kind, count(DISTINCT {c}) AS n_levels, count(DISTINCT {c}) <= 50 AS selected FROM claims")
    for c in _ALL_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of continuous columns and loss (claims once each)."""
    claims = _claims(spark, data_dir).select("id", *CLAIM_NUMERICS, "loss").dropDuplicates(["id"])
    return aggregates.correlation_matrix(claims, CLAIM_NUMERICS + ["loss"])


_CORR_COLS = CLAIM_NUMERICS + ["loss"]
CLAIMS_CORRELATION_MATRIX_SQL = "WITH c AS (SELECT DISTINCT * FROM claims)\n" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
    f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS corr FROM c"
    for x in _CORR_COLS for y in _CORR_COLS)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE, R2 and explained variance of the per-``cat1`` mean loss as a prediction."""
    c = _claims(spark, data_dir).select("id", "cat1", "loss").dropDuplicates(["id"])
    group_mean = c.groupBy("cat1").agg(F.avg("loss").alias("prediction"))
    scored = c.join(group_mean, c["cat1"].eqNullSafe(group_mean["cat1"])).select(
        F.col("loss").alias("label"), "prediction")
    return metrics.regression_metrics(scored)


CLAIMS_REGRESSION_METRICS_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
s AS (SELECT loss AS l, avg(loss) OVER (PARTITION BY cat1) AS p FROM c),
m AS (SELECT avg(l) AS ml FROM s)
SELECT avg((l - p) * (l - p)) AS mse, sqrt(avg((l - p) * (l - p))) AS rmse, avg(abs(l - p)) AS mae,
       1 - sum((l - p) * (l - p)) / sum((l - ml) * (l - ml)) AS r2, avg((p - ml) * (p - ml)) AS explained_variance
FROM s, m"""
