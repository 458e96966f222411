"""Model-fitting helpers around ``pyspark.ml``: feature pipelines, cross-validation, persistence,
scores, importances and tree node tables.

Training data are cached only around iterative fits and released afterwards; models are written
to the shared folder and reloaded before scoring, so a scored table always comes from a saved model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import Column, DataFrame, functions as F


def category_stages(cols: list[str], one_hot: bool) -> tuple[list, list[str]]:
    """Index each categorical column (most frequent first, ties alphabetical; unseen levels kept),
    optionally one-hot encode every level. Returns the stages and the output column names."""
    idx_cols = [f"{c}__idx" for c in cols]
    stages: list = []
    if cols:
        stages.append(StringIndexer(inputCols=cols, outputCols=idx_cols, handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
    if one_hot and cols:
        oh_cols = [f"{c}__oh" for c in cols]
        stages.append(OneHotEncoder(inputCols=idx_cols, outputCols=oh_cols, dropLast=False, handleInvalid="keep"))
        return stages, oh_cols
    return stages, idx_cols


def feature_stages(numeric: list[str], categorical: list[str], one_hot: bool, scale: bool = False,
                   out: str = "features") -> list:
    """Stages turning numeric and categorical columns into one feature vector."""
    stages, cat_out = category_stages(categorical, one_hot)
    assembled = out if not scale else "features_raw"
    stages.append(VectorAssembler(inputCols=numeric + cat_out, outputCol=assembled, handleInvalid="keep"))
    if scale:
        stages.append(StandardScaler(inputCol=assembled, outputCol=out, withMean=True, withStd=True))
    return stages


#: With more tasks than cores, a task takes up to so many times the usual rows.
_MOST_TIMES = 20


def training_tasks(rows: int, rows_per_task: int, cores: int) -> int:
    """Tasks for a fit over ``rows``: about ``rows_per_task`` each, but no more tasks than cores while they stay of a moderate size.

    In every pass over a tree each task sends sums for all nodes, features and bins, so more tasks mean more to shuffle.
    """
    wanted = 1 + rows // rows_per_task
    return min(wanted, max(cores, -(-wanted // _MOST_TIMES)))


def deal_out(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """``rows`` over the tasks that ``training_tasks`` names. A file is often read by a single task, however many rows it has, and every
    pass of a fit would stay in that task. Rows for one task are left as they are."""
    tasks = training_tasks(rows.count(), rows_per_task, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks) if tasks > 1 else rows


def cross_validate(pipeline: Pipeline, grid, evaluator, train: DataFrame, folds: int = 3, seed: int = 42,
                   parallelism: int = 4, rows_per_task: int = 10_000) -> CrossValidatorModel:
    """k-fold cross-validation over ``grid``; the training frame is cached for the duration of the fits.

    Fits run hundreds of short jobs, so a small training set is merged into tasks of about ``rows_per_task`` rows. Give a
    smaller number for very wide rows.
    """
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds,
                        seed=seed, parallelism=parallelism)
    train = train.cache()
    try:
        return cv.fit(train.coalesce(training_tasks(train.count(), rows_per_task, train.sparkSession.sparkContext.defaultParallelism)))
    finally:
        train.unpersist()


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Write the model (replacing an earlier one) and read it back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def positive_probability(col: str = "probability", index: int = 1) -> Column:
    """Element ``index`` of a probability or raw-score vector as a double."""
    return vector_to_array(F.col(col)).getItem(index)


def feature_names(df: DataFrame, features_col: str = "features") -> list[str]:
    """Names of the slots of an assembled vector, from the column's ML attribute metadata."""
    meta = df.schema[features_col].metadata.get("ml_attr", {})
    slots: dict[int, str] = {}
    for group in meta.get("attrs", {}).values():
        for a in group:
            slots[a["idx"]] = a["name"]
    n = meta.get("num_attrs", len(slots))
    return [slots.get(i, f"f{i}") for i in range(n)]


def tree_nodes(spark, tree_model_path: str) -> DataFrame:
    """Node table of a saved decision tree: id, prediction, impurity, gain, children, split and counts."""
    return spark.read.parquet(tree_model_path + "/data")
