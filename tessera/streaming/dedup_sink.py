"""A stream sink whose readers see every row once, across batches and restarts.

Each micro-batch is written as its own partition ``_batch=<id>``, so it costs its own size whatever the table holds.
A batch that is replayed after a failure replaces its earlier output. Rows delivered again in later batches are
dropped when the table is read. Together with the stream checkpoint this gives exactly-once results without keeping
all keys in state memory.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def write_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Write one micro-batch, in place of what an earlier attempt at it left."""
    (batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(table_path))


def run_sink(stream: DataFrame, table_path: str, checkpoint: str, query_name: str | None = None) -> StreamingQuery:
    """Write everything available now to the table and wait for it to finish."""
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, table_path))
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    return query


def read_distinct(stream: DataFrame, table_path: str, key_cols: list[str]) -> DataFrame:
    """The rows of ``stream`` written so far, one for each key."""
    return stream.sparkSession.read.schema(stream.schema).parquet(table_path).dropDuplicates(key_cols)
