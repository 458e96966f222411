"""Session and storage helpers shared by the jobs.

Operators never set session configuration; jobs that must persist data (written tables,
stream checkpoints, lineage cuts) put it under the shared folder the session names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "tessera", master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the UI off.

    ``checkpoint_dir`` is applied only when the cluster has not named one already.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    ensure_checkpoint_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when the session names none."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs and checkpoints")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has no directory yet."""
    try:
        base = shared_dir(spark)
    except RuntimeError:
        return
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base + "/rdd")


def work_path(spark: SparkSession, *parts: str, source: str | None = None) -> str:
    """A stable path under the shared folder for a job's written table or stream checkpoint.

    When ``source`` is given (the input folder of the job) a short digest of it is part of the path,
    so that jobs over different inputs never share output.
    """
    segs = [shared_dir(spark), "tessera"]
    if source is not None:
        segs.append(hashlib.md5(os.path.abspath(source).encode()).hexdigest()[:10])
    segs.extend(parts)
    return "/".join(segs)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame with a short plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
