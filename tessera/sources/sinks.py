"""Sinks: CSV exports, appends to partitioned ORC, and layered external tables.

Writes run in parallel by default; a single output file is produced only when asked for, and then
only the final write is funnelled into one task (``repartition(1)`` keeps the upstream plan parallel).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.text import normalize_name_text


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """CSV with a header; one file only when ``single_file``."""
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).option("header", True).csv(path)


def append_orc_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Append rows to an ORC folder partitioned by ``by``."""
    df.write.mode("append").partitionBy(*by).orc(path)


# Layer markers, tried in this order against the end of the lower-cased database name.
LAYER_MARKERS = [
    ("raw", ["_raw"]),
    ("primary", ["_primary"]),
    ("features", ["_features", "_feature"]),
    ("mi", ["_mi", "_modelinput"]),
    ("mo", ["_mo", "_modeloutput"]),
    ("rpt", ["_rpt", "_report"]),
    ("reference", ["_reference"]),
]


def layer_of(db: str) -> tuple[str, str]:
    """Layer of a database name and the name without its marker (``na`` and the name when unmarked)."""
    low = db.lower()
    for layer, suffixes in LAYER_MARKERS:
        for suffix in suffixes:
            if low.endswith(suffix):
                return layer, low[: -len(suffix)]
    return "na", low


def layered_path(root: str, db: str, table: str) -> tuple[str, str]:
    """``(layer, lower-cased root/layer/db-without-marker/table)``."""
    layer, base = layer_of(db)
    return layer, f"{root.rstrip('/')}/{layer}/{base}/{table}".lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to upper-case storage-safe names; raises when two columns collide."""
    names = [normalize_name_text(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalisation: {names}")
    return df.toDF(*names)


def prefixed_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Rename columns to ``prefix`` and the upper-case name without ``(``, ``|`` and ``)``, spaces as ``_``; raises when two collide."""
    names = [prefix + c.translate(str.maketrans(" ", "_", "(|)")).upper() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide: {names}")
    return df.toDF(*names)


def save_layered_table(spark: SparkSession, df: DataFrame, root: str, db: str, table: str,
                       mode: str = "overwrite", fmt: str = "parquet") -> tuple[str, str]:
    """Save ``df`` with normalised column names as an external table at its layered path.

    The table is registered in the session catalog as ``<db>_<table>``. Returns ``(layer, path)``.
    """
    layer, path = layered_path(root, db, table)
    name = re.sub(r"\W", "_", f"{db}_{table}".lower())
    normalize_columns(df).write.mode(mode).format(fmt).option("path", path).saveAsTable(name)
    return layer, path
