"""Declared schemas of the raw tables and readers that apply them.

Every job reads its input with a declared schema: a column that drifts in type fails at the
scan instead of deep inside a plan, and Parquet column pruning and filter pushdown work from
the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

_ACCOUNT_MEASURES = [f"total_{part}_{kind}" for part in ("day", "evening", "night", "international")
                     for kind in ("mins", "calls", "charge")]

SCHEMAS: dict[str, str] = {
    "titles": "item_id bigint, title string, genres string, release_date string",
    "ratings": "user_id bigint, item_id bigint, rating int, timesp bigint",
    "accounts": ", ".join(
        ["account_id bigint", "state_code string", "account_length int", "area_code string",
         "international_plan string", "voice_mail_plan string", "num_voice_mail double"]
        + [f"{c} double" for c in _ACCOUNT_MEASURES]
        + ["total_international_num_calls double", "churn string"]),
    "claims": ", ".join(["id bigint"] + [f"cat{i} string" for i in range(1, 117)]
                        + [f"cont{i} double" for i in range(1, 15)] + ["loss double"]),
    "card_txns": ", ".join(["txn_id bigint", "time_s double"] + [f"v{i} double" for i in range(1, 29)]
                           + ["amount double", "class int"]),
    "bars": "symbol string, trade_date string, open double, high double, low double, close double, "
            "volume bigint, adj_close double",
    "option_prices": "symbol string, trade_date string, strike double, price double",
    "genotype_calls": "sample_id string, contig string, start_pos bigint, end_pos bigint, ref_allele string, "
                      "alt_allele string, alleles array<string>",
    "panel": "sample string, pop string, super_pop string, gender string",
    "articles": "doc_id bigint, file_name string, body string",
    "anchors": "esn string, actual_in_service_date string, rel_build_date string",
    "readings": "engine_serial_number string, report_date string, received_at timestamp_ntz, oil_temp double, "
                "coolant_temp double, rpm int, fuel_rate double, fault_code string",
    "bank_calls": "call_id bigint, age int, job string, marital string, education string, `default` string, "
                  "housing string, loan string, contact string, month string, day_of_week string, "
                  "duration int, campaign int, pdays int, previous int, poutcome string, emp_var_rate double, "
                  "cons_price_idx double, cons_conf_idx double, euribor3m double, nr_employed double, y string",
    "file_lines": "file_name string, line_no bigint, line string",
    "photos": "photo_id bigint, entity_id string, height int, width int, pixels binary",
    "sensor_signals": "sample_id bigint, channel string, signal array<double>, activity int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

ACCOUNT_MEASURES = list(_ACCOUNT_MEASURES)
CLAIM_CATEGORIES = [f"cat{i}" for i in range(1, 117)]
CLAIM_NUMERICS = [f"cont{i}" for i in range(1, 15)]
CARD_COMPONENTS = [f"v{i}" for i in range(1, 29)]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema (columns in declared order)."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def file_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Lines of the raw text files under ``folder``, each once."""
    lines = read_table(spark, data_dir, "file_lines").where(F.col("file_name").startswith(folder.rstrip("/") + "/"))
    return lines.dropDuplicates(["file_name", "line_no"])


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                 parts_dir: str | None = None) -> DataFrame:
    """Read table ``name`` as a stream of micro-batches.

    By default the stream reads ``<data_dir>/<name>.parquet``. With ``parts_dir`` it reads a folder of
    Parquet part files instead, and files added there later are picked up by later batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if parts_dir:
        return reader.parquet(parts_dir)
    # A glob (not the bare file path) lets the file source list a single-file table.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parq[u]et")
