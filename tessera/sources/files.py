"""File readers: delimited text, positional text fields, libsvm, whole documents, per-symbol price files,
VCF genotype text and images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def scan_csv(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",", header: bool = False,
             infer: bool = False) -> DataFrame:
    """Delimited text with a declared schema (or all strings with a header)."""
    reader = spark.read.option("sep", sep).option("header", header).option("inferSchema", infer and not schema)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_text_fields(spark: SparkSession, path: str, pattern: str, fields: dict[str, tuple[int, str]]):
    """Split each line on the regex ``pattern`` and cast the chosen positions: ``{name: (position, type)}``.
    Values that do not cast become null."""
    parts = F.split(F.col("value"), pattern)
    return spark.read.text(path).select(
        *[F.get(parts, pos).try_cast(typ).alias(name) for name, (pos, typ) in fields.items()])


def scan_libsvm(spark: SparkSession, path: str, num_features: int):
    """``label index:value ...`` lines as a label and a sparse vector."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def scan_documents(spark: SparkSession, path: str):
    """One row per whole text file: ``file_name`` and ``body``."""
    return spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"),
                                                         F.col("value").alias("body"))


def scan_price_files(spark: SparkSession, path_glob: str, header: bool = True) -> DataFrame:
    """One CSV of daily bars per symbol (``Date, Open, High, Low, Close, Volume[, Adj Close]``) as one table;
    the symbol is the file name without its extension."""
    schema = "trade_date string, open double, high double, low double, close double, volume bigint, adj_close double"
    raw = spark.read.option("header", header).option("mode", "PERMISSIVE").schema(schema).csv(path_glob)
    symbol = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    return raw.select(symbol.alias("symbol"), "trade_date", "open", "high", "low", "close", "volume", "adj_close")


_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def scan_price_column(spark: SparkSession, path: str, symbol: str = r"([^/]*?)(\.[^./]*)?$") -> DataFrame:
    """Files that hold one price in each line after a title: ``symbol``, ``place`` (from 1, in file order) and ``price``.

    The symbol is the first group of the pattern ``symbol`` in the file's path, by default the file name without its extension.
    A line that is empty or no number keeps its place and has no price. A file belongs to one symbol and is read whole.
    """
    text = F.regexp_replace("value", r"\r?\n\z", "")  # the end of the last line starts no other
    lines = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.url_decode(F.col("_metadata.file_path")), symbol, 1).alias("symbol"), F.posexplode(F.split(text, r"\r?\n")).alias("place", "line"))
    return lines.where("place > 0").select("symbol", "place", F.when(F.col("line").rlike(_NUMBER), F.trim("line").try_cast("double")).alias("price"))


#: Allele numbers are 32-bit integers.
MOST_ALLELES = (1 << 31) - 1


def parse_genotypes(lines: DataFrame, zero_based: bool = True, listed_alleles: bool = True) -> tuple[DataFrame, DataFrame]:
    """VCF text of many files, as rows of ``file_name`` and ``line``, to genotype calls and rejected lines.

    There is a call for every sample of a file's ``#CHROM`` line and every alternate allele of a variant. Positions start at 0,
    or at 1 as in the file unless ``zero_based``; ends are exclusive. ``alleles`` names the sample's alleles: REF, ALT (the row's own), OTHER_ALT or NO_CALL.
    A rejected line has a ``reason``: ``no_header``, ``field_count``, ``position``, ``format`` or ``allele``
    (a genotype that names no allele of the line; unless ``listed_alleles``, any higher number is OTHER_ALT).
    """
    lines = lines.where(~F.col("line").startswith("##"))
    is_header = F.col("line").startswith("#CHROM")
    headers = lines.where(is_header).groupBy("file_name").agg(F.split(F.min("line"), "\t").alias("names"))
    f, from_tenth = F.col("f"), lambda c: F.slice(c, 10, F.greatest(F.size(c) - 9, F.lit(0)))
    rows = lines.where(~is_header).withColumn("f", F.split("line", "\t")).join(headers, "file_name", "left")
    rows = rows.withColumns({"alts": F.split(F.get(f, 4), ","), "position": F.when(F.get(f, 1).rlike("^[0-9]+$"), F.get(f, 1).try_cast("bigint")),
                             "genotypes": F.transform(from_tenth(f), lambda g: F.split(F.get(F.split(g, ":"), 0), "[|/]"))})
    named = lambda a: (a == ".") | F.coalesce(F.when(a.rlike("^[0-9]+$"), a.try_cast("int")) <= (F.size("alts") if listed_alleles else MOST_ALLELES), F.lit(False))
    reason = (F.when(F.col("names").isNull(), "no_header").when(F.size("f") != F.size("names"), "field_count")
               .when(F.coalesce(F.col("position") < 1, F.lit(True)), "position")
               .when(~F.coalesce(F.get(f, 8).rlike("^GT(:|$)"), F.lit(False)), "format")
               .when(~F.forall("genotypes", lambda g: F.forall(g, named)), "allele"))
    rows = rows.withColumn("reason", reason)
    calls = rows.where("reason is null").select(
        "position", "genotypes", "names", F.get(f, 0).alias("contig"), F.get(f, 3).alias("ref_allele"), F.posexplode("alts").alias("alt", "alt_allele"))
    calls = calls.select("*", F.explode(F.arrays_zip(from_tenth(F.col("names")).alias("sample"), F.col("genotypes").alias("genotype"))).alias("call"))
    allele = lambda a: (F.when(a == ".", "NO_CALL").when(a.cast("int") == 0, "REF").when(a.cast("int") == F.col("alt") + 1, "ALT").otherwise("OTHER_ALT"))
    start = F.col("position") - int(zero_based)
    calls = calls.select(F.col("call.sample").alias("sample_id"), "contig", start.alias("start_pos"), (start + F.length("ref_allele")).alias("end_pos"),
                         "ref_allele", "alt_allele", F.transform("call.genotype", allele).alias("alleles"))
    return calls, rows.where("reason is not null").select(*lines.columns, "reason")


def scan_genotypes(spark: SparkSession, path: str) -> DataFrame:
    """Genotype calls of a VCF file or a folder of them with positions as in the file; malformed lines are left out."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    return parse_genotypes(lines, zero_based=False, listed_alleles=False)[0]


def scan_images(spark: SparkSession, path: str) -> DataFrame:
    """Decoded images (invalid files dropped) with a numeric id taken from the file name only."""
    img = spark.read.format("image").option("dropInvalid", True).load(path)
    name = F.regexp_extract(F.col("image.origin"), r"([^/]+)$", 1)
    return img.select(F.regexp_extract(name, r"(\d+)", 1).cast("bigint").alias("photo_id"), "image")
