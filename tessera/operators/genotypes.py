"""Genotype operators: allele counts, complete variants, the sample x variant matrix, principal
components and allele frequencies."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tessera.operators import windows
from tessera.operators.metrics import attach_one_row
from tessera.session import cut_lineage


def variant_key() -> F.Column:
    """Text key ``contig:start:end`` of a variant."""
    return F.concat_ws(":", F.col("contig"), F.col("start_pos").cast("string"), F.col("end_pos").cast("string"))


def allele_counts(calls: DataFrame, panel: DataFrame | None = None) -> DataFrame:
    """Number of non-reference alleles of every sample at every variant it is called for, one row for both.

    Any entry but ``REF`` counts: alternate, other alternate and no-call. Calls of a variant with several alternate alleles
    have a row for each of them, and all name the same alleles; should repeated calls differ, the highest number counts.
    With ``panel``, only its samples are kept.
    """
    if panel is not None:
        calls = calls.join(panel.select(F.col("sample").alias("sample_id")), "sample_id", "left_semi")
    found = F.size(F.filter("alleles", lambda a: a != F.lit("REF"))).cast("int")
    return calls.groupBy("sample_id", "contig", "start_pos", "end_pos").agg(F.max(found).alias("alt_count")).select(
        "sample_id", "contig", "start_pos", "end_pos", variant_key().alias("variant"), "alt_count")


def complete_variants(counts: DataFrame) -> DataFrame:
    """Variants called for every sample that is called anywhere, with their carrier count."""
    n_called = counts.agg(F.count_distinct("sample_id").alias("_total"))
    per = counts.groupBy("contig", "start_pos", "end_pos", "variant").agg(
        F.count(F.lit(1)).alias("n_samples"), F.count_if(F.col("alt_count") > 0).alias("carriers"))
    return attach_one_row(per, n_called).where(F.col("n_samples") == F.col("_total")).drop("_total")


def _called_at(counts: DataFrame, variants: DataFrame) -> DataFrame:
    """Counts at the given variants, with the columns of ``variants``.

    Calls take hardly a byte each in a file, so Spark may take all of them for a small table and broadcast it. The hint
    makes it look variants up in each part of the calls instead.
    """
    return counts.join(variants.hint("shuffle_hash"), "variant")


def genotype_matrix(counts: DataFrame, complete: DataFrame, contig_order: list[str]) -> DataFrame:
    """One row per sample: alt counts over the complete variants in (contig text, start, end) order.

    Variants get consecutive indexes through ``index_rows`` (range by range, never in one task);
    each sample's counts are then gathered by index.
    """
    rank = F.array_position(F.array(*[F.lit(c) for c in contig_order]), F.col("contig")).cast("double")
    keyed = complete.select("variant", "end_pos", (rank * F.lit(1e10) + F.col("start_pos").cast("double")).alias("_key"))
    indexed = windows.index_rows(keyed, ["_key", "end_pos"], "vidx").select("variant", "vidx")
    return _called_at(counts, indexed).groupBy("sample_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("vidx", "alt_count"))), lambda s: s["alt_count"]).alias("counts"))


#: Samples whose sums travel together.
_SAMPLE_BLOCK = 1024


def _times_products(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Products of all pairs of samples times ``basis`` (samples x directions), without forming the products.

    A task adds up its variants, and the executors add up the tasks' sums, so the driver gets a matrix of the size of ``basis``.
    """
    shared = rows.sparkSession.sparkContext.broadcast(basis)

    def multiply(batches):
        total = np.zeros_like(shared.value)
        for pdf in batches:
            if len(pdf):
                x = np.stack(pdf["row"].to_numpy()).astype(float)
                x -= x.mean(axis=1, keepdims=True)
                total += x.T @ (x @ shared.value)
        starts = range(0, len(total), _SAMPLE_BLOCK)
        yield pd.DataFrame({"start": starts, "sums": [total[i:i + _SAMPLE_BLOCK].ravel() for i in starts]})

    add = lambda pdf: pd.DataFrame({"start": pdf["start"].iloc[:1], "sums": [np.sum(np.stack(pdf["sums"].to_numpy()), axis=0)]})
    schema = "start int, sums array<double>"
    blocks = rows.mapInPandas(multiply, schema).groupBy("start").applyInPandas(add, schema).collect()
    out = np.zeros_like(basis)
    for block in blocks:
        sums = np.array(block["sums"]).reshape(-1, basis.shape[1])
        out[block["start"]:block["start"] + len(sums)] = sums
    return out


def principal_coordinates(counts: DataFrame, complete: DataFrame, components: int = 50, spare: int = 10, passes: int = 12,
                          tolerance: float = 1e-4) -> tuple[list[str], np.ndarray]:
    """Sample ids in order, and the samples' places on the leading principal components of their centred counts.

    A randomised range finder: a random subspace with ``spare`` more directions than wanted is multiplied by the data until the
    variance that it holds grows by less than ``tolerance``. What reaches the driver is samples x directions numbers,
    however many variants there are. The places are true projections on orthogonal directions of length 1 at every pass.
    """
    rows = _called_at(counts, complete.select("variant")).groupBy("variant").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("sample_id", "alt_count"))), lambda s: s["alt_count"]).alias("row"))
    rows = cut_lineage(rows.select("row"))
    samples = sorted(r[0] for r in counts.select("sample_id").distinct().collect())
    components = max(0, min(components, len(samples) - 1, rows.count()))
    if not components:
        return samples, np.zeros((len(samples), 0))
    width, held = min(len(samples), components + spare), 0.0
    basis = np.linalg.qr(np.random.default_rng(42).normal(size=(len(samples), width)))[0]
    for _ in range(passes):
        product = _times_products(rows, basis)
        values, vectors = np.linalg.eigh(basis.T @ product)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        if width == len(samples) or values.sum() <= held * (1 + tolerance):
            break
        held, basis = values.sum(), np.linalg.qr(product)[0]
    real = values > 1e-9 * max(values[0], 1e-9)  # directions without variance hold every sample at 0
    return samples, np.where(real, product @ vectors / np.sqrt(np.where(real, values, 1.0)), 0.0)


def allele_frequencies(calls: DataFrame, panel: DataFrame) -> DataFrame:
    """Frequency of each alternate allele in each population: its share of all alleles that were called.

    Samples without a population are left out. Calls of one allele from several files or lines are added up; a sample
    counts once. A frequency is null where no allele was called.
    """
    allele = ["contig", "start_pos", "end_pos", "ref_allele", "alt_allele", "pop"]
    number = lambda keep: F.sum(F.size(F.filter("alleles", keep))).cast("bigint")
    known = calls.join(panel.select(F.col("sample").alias("sample_id"), "pop"), "sample_id")
    samples = known.groupBy(*allele, "sample_id").agg(number(lambda a: a != "NO_CALL").alias("n_alleles"), number(lambda a: a == "ALT").alias("n_alt"))
    return samples.groupBy(*allele).agg(F.count(F.lit(1)).alias("n_samples"), F.sum("n_alleles").alias("n_alleles"), F.sum("n_alt").alias("n_alt")).withColumn(
        "frequency", F.try_divide("n_alt", "n_alleles"))
