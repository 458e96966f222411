"""Quality rules as a ledger: measure each document once, store one failure bit per rule, decide later.

``ledger`` evaluates every rule a single time. A policy is a set of rules, applied to the stored bits, so a
new policy version or an ablation never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.words import WHITE, read_documents, slices, window_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 8

#: Rule name and the SQL condition under which a document fails it. A rule's position is its bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

#: Policy versions: the rules whose failure rejects a document. Published versions are never edited.
POLICIES: dict[str, tuple[str, ...]] = {
    "2024-1": ("few_words", "repeated_words"),
    "2024-2": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "short_words", "long_words"),
}
LATEST = "2024-2"

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _measure(part) -> dict[str, np.ndarray]:
    """All measurements of the documents of one slice."""
    n, at = len(part.first) - 1, part.offsets
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
    words = part.word_hashes()

    owner = part.owners(REPEAT_WINDOW)
    valid = np.flatnonzero(owner >= 0)
    keys = window_hashes(words, REPEAT_WINDOW)[valid] + owner[valid].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
    again = valid[size[group] > 1]
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])

    breaks = np.flatnonzero(part.data == 0x0A)
    starts = np.unique(np.concatenate([at[:-1], breaks + 1]))
    starts = starts[starts < len(part.data)]
    ends = np.minimum(np.append(starts[1:], len(part.data)), len(part.data))
    ends = np.where(np.isin(ends - 1, breaks), ends - 1, ends)
    worded = np.searchsorted(part.starts, ends) > np.searchsorted(part.starts, starts)
    starts, ends = starts[worded], ends[worded]
    line_doc = np.searchsorted(at, starts, side="right") - 1
    line_keys = part.span_hashes(starts, ends) + line_doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    firsts = np.zeros(len(starts), dtype=bool)
    firsts[np.unique(line_keys, return_index=True)[1]] = True

    return {
        "n_words": np.diff(part.first),
        "word_chars": total(((part.data & 0xC0) != 0x80) & ~WHITE[part.data]),
        "n_symbols": total(_SYMBOL[part.data]),
        "n_lines": np.bincount(line_doc, minlength=n),
        "n_dup_lines": np.bincount(line_doc[~firsts], minlength=n),
        "n_repeat_words": np.diff(covered[part.first]),
    }


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            found = _measure(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.low, part.high - part.low),
                 *(pa.array(found[m].astype(np.int64)) for m in MEASURES)], ["_id", *MEASURES])


def policy_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, the measurements and ``failed``, a bit for each failed rule.

    A null or empty text has no words, so it fails ``few_words`` and all its measurements are 0. Repeated rows
    are measured each on its own, other columns of ``docs`` are ignored, and an empty table gives an empty ledger.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"_id {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES)
    measured = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(_measure_batches, schema)
    bits = " + ".join(f"if({rule}, {1 << i}L, 0L)" for i, rule in enumerate(RULES.values()))
    return measured.withColumn("failed", F.expr(bits)).withColumnRenamed("_id", id_col)


def passes(failed: Column, policy: str = LATEST) -> Column:
    """Whether a document with these failure bits passes a policy version."""
    return failed.bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str = LATEST) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects.

    The ledger is first counted by its distinct bit patterns, of which there are at most 2 to the number of
    rules, so the per-rule figures come from a handful of rows.
    """
    mask = policy_mask(POLICIES[policy])
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).cast("bigint").alias("bit"))
                      for r in POLICIES[policy]))
    return (patterns.select("bits", "n", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.expr("if(bits & r.bit != 0, n, 0L)")).alias("failed_docs"),
                 F.sum(F.expr("if(bits = r.bit, n, 0L)")).alias("rejected_by_this_rule_alone")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of every document.

    ``base_failed`` is the verdict of the first policy version, ``kept`` that of the latest one. ``only_rule`` names
    the rule without which a rejected document would stay.
    """
    rows = ledger(read_documents(spark, data_dir))
    hit = F.col("failed").bitwiseAND(F.lit(policy_mask(POLICIES[LATEST])))
    only = F.coalesce(*(F.when(hit == policy_mask((r,)), F.lit(r)) for r in POLICIES[LATEST]))
    return rows.select("doc_id", *MEASURES, "failed", (~passes(F.col("failed"), "2024-1")).alias("base_failed"),
                       passes(F.col("failed")).alias("kept"), only.alias("only_rule"))
