import re
from collections import Counter

from tessera.llm import quality_ledger as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")

TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h a b c d e f g h", "x # y\nx # y\n\nx # y", "ä ö ü" * 30,
         "word " * 500, "\n".join(["the same line again"] * 9 + ["another"]), "no repeats here at all " + " ".join(f"word{i}" for i in range(60))]


def brute(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_words int")
    rows = {r["doc_id"]: r for r in q.ledger(docs).collect()}
    assert {i: tuple(rows[i][m] for m in q.MEASURES) for i in rows} == {i: brute(t) for i, t in enumerate(TEXTS)}
    assert rows[7]["failed"] & q.policy_mask(("repeated_words",)) and rows[9]["failed"] == 0
    assert q.ledger(docs.limit(0)).count() == 0


def test_ablation_counts_documents_that_one_rule_rejects(spark):
    few, again = q.policy_mask(("few_words",)), q.policy_mask(("repeated_words",))
    rows = spark.createDataFrame([(few,), (few,), (few | again,), (again,), (0,)], "failed bigint")
    got = {r["rule"]: (r["failed_docs"], r["rejected_by_this_rule_alone"]) for r in q.ablation(rows, "2024-1").collect()}
    assert got == {"few_words": (3, 2), "repeated_words": (2, 1)}
