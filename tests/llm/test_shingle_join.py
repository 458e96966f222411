import random

import pytest

from tessera.llm import shingle_join
from tessera.llm.components import connected_components
from tessera.llm.shingle_join import document_near_duplicates, near_duplicates, prefix_length


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def links_of(sets):
    return {i: {j for j in sets if i != j and sets[i] and sets[j]
                and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}


def test_links_and_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, "two words"), (3, "two  words"), (4, "two other")]
    for base in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 60, 200]))]
        for copy in range(6):
            edited = list(words)
            for _ in range(copy // 2):
                edited[rng.randrange(len(edited))] = "edit"
            rows.append((len(rows), " ".join(edited)))
    sets = {i: shingles(t) for i, t in rows}
    links = links_of(sets)
    root = {i: i for i in sets}
    for _ in sets:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in sets}
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, size string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for found in (near_duplicates(docs), document_near_duplicates(spark, str(tmp_path))):
        assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found.collect()} == {i: (root[i], len(links[i])) for i in sets}


def template_pages(pages, fields, rng):
    """Pages of one template: the same sentences in between fields of their own."""
    frame = [f"t{i}" for i in range(200)]
    for _ in range(pages):
        words = list(frame)
        for at in rng.sample(range(len(frame)), rng.randrange(fields + 1)):
            words[at] = f"own{rng.random()}"
        yield " ".join(words)


@pytest.mark.parametrize("block_docs", [512, 4])
def test_large_components_are_compared_node_by_node_with_the_same_links(spark, monkeypatch, block_docs):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCS", block_docs)  # with 4, the pages make more blocks than there are trees
    rows = list(enumerate(template_pages(150, 12, random.Random(3))))
    truth = links_of({i: shingles(t) for i, t in rows})
    got = {r["doc_id"]: r["n_links"] for r in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    found, all_links = sum(got.values()), sum(map(len, truth.values()))
    assert all_links > 1000 and all(got[i] <= len(truth[i]) for i in got)
    assert found >= 0.995 * all_links


def test_repeated_and_missing_ids_are_documents_of_their_own(spark):
    text, other = "one two three four five six seven", "nothing like the text above it at all"
    rows = [(5, text), (5, text), (5, text), (None, text), (3, text), (None, other), (None, other), (9, other + " x y"), (8, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or -1, r["class_id"] or -1, r["n_links"]) for r in got) == [
        (-1, -1, 1), (-1, -1, 1), (-1, 3, 4), (3, 3, 4), (5, 3, 4), (5, 3, 4), (5, 3, 4), (8, 8, 0), (9, 9, 0)]


def test_empty_table_has_no_groups(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_prefix_shortens_until_recall_is_met():
    length = prefix_length(0.8, trees=16, depth=12, recall=0.99)
    assert 1 - (1 - 0.8 ** length) ** 16 >= 0.99 > 1 - (1 - 0.8 ** (length + 1)) ** 16


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 130)}}
