import os
import random

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_keep_columns_and_shrink_the_corpus(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.write_once(stage(spark, docs, path), "test-stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    languages, unique, passages, masked = counts[1:]
    assert counts[0] >= languages > unique >= passages == masked > 0.5 * counts[0]
    packed = corpus_pipeline.pack_sequences(spark, docs, path)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def _odd_ids(spark):
    # Made-up texts of random words, and a made-up credential.
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioklmnrst") for _ in range(rng.randint(3, 8))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, secret = text(70), "token=k3yOfOneOwner"
    rows = [(None, f"{text(60)} {passage}"), (None, f"{passage} {text(80)}"), (None, f"{text(40)} {secret}"), (7, text(90)), (7, f"{secret} {text(50)}"),
            *[(8, text(80))] * 3, *[(None, text(75))] * 2, (9, text(60)), (None, None), (10, None)]
    return spark.createDataFrame([(i, t, "xx", None, t and len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint"), passage


@pytest.mark.parametrize("number_first", [False, True])
def test_null_and_repeated_ids_pass_all_stages(spark, number_first):
    docs, passage = _odd_ids(spark)
    docs = corpus_pipeline.numbered(docs) if number_first else docs
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.write_once(stage(spark, docs, ""), "test-stage")
        seen.append(sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()))
    languages, unique, passages, masked = seen
    assert [i for i, _ in languages] == [0] * 5 + [7, 7, 8, 8, 8, 9]
    assert unique == sorted(set(languages)) and len(unique) == 8
    assert [i for i, _ in passages] == [i for i, _ in unique]
    assert sum(passage in t for _, t in unique) == 2 and sum(passage in t for _, t in passages) == 1
    assert sorted(t.replace("token=k3yOfOneOwner", "[secret]") for _, t in passages) == sorted(t for _, t in masked)
    assert sum("[secret]" in t for _, t in masked) == 2
    assert corpus_pipeline.pack_sequences(spark, docs, "").where("start = 0").count() == 8


def test_texts_in_three_languages_stay(spark):
    # Made-up words of three languages, and letters that none of them has.
    words = {"aa": "kala vala tuli meri ", "bb": "schtrom pfalz krumpf zwirn ", "cc": "oxique youx beuxo quoie "}
    rows = [(i, text * (5 + i), lang) for i in range(9) for lang, text in words.items()]
    rows = [(i, text, lang) for i, (_, text, lang) in enumerate(rows)] + [(100, "".join(words.values()) * 9, None), (101, "жщю ъыэ фцч " * 20, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.identify_languages(spark, docs, "").collect()}
    assert kept == {*range(27), 100}


def test_corpus_without_labels_and_with_clashing_columns(spark, tmp_path):
    # Made-up texts of random words, and a made-up credential.
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("aeioklmnrst", k=rng.randint(3, 8))) for _ in range(60)) for _ in range(20)]
    rows = [(i, text, None, "web", len(text), 3, "mine", -1) for i, text in enumerate([*texts, "123 456", texts[0], "token=k3yOfOneOwner " + texts[1][:100]])]
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, n_chars bigint, _row int, spans string, {corpus_pipeline.ROW} int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {*range(20), 22}
    masked = corpus_pipeline.mask_secrets(spark, docs.drop(corpus_pipeline.ROW), "")
    assert masked.columns == docs.columns[:-1] and masked.where("spans <> 'mine' or _row <> 3").count() == 0
    assert [r["doc_id"] for r in masked.where("text like '%[secret]%'").collect()] == [22]
