"""Jobs over a whole written table of documents, against plain versions of what they return."""

import hashlib
import os
import random
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tessera.llm import byte_bpe, packing, passage_dedup, quality_ledger, token_counts
from tests.llm.test_passage_dedup import brute as without_repeats
from tests.llm.test_quality_ledger import brute as measures

FOLDER = os.environ["TOKENIZER_DIR"]


def made_up_texts():
    """Odd texts, and texts of random words that share passages around the length of a window."""
    rng = random.Random(12)
    fresh = lambda n: [f"w{rng.randrange(10 ** 6)}é" for _ in range(n)]
    passages = [fresh(n) for n in (49, 50, 51, 130)]
    yield from [None, "", " \n\t ", "one", "<|endoftext|> it's\x1c  ß", "a b c d e f g h " * 40, "$ | # > " * 12, "same line here\n" * 30, "x" * 9000, "word " * 6000]
    for _ in range(40):
        parts = [rng.choice(passages) if rng.random() < 0.5 else fresh(rng.choice([1, 5, 40])) for _ in range(rng.choice([1, 2, 5]))]
        yield rng.choice([" ", "\n", " \t "]).join(w for part in parts for w in part)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    folder, texts = str(tmp_path_factory.mktemp("texts")), dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, texts


def test_passages_of_fifty_words_go(spark, table):
    folder, texts = table
    rows = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in passage_dedup.deduplicated_documents(spark, folder).collect()}
    assert rows == without_repeats(texts, 50)
    assert sum(removed > 0 for _, removed, _ in rows.values()) > 10


def test_pieces_spell_every_document(spark, table):
    folder, texts = table
    tokenizer = Tokenizer.from_file(f"{FOLDER}/{packing.VOCABULARY}")
    pieces = packing.packed_documents(spark, folder, FOLDER).collect()
    for i, text in texts.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], 0
        for r in sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"]):
            part = ids[at:at + r["length"]]
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
            at += r["length"]
        assert at == len(ids)
    ends = Counter()
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= packing.WINDOW


def test_ids_and_decoded_texts_have_the_tokenizers_digests(spark, table):
    folder, texts = table
    tokenizer = Tokenizer.from_file(f"{FOLDER}/{byte_bpe.VOCABULARY}")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[i] = (len(ids), digest(",".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False)))
    found = byte_bpe.document_round_trip(spark, folder, FOLDER).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in found} == expected
    per_line = Counter()
    for r in token_counts.document_line_tokens(spark, folder, FOLDER).collect():
        per_line[r["doc_id"]] += r["n_tokens"]
    assert per_line == {i: n for i, (n, _, _) in expected.items()}


def test_verdicts_follow_from_the_measurements(spark, table):
    folder, texts = table
    rows = {r["doc_id"]: r for r in quality_ledger.document_quality(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        n_words, word_chars, n_symbols, _, n_dup_lines, n_repeat_words = measures(text)
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)
        assert r["base_failed"] == (n_words < 20 or 100 * n_repeat_words > 30 * n_words)
        assert not (r["kept"] and r["base_failed"])
    assert {r["kept"] for r in rows.values()} == {True, False}
