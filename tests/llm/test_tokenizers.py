import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from tessera.llm import byte_bpe, packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = byte_bpe.vocabulary_text(FOLDER), byte_bpe.vocabulary_text(FOLDER, packing.VOCABULARY)
BYTE_TOKENIZER, WORD_TOKENIZER = Tokenizer.from_str(BYTES), Tokenizer.from_str(WORDS)
# Made-up texts with runs of odd white space, special tokens, contractions and accents.
PARTS = st.sampled_from(["the", "The", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "　", "\x1c", "\x85", "à", "ß", "É", "́", "İ", "Σ", "ﬁ",
                         "'s", "'", "'ll", "12", "²", "!!", "_", "<|endoftext|>", "<|", "|>", "中文", "😀", "\0", "qz", "ª", "·", "­"])
TEXTS = st.one_of(st.lists(PARTS, max_size=14).map("".join), st.text(max_size=30))


@settings(max_examples=1500, deadline=None)
@given(TEXTS)
def test_byte_ids_match_the_tokenizer(text):
    codec = byte_bpe.shared_codec(BYTES)
    ids = BYTE_TOKENIZER.encode(text, add_special_tokens=False).ids
    assert codec.encode(text).tolist() == ids
    assert codec.decode(np.array(ids, dtype=int)) == BYTE_TOKENIZER.decode(ids, skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_boundaries_do_not_depend_on_the_stretch(text, stretch):
    codec = byte_bpe.shared_codec(BYTES)
    whole = codec.fragments(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "STRETCH", stretch)
        assert codec.fragments(text) == whole


def test_texts_without_white_space_are_cut_where_no_token_joins_two_characters():
    codec = byte_bpe.shared_codec(BYTES)
    text = "wordЖ中文ßqz😀,end" * 50
    parts = codec.fragments(text)
    assert "".join(parts) == text and len(parts) > 100
    tokens = Tokenizer.from_str(BYTES).get_vocab()
    symbols = {b: c for c, b in byte_bpe.byte_symbols().items()}
    pairs = {symbols[left.encode()[-1]] + symbols[right.encode()[0]] for left, right in zip(parts, parts[1:])}
    assert not any(pair in token for pair in pairs for token in tokens)
    assert codec.encode(text).tolist() == BYTE_TOKENIZER.encode(text, add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None)
@given(TEXTS)
def test_word_ids_match_the_tokenizer(text):
    assert packing.shared_encoder(WORDS).encode(text).tolist() == WORD_TOKENIZER.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("window", [16, 100, 2048])
def test_positions_fill_sequences_without_gaps(window):
    rng = np.random.default_rng(window)
    for lengths in (rng.integers(1, window + 1, 3000), np.full(500, window // 3), np.array([1]), np.minimum(window, 1 + rng.geometric(5 / window, 2000))):
        at = packing.positions(lengths, window)
        order = np.argsort(at)
        assert at[order[0]] == 0 and (at[order[1:]] == (at + lengths)[order[:-1]]).all()


def test_most_documents_stay_uncut_when_lengths_fit_each_other():
    lengths = np.tile([30, 70, 20, 20, 60], 500)
    at = packing.positions(lengths, 100)
    assert (at // 100 == (at + lengths - 1) // 100).mean() > 0.95


def test_packed_pieces_hold_every_token_once(spark):
    rng = random.Random(3)
    texts = [None, "", " ", *(" ".join(rng.choice(["alpha", "beta", "Grün", "x1"]) for _ in range(rng.choice([3, 40, 5000]))) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, offset int").repartition(3)
    rows = packing.pack(docs, WORDS, window=256).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [*WORD_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for r in own for x in r["ids"]] == ids and all(r["doc_tokens"] == len(ids) for r in own)
        assert [r["start"] for r in own] == [sum(len(x["ids"]) for x in own[:k]) for k in range(len(own))]
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(r["ids"])))
    for pieces in sequences.values():
        ends = 0
        for offset, size in sorted(pieces):
            assert offset == ends
            ends += size
        assert ends <= 256
    assert packing.pack(docs.limit(0), WORDS).count() == 0
    some = spark.createDataFrame([([1, 49407],)], "ids array<int>").select(packing.ids_checksum("ids").alias("c")).first()["c"]
    assert some == zlib.crc32(bytes([1, 0, 0, 0, 255, 192, 0, 0]))


def test_round_trip_query_frame(spark):
    texts = [None, "", "a  b\n\nc", "naïve 😀 <|endoftext|>"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, ids int")
    rows = {r["doc_id"]: r for r in byte_bpe.decode(byte_bpe.encode(docs, BYTES), BYTES).collect()}
    assert {i: r["decoded"] for i, r in rows.items()} == {i: t or "" for i, t in enumerate(texts)}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 6), max_size=12), st.lists(st.tuples(st.integers(0, 3), st.integers(1, 6)), max_size=8))
def test_tokens_go_to_the_section_with_most_of_them(tokens, gaps):
    last = np.cumsum([0, *tokens])[1:]
    first = last - np.array(tokens, dtype=int)
    starts, ends, at = [], [], 0
    for gap, size in gaps:
        starts.append(at + gap)
        at += gap + size
        ends.append(at)
    expected = []
    for a, b in zip(first, last):
        shared = [min(b, e) - max(a, s) for s, e in zip(starts, ends)]
        expected.append(shared.index(max(shared)) if shared and max(shared) > 0 else -1)
    got = token_counts.attribute(first, last, np.array(starts, dtype=int), np.array(ends, dtype=int))
    assert got.tolist() == expected


def test_section_counts_add_up_to_the_document(spark):
    texts = [None, "", "\n", "One line.\n\nTwo  lines é.\nthree", "x" * 5000]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id bigint, text string, section string")
    rows = token_counts.section_tokens(docs, BYTES).collect()
    for i, text in enumerate(texts):
        own = [r for r in rows if r["doc_id"] == i]
        assert sum(r["n_tokens"] for r in own) == len(BYTE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)
        assert [text[r["start"]:r["end"]] for r in sorted(own, key=lambda r: r["section"])[1:]] == [x for x in (text or "").split("\n") if x]
