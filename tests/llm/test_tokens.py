"""Encoding, packing and token counts against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import bpe, packing, token_counts
from eventide.llm.vocabulary import ByteLevelEncoder, as_bytes, load, tokenizer_path
from tests.llm.rows import ODD_TEXTS, by_id, documents, invented_texts

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
PIECES = ["the", " ", "Running", "don't", "'s", "12", "é", "é", "　", "日本", "😀", "<|endoftext|>", "\n", "aaaa", "--", "İ", "ﬁ"]


def plain(name: str, text: str | None) -> list[int]:
    return load(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


def test_fast_byte_level_ids_are_those_of_the_library():
    encoder, rng = ByteLevelEncoder(tokenizer_path(BYTES)), random.Random(2)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(PIECES, k=30)) for _ in range(300)] + [chr(c) for c in range(0x250)]
    assert all(list(encoder.encode(t)) == plain(BYTES, t) for t in texts)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_joined_halves_equal_the_whole(name):
    tokenizer, rng = load(tokenizer_path(name)), random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=400)) for _ in range(40)] + ["".join(rng.choices("abcdeft", k=3000)) for _ in range(20)]
    texts += ["a" * 2001, "ab" * 1500, " " * 1000, "<|endoftext|>" * 90, "é" * 999]
    for text in texts:
        assert bpe.encode_long(tokenizer, text, leaf_chars=100) == plain(name, text)


def test_ids_of_words_are_joined_as_bytes():
    known = bpe.WordIds(load(tokenizer_path(WORDS)), leaf_chars=500)
    for text in [*ODD_TEXTS, *invented_texts(30)] * 2:
        assert known.encode(text or "") == as_bytes(plain(WORDS, text))


def test_encoding_and_decoding_documents(spark):
    docs = documents(spark, ODD_TEXTS + invented_texts(30) + ["word " * 400])
    found = by_id(bpe.encode_and_decode(docs, tokenizer_path(WORDS), leaf_chars=500), "n_tokens", "ids", "decoded")
    for i, (text,) in by_id(docs, "text").items():
        ids = plain(WORDS, text)
        assert found[i] == (len(ids), as_bytes(ids), load(tokenizer_path(WORDS)).decode(ids, skip_special_tokens=False))


def test_packed_pieces_give_the_documents_back(spark):
    docs = documents(spark, ODD_TEXTS + invented_texts(200) + ["long text " * 300] * 3)
    rows = packing.pack(packing.token_pieces(docs, tokenizer_path(BYTES), capacity=64), capacity=64).toPandas()
    for i, own in rows.sort_values("piece").groupby("doc_id"):
        text = by_id(docs.where(F.col("doc_id") == i), "text")[i][0] if i < 60 else None
        assert own["piece"].tolist() == list(range(len(own)))
        assert own["start"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
        assert (own["length"].iloc[1:] == 64).all() and own["length"].iloc[0] <= 64
        if i < 60:
            assert b"".join(own["ids"]) == as_bytes([*plain(BYTES, text), 2])
    assert rows["doc_id"].nunique() == docs.count()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
        assert own["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= 1.05 * rows["length"].sum() / 64 + 1


def test_pack_an_empty_table(spark):
    assert packing.pack(packing.token_pieces(documents(spark, ["x"]).limit(0), tokenizer_path(BYTES))).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_plans_place_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 16, 64, 1024])
    counts = {rng.randint(1, capacity): rng.randint(0, 50) for _ in range(rng.randint(0, 80))}
    places: dict[int, list] = {}
    placed = dict.fromkeys(counts, 0)
    for length, rank, n, first, offset in packing.plan_sequences(counts, capacity):
        assert rank == placed[length]
        placed[length] += n
        for i in range(n):
            places.setdefault(first + i, []).append((offset, length))
    assert placed == counts
    assert sorted(places) == list(range(len(places)))
    for own in places.values():
        ends = [0, *(a + n for a, n in sorted(own))]
        assert [a for a, _ in sorted(own)] == ends[:-1] and ends[-1] <= capacity


def test_counts_follow_edits(spark):
    rng = random.Random(5)
    encoder = ByteLevelEncoder(tokenizer_path(BYTES))

    unspaced = [p for p in PIECES if not p.isspace()]
    texts = [" ".join(rng.choices(PIECES, k=900)) for _ in range(15)] + ["".join(rng.choices(unspaced, k=2500)) for _ in range(15)]
    texts += ["".join(rng.choices("abcdeft", k=9000)) for _ in range(10)] + ["a" * 5000, "<|endoftext|" * 400, "日本" * 2000]
    for text in [*(t or "" for t in ODD_TEXTS), *texts]:
        tree = token_counts.SegmentTree.build(text, encoder)
        for _ in range(12):
            edit = rng.randint(0, len(text) + 3), rng.choice([0, 1, 5, 700]), "".join(rng.choices(PIECES, k=rng.choice([0, 1, 9])))
            expected = text[: edit[0]] + edit[2] + text[min(edit[0], len(text)) + edit[1] :]
            text, _ = tree.edit(text, *edit, encoder)
            assert text == expected
            assert (tree.tokens[1], tree.chars[1]) == (len(plain(BYTES, text)), len(text))


def test_one_letter_in_a_long_word_encodes_little():
    encoder, rng = ByteLevelEncoder(tokenizer_path(BYTES)), random.Random(6)
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000))
    tree = token_counts.SegmentTree.build(text, encoder)
    for place in [0, 99_999, *rng.choices(range(100_000), k=60)]:
        text, encoded = tree.edit(text, place, 1, "q", encoder)
        assert encoded < 2500
    assert tree.tokens[1] == len(plain(BYTES, text))


def test_recounted_documents(spark):
    docs = documents(spark, ODD_TEXTS + ["some words here " * 300])
    path = tokenizer_path(BYTES)
    edits = F.expr("array(struct(2 as start, 3 as removed, 'new words' as inserted), struct(5000 as start, 0 as removed, cast(null as string) as inserted))")
    counted = token_counts.count_tokens(docs, path).withColumn("edits", F.when(F.col("doc_id") > 1, edits))
    before = by_id(docs, "text")
    for i, (text, n, old, encoded) in by_id(token_counts.recount(counted, path), "text", "n_tokens", "n_tokens_before", "chars_encoded").items():
        assert (n, old) == (len(plain(BYTES, text)), len(plain(BYTES, before[i][0])))
        assert encoded < 2500
