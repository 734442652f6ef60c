"""Token files and packing against plain encodings of whole texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from filingscan.llm import packing, token_files
from filingscan.llm.tokens import WordEncoder, tokenizer_path

# Texts made up for the tests, odd white space and a special token's name included.
TEXTS = [
    "Hello, world.", None, "", " ", "two  spaces\n\nand lines \n end ", "it's the dogs' don't",
    "a\tb\x1cc\xa0d", "über naïve Ärger, ß.", "漢字 and 한글", "<|endoftext|> as text", "x" * 3000,
    "word " * 5000, "The same row.", "The same row.", "ΣΑΣ İstanbul", "null\0byte",
]
SCHEMA = "doc_id long, text string, tokens string, ids string"


def rows():
    out = [(i * 3 % 17, t, "clash", "clash") for i, t in enumerate(TEXTS)]
    return [*out, (None, "no id", None, None), (4, "repeated id", None, None), (4, "repeated id", None, None)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_ids_equal_whole_text_ids(name):
    encoder = WordEncoder(tokenizer_path(name), cache_words=50)
    chance = random.Random(7)
    parts = [*"ab ,.!'é \n\t\x1f\xa0　漢1ΣA\0", "the", " of", "'ll", ".\n", "<|endoftext|>"]
    made = ["".join(chance.choice(parts) for _ in range(chance.randrange(20))) for _ in range(3000)]
    for text in [*made, *(t for t in TEXTS if t)]:
        assert encoder.encode(text) == encoder.whole(text), repr(text)


def test_token_files_round_trip(spark, tmp_path):
    encoder = WordEncoder(tokenizer_path("byte_bpe_50k.json"))
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, "byte_bpe_50k.json", end_id=2)
    got = token_files.token_file_digest(spark, path).orderBy("start").collect()
    assert len(got) == len(rows())
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows()), key=lambda i: -1 if i is None else i)
    at, expected = 0, {}
    for doc_id, text, *_ in rows():
        ids = encoder.whole(text or "") + np.array([2], "<u4").tobytes()
        expected.setdefault(doc_id, set()).add((len(ids) // 4, zlib.crc32(ids)))
    for r in got:
        assert r.start == at
        at += r.n_tokens
        assert (r.n_tokens, r.ids_crc32) in expected[r.doc_id]


def test_token_files_of_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), path, "byte_bpe_50k.json", 2)
    assert token_files.token_file_digest(spark, path).collect() == []


def test_packed_pieces_hold_every_id_once(spark):
    encoder = WordEncoder(tokenizer_path("word_bpe_49k.json"))
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(2)
    got = packing.pack_documents(docs, "word_bpe_49k.json", 1, capacity=64, pool=5).collect()
    sequences, texts = {}, {}
    for r in got:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, []).append((r.start, r.ids))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64 and (at == 64 or at & (at - 1) == 0)
    end = np.array([1], "<u4").tobytes()
    for doc_id, parts in texts.items():
        whole = sorted(encoder.whole(t or "") + end for i, t, *_ in rows() if i == doc_id)
        joined = b"".join(ids for _, ids in sorted(parts))
        assert sorted(joined) == sorted(b"".join(whole))
        if len(whole) == 1:
            assert joined == whole[0]


def test_fill_is_the_closest_subset_sum():
    chance = random.Random(3)
    for _ in range(300):
        items = [chance.randrange(1, 30) for _ in range(chance.randrange(0, 9))]
        room = chance.randrange(0, 60)
        sums = {0}
        for n in items:
            sums |= {s + n for s in sums}
        chosen = packing.best_fill({n: items.count(n) for n in items}, room)
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= room)
        assert all(items.count(n) >= c for n, c in chosen.items())


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(docs, "word_bpe_49k.json", 1).collect() == []
