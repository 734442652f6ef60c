"""Removal of repeated strings against a brute-force version."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from filingscan.llm import repeats


def brute_force(texts: list[bytes], length: int):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def made_texts(chance, length):
    """Made-up texts with shared passages, near copies, runs of one letter and odd rows."""
    letters = "abcdefgh é\n"
    text = lambda n: "".join(chance.choice(letters) for _ in range(n))
    passages = [text(chance.randrange(length - 3, 3 * length)) for _ in range(4)]
    out = [None, "", "short", "a" * (4 * length), "a" * (length + 1), "ab" * length]
    for _ in range(40):
        out.append(text(chance.randrange(60)) + chance.choice(passages) + text(chance.randrange(60)))
    base = text(5 * length)
    for _ in range(15):
        at = chance.randrange(len(base))
        out.append(base[:at] + chance.choice(letters) + base[at + 1 :])
    return [*out, out[8], out[8]]


@pytest.mark.parametrize(("length", "crowded"), [(40, 1000), (40, 3), (400, 1000)])
def test_equals_brute_force(spark, length, crowded):
    texts = made_texts(random.Random(length), length)
    rows = [(i if i % 9 else None, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, packed string, row_key long").repartition(5)
    got = repeats.remove_repeats(docs, length, crowded=crowded).collect()
    expected = list(brute_force([(t or "").encode() for t in texts], length))
    assert sorted((r.row.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == sorted(
        (r[0] or 0, *e) for r, e in zip(rows, expected)
    )
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got)


def test_cut_texts_keep_their_rows_and_columns(spark):
    shared = "é" * 250 + "shared words " * 40
    rows = [(1, "own start " + shared, "en", 7), (2, shared + " own end", "de", 7), (3, None, None, 7), (4, "tä", "fr", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, n_chars int")
    got = repeats.without_repeats(docs)
    assert got.dtypes == docs.dtypes
    found = {r.doc_id: r for r in got.collect()}
    assert found[1].text.strip() == "own start" and found[2].text.strip() == "own end"
    assert (found[3].text, found[4].text) == ("", "tä")
    assert [found[i].n_chars for i in (1, 2, 4)] == [len(found[i].text) for i in (1, 2, 4)]
    assert [found[i].row for i in (1, 2, 3, 4)] == ["en", "de", None, "fr"]


def test_long_texts_are_scanned_in_stretches(monkeypatch):
    chance = random.Random(1)
    text = bytes(chance.choice(b"abc") for _ in range(3000))
    whole = repeats.segments(text, 50, 12)
    assert sum(whole[1]) == len(text) - 49
    monkeypatch.setattr(repeats, "STRETCH", 700)
    cut = repeats.segments(text, 50, 12)
    assert sum(cut[1]) == len(text) - 49
    anchors = lambda s: [a for a, n in zip(s[2].tolist(), s[1].tolist()) for _ in range(n)]
    assert anchors(whole) == anchors(cut)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(docs).collect() == []
