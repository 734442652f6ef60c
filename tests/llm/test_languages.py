"""Language identification: letter sequences by a plain version, and held-out accuracy."""

from __future__ import annotations

import random

from filingscan.llm import languages
from filingscan.llm.quality import COMMON_WORDS


def plain_sequences(text):
    """All runs of one to four characters with a letter, whose inner characters are letters."""
    text = f" {text.lower()} "
    out = []
    for at in range(len(text)):
        for n in range(1, 5):
            part = text[at : at + n]
            if len(part) == n and all(map(str.isalpha, part[1:-1])) and any(map(str.isalpha, part)):
                out.append("".join(c if c.isalpha() else " " for c in part))
    return out


def test_letter_sequences_equal_a_plain_version():
    texts = ["Ab, été 9x!", None, "", "ß", "日本語 text", "a" * 50, "12 34", "\ud800x"]
    bucket_of = {}
    found = [[] for _ in texts]
    for owner, buckets in languages.letter_sequences(texts):
        for o, b in zip(owner, buckets):
            found[o].append(int(b))
    for text, got in zip(texts, found):
        expected = plain_sequences(text or "")
        for sequence in set(expected):  # each sequence has one bucket
            if sequence not in bucket_of:
                only = [s for _, b in languages.letter_sequences([sequence.strip()]) for s in b]
                bucket_of[sequence] = set(map(int, only))
        assert len(got) == len(expected)
        assert all(set(got) & bucket_of[s] for s in expected)


def test_long_texts_are_counted_whole(monkeypatch):
    text = "mot à mot " * 40
    whole = sorted(b for _, part in languages.letter_sequences([text]) for b in part)
    monkeypatch.setattr(languages, "STRETCH", 50)  # cuts fall on white space
    assert sorted(b for _, part in languages.letter_sequences([text]) for b in part) == whole


def made_text(chance, lang, n):
    return " ".join(chance.choice(COMMON_WORDS[lang].split()) for _ in range(n))


def test_held_out_texts_and_odd_rows(spark):
    chance = random.Random(3)
    langs = sorted(COMMON_WORDS)
    learn = [(i, made_text(chance, langs[i % 4], 60), langs[i % 4], "x") for i in range(200)]
    learn += [(900, None, "fr", "x"), (901, "no label", None, "x"), (902, "123", "xx", "x")]
    model = languages.learn_languages(spark.createDataFrame(learn, "doc_id long, text string, lang string, bucket string"))
    assert model.languages == langs  # a language needs a text with letters
    held_out = [(i, made_text(chance, langs[i % 4], 12), "clash") for i in range(100)]
    odd = [(100, None, ""), (101, "", ""), (102, " 12 !", ""), (None, "der die und", ""), (0, held_out[0][1], ""), (103, "the of and " * 200_000, "")]
    rows = languages.identify_languages(spark.createDataFrame(held_out + odd, "doc_id long, text string, lang_pred string"), model).collect()
    assert len(rows) == 106 and all(0 <= r.score <= 1 for r in rows)
    got = {r.doc_id: r.lang_pred for r in rows}
    assert sum(got[i] == langs[i % 4] for i in range(100)) >= 97
    assert [got[i] for i in (100, 101, 102, None, 103)] == ["und", "und", "und", "de", "en"]
    assert [r.lang_pred for r in rows if r.doc_id == 0] == [langs[0]] * 2


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = languages.learn_languages(empty)
    assert languages.identify_languages(empty, model).collect() == []
    lone = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [tuple(r) for r in languages.identify_languages(lone, model).collect()] == [(1, "und", 0.0)]
