"""Quality rules against plain counts, and on text that is clearly fine or clearly junk."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from filingscan.llm import quality

SCHEMA = "doc_id long, text string, lang string, n_words string, kept string"


def plain_counts(text: str) -> tuple:
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^ \t-\r]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_counts_equal_plain_ones():
    chance = random.Random(4)
    parts = ["a", "b", "é", "漢", " ", " ", "\n", "\n", "\t", "\x0b", "\xa0", "#", "a b c ", "|", "\x00"]
    for text in ["", " \n ", *("".join(chance.choice(parts) for _ in range(chance.randrange(60))) for _ in range(500))]:
        assert quality.text_statistics(text.encode())[:5] == plain_counts(text), repr(text)


def test_distance_is_zero_for_equal_and_one_for_disjoint_shares():
    p = np.array([[0.5, 0.5, 0], [0, 0, 1.0]])
    assert np.allclose(quality.jensen_shannon_distance(p, p), 0)
    assert np.allclose(quality.jensen_shannon_distance(p, p[::-1]), 1)


def made_rows():
    """Made-up prose from common words, and junk of several kinds."""
    chance = random.Random(9)
    rows = []
    for i in range(60):
        lang = ("en", "de", "fr", "es")[i % 4]
        common = quality.COMMON_WORDS[lang].split()
        words = [chance.choice(common) if chance.random() < 0.5 else "".join(chance.choice("aeinrst") for _ in range(6)) for _ in range(200)]
        rows.append((i, " ".join(words) + ".", lang))
    junk = [
        (100, " ".join(f"{chance.choice('abc')}{n}%%%$$$" for n in range(200)), "en"), (101, "buy now " * 200, "en"),
        (102, "too short", "en"), (103, None, "en"), (104, "", None), (105, " ".join(f"<{n}|{n * 7}>" for n in range(300)), None),
    ]
    other = [(200, " ".join("漢字" + chr(0x4E00 + n) for n in range(100)), "zh")]
    return rows, junk, other


def test_verdicts(spark):
    good, junk, other = made_rows()
    rows = [(*r, "clash", "clash") for r in [*good, *junk, *other, good[0]]] + [(None, good[1][1], None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = quality.judge_documents(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept} == {r[0] for r in junk}
    assert {r.doc_id for r in got if r.base_failed} == {101, 102, 103, 104}
    kept = docs.where(quality.passes_quality(docs))
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.doc_id) for r in got if r.kept)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality.judge_documents(docs).collect() == []
    assert docs.where(quality.passes_quality(docs)).collect() == []
