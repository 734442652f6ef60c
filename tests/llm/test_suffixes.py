"""Suffix sorting against Python's own sorting."""

from __future__ import annotations

import random

import numpy as np

from filingscan.llm import suffixes


def made_texts(chance):
    base = bytes(chance.choice(b"ab\x00\xff") for _ in range(60))
    out = []
    for _ in range(chance.randrange(1, 8)):
        a, b = sorted(chance.randrange(61) for _ in range(2))
        out.append(base[a:b] * chance.choice((1, 1, 3)) + bytes(chance.choice(b"ab") for _ in range(chance.randrange(9))))
    return out


def test_order_equals_plain_sorting():
    chance = random.Random(11)
    for _ in range(200):
        symbols, _ = suffixes.join_texts(made_texts(chance))
        order = suffixes.sort_suffixes(symbols, 30)
        assert sorted(order) == list(range(len(symbols)))
        heads = [tuple(symbols[i : i + 30]) for i in order]
        assert heads == sorted(heads)


def test_repeats_equal_a_brute_force_search():
    chance = random.Random(12)
    for length in (7, 8, 13, 20):
        for _ in range(100):
            texts = made_texts(chance)
            every = [t[i : i + length] for t in texts for i in range(len(t) - length + 1)]
            expected = [[i for i in range(len(t) - length + 1) if every.count(t[i : i + length]) > 1] for t in texts]
            assert [list(s) for s in suffixes.repeated_starts(texts, length)] == expected


def test_empty_texts():
    assert suffixes.repeated_starts([], 7) == []
    assert [len(s) for s in suffixes.repeated_starts([b"", b""], 7)] == [0, 0]
    assert len(suffixes.sort_suffixes(np.zeros(0, np.uint16), 7)) == 0
