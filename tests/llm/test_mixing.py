"""Mixing schedules: deviation from the weights, and every document in its place."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from filingscan.llm import mixing

SCHEMA = "doc_id long, text string, source string, place string, n_chars int"


def test_no_source_is_a_block_ahead_or_behind():
    chance = random.Random(2)
    cases = [[chance.random() ** 3 + 1e-4 for _ in range(chance.randrange(1, 12))] for _ in range(40)]
    for weights in [*cases, [0.0001, 0.3335, 0.6664]]:
        shares = [w / sum(weights) for w in weights]
        length = 20_000
        places = mixing.pfair_schedule(weights, [math.ceil(length * w) + 1 for w in shares])
        every = np.sort(np.concatenate(places))
        assert (every[:length] == np.arange(length)).all() and len(set(every)) == len(every)
        for share, own in zip(shares, places):
            done = np.searchsorted(own, np.arange(length + 1))
            assert np.abs(done - np.arange(length + 1) * share).max() < 1 + 1e-9


def made_documents():
    rows = [(i, f"text {i} " * 30, "big" if i % 3 else "small", "clash", 1) for i in range(3000)]
    return [*rows, (None, None, None, None, None), (7, "", None, None, None), rows[0]]


def test_each_document_comes_once_in_its_share(spark):
    docs = spark.createDataFrame(made_documents(), SCHEMA).repartition(3)
    ordered = mixing.in_mixed_order(docs, block_bytes=5000)
    assert ordered.columns == docs.columns
    got = ordered.collect()
    assert sorted(map(str, got)) == sorted(map(str, docs.collect()))
    for part in (got[:1000], got[1000:2000]):
        assert 0.27 < sum(r.source == "small" for r in part) / len(part) < 0.4


def test_repeating_keeps_the_weights_to_the_end(spark):
    docs = spark.createDataFrame(made_documents(), SCHEMA)
    weights = {"big": 0.5, "small": 0.49, None: 0.01}
    got = mixing.mix_sources(docs, weights, repeat=True, block_bytes=3000).select("place", "pass", "row.doc_id", "row.source").collect()
    first = Counter(r.doc_id for r in got if r["pass"] == 0)
    assert len(first) == 3001 and first[0] == 2 and first[None] == 1
    by_source = Counter(r.source for r in got)
    assert abs(by_source["small"] / by_source["big"] - 0.98) < 0.1
    assert max(r["pass"] for r in got if r.source == "big") == 0


def test_small_sources_are_interleaved(spark):
    rows = [(i, f"{i:06} " * 40, f"s{i % 4 if i % 8 else 4}", None, 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.in_mixed_order(docs).collect()
    share = Counter(r[2] for r in rows)
    for at in range(0, 4000, 400):
        part = Counter(r.source for r in got[at : at + 400])
        assert all(abs(part[s] - n / 10) < 20 for s, n in share.items()), part


def test_a_tiny_source_repeats_up_to_its_weight(spark):
    rows = [(i, "x" * 1000, "tiny" if i < 5 else "big", None, 1) for i in range(4005)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = Counter(r.source for r in mixing.mix_sources(docs, {"tiny": 0.2, "big": 0.8}, repeat=True).select("row.source").collect())
    assert got["big"] == 4000 and abs(got["tiny"] - 1000) < 30


def test_odd_input(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.in_mixed_order(none).collect() == []
    with pytest.raises(ValueError):
        mixing.mix_sources(spark.createDataFrame(made_documents(), SCHEMA), {"big": 1.0})
