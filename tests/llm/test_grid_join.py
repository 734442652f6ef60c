"""The vector join against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from filingscan.llm import grid_join

from .test_simhash import brute_components

SCHEMA = "vec_id long, embedding array<float>, label int, key string, links string, block string"


def made_vectors():
    """Made-up clusters, chains, copies and vectors without a direction."""
    chance = np.random.default_rng(2)
    rows = []
    for label in (1, 2, None):
        for _ in range(12):
            v = chance.normal(size=12)
            for _ in range(8):
                rows.append((len(rows) * 7 % 1009, v.astype(np.float32).tolist(), label))
                v = v + chance.normal(size=12) * 0.12 * chance.random()
    same = rows[5]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf"), *[1.0] * 11], [None, *[1.0] * 11], [1.0, 2.0], [2.0, 4.0]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)]
    rows += [(3000, same[1], same[2]), (3001, same[1], same[2]), (3002, [2 * x for x in same[1]], same[2]), (3003, same[1], 2)]
    random.Random(1).shuffle(rows)
    return rows


def usable(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)


@pytest.mark.parametrize(("block", "leaf"), [(512, 64), (7, 3)])
def test_equals_all_pairs(spark, block, leaf):
    rows = made_vectors()
    docs = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA).repartition(3)
    by_id = {r[0]: r for r in rows}
    assert len(by_id) == len(rows)

    def linked(a, b):
        (_, v, x), (_, w, y) = by_id[a], by_id[b]
        if x is None or x != y or not usable(v) or not usable(w) or len(v) != len(w):
            return False
        v, w = np.array(v, float), np.array(w, float)
        return v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98

    roots = brute_components(sorted(by_id), linked)
    expected = sorted((i, sum(linked(i, j) for j in by_id if j != i), roots[i], roots[i] == i) for i in by_id)
    got = grid_join.near_duplicate_vectors(docs, block=block, leaf=leaf).collect()
    assert sorted(map(tuple, got)) == expected
    assert any(n for _, n, *_ in expected)


def test_empty_table(spark):
    assert grid_join.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
