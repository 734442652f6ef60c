"""SimHash groups against a brute-force version over all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from filingscan.llm import graph, simhash


def brute_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                a_root, b_root = sorted((find(a), find(b)))
                root[b_root] = a_root
    return {n: find(n) for n in nodes}


def test_shingle_hash_equals_the_built_in_function(spark):
    texts = ["one two three", "Ärger im Büro", "x"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    expected = rows.select("doc_id", F.xxhash64(F.translate("text", "ÄBA", "Äba"))).collect()
    got = simhash.fingerprints(rows, 3).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_links_join_all_fingerprints_within_two_bits(spark):
    chance = random.Random(5)
    values = set()
    for _ in range(12):
        value = chance.getrandbits(64)
        for _ in range(12):  # chains of near fingerprints
            values.add(value)
            for _ in range(chance.randrange(1, 4)):
                value ^= 1 << chance.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    expected = brute_components(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "bits long"), 2)
    found = dict(map(tuple, graph.connected_components(links).collect()))
    assert {v: found.get(v, v) for v in signed} == expected


def test_documents_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    near = text.replace("word399", "other")
    rows = [
        (5, text), (3, text.upper()), (9, near), (7, None), (2, ""), (8, " \n\t"), (4, "lone"),
        (6, "a quite different text about nothing at all"), (5, text), (None, text), (None, "no id here"),
    ]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id long, text string, bits string, root string")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    groups = sorted((r.doc_id or -1, r.component_id or -1) for r in got)
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    together = (prints[9] ^ prints[5]).bit_count() <= 2
    assert groups == sorted(
        [(5, 3), (5, 3), (3, 3), (-1, 3), (9, 3 if together else 9), (7, 2), (2, 2), (8, 2), (4, 4), (6, 6), (-1, -1)]
    )
    assert all(r.fingerprint == "0" * 16 for r in got if r.doc_id in (2, 7, 8))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
