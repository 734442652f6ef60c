"""The filter audit against a version that runs every order over the documents."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from filingscan.llm import filter_audit


def plain_failures(rows):
    """Part, failed filters, good and toxic of each (doc_id, text, source, quality, toxic)."""
    out = []
    for doc_id, text, source, quality, toxic in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and i < doc_id for i, t, *_ in rows),
        }
        out.append((source or "", {f for f in failed if failed[f]}, quality == 1, toxic == 1))
    return out


def plain_audit(judged):
    out = {}
    for part in {j[0] for j in judged}:
        own = [j[1:] for j in judged if j[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, gone = own, []
            for step, f in enumerate(order, 1):
                hit = [j for j in left if f in j[0]]
                redundant = sum(f in j[0] for j in gone)
                left, gone = [j for j in left if f not in j[0]], gone + hit
                total[f] += len(hit)
                out[part, "".join(order), step] = [
                    len(left), len(hit), redundant, sum(j[0] == {f} for j in own), sum(j[1] for j in hit), sum(j[2] for j in hit)
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return out


def made_documents():
    chance = random.Random(8)
    texts = [None, "", " \t", "short", "É" * 50 + "A"]
    for _ in range(40):
        pool = [f"w{i}" for i in range(chance.choice([40, 400]))]
        text = " ".join(chance.choice(pool) for _ in range(chance.choice([150, 260])))
        texts.append(text + chance.choice(["", " #", " " + "ABCDEF" * 10, " x"]))
    return [
        (i, chance.choice(texts), chance.choice(["s1", "s2", "s2", None, ""]), chance.choice([0, 1, None]), chance.choice([0, 1, None]))
        for i in range(150)
    ]


def test_every_order_equals_a_plain_run(spark):
    rows = made_documents()
    docs = spark.createDataFrame([(*r[:3], "x", 1) for r in rows], "doc_id long, text string, source string, part string, good int")
    labels = spark.createDataFrame([(r[0], *r[3:]) for r in rows if r[3:] != (None, None)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.count_failures(docs, labels)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == plain_audit(plain_failures(rows))
    assert len(got) == 3 * 120 * 5


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(1, "same", "a"), (1, "same", "a"), (None, "same", "a"), (None, "lone", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = sorted(tuple(r) for r in filter_audit.count_failures(docs, labels).where("n > 0").collect())
    # All are short; of the three equal texts one isn't a copy.
    assert got == [("a", 0b10000, 1, 1, 0), ("a", 0b10001, 2, 1, 0), ("b", 0b10000, 1, 0, 0)]


def test_other_filters_and_empty_tables(spark):
    counts = spark.createDataFrame([("p", 0, 5, 0, 0), ("p", 3, 2, 1, 0), ("p", 1, 1, 0, 0)], "part string, failed int, n long, good long, toxic long")
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant) for r in filter_audit.audit_filters(counts, "XY").collect()}
    assert got == {("XY", 1): (6, 2, 0), ("XY", 2): (5, 1, 2), ("YX", 1): (5, 3, 0), ("YX", 2): (5, 0, 2)}
    with pytest.raises(ValueError):
        filter_audit.audit_filters(counts, "ABCDEFGH")
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.count_failures(docs, labels)).collect() == []
