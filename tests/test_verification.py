"""Checks of extracted values and quotes against filings."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from filingscan.functions.statements import searched_text, searched_value, states
from filingscan.operators import changes, verification
from filingscan.operators.extraction import counted_replies
from filingscan.operators.jobs import label_filings
from filingscan.sources.tables import Tables

from .filings import cleaned, corpus_of, directory_of

CASES = [
    # text, value, stated
    ("grew 1.5 percent", "1.5", True), ("grew 21.5 percent", "1.5", False), ("grew 1.50 percent", "1.5", False),
    ("grew 1.5.", "1.5", True), ("version 2.1.5", "1.5", False), ("first 21.5, then 1.5", "1.5", True),
    ("was $12,345 million", "12345", True), ("was 12345", "$12,345 million", True), ("was 112,345", "12,345", False),
    ("a loss of (262)", "-262", True), ("a loss of -262", "-262", True), ("a loss(262)", "-262", False), ("a gain of 262", "-262", False),
    ("the North  America unit".replace("  ", " "), "north america ", True), ("Northern", "North", False), ("über", "ber", False),
    (r"a \E b", r"\E", True), ("anything", "$", False), ("anything", "million", False), ("x.5", "5", True), ("٣5", "5", False),
]


def test_values_are_found_whole(spark):
    rows = spark.createDataFrame([(t, v) for t, v, _ in CASES], "text string, value string")
    found = rows.select("text", "value", states(searched_text(F.col("text")), searched_value(F.col("value"))).alias("stated"))
    assert [tuple(r) for r in found.collect()] == CASES


def test_values_and_quotes_by_hand(spark):
    corpus = corpus_of(spark, [(1, "0000000011", 2001, {"section_7": "Net\tincome was (6), up from 1.50.", "section_2": "9"})])
    at = dt.datetime(2026, 1, 1)
    reply = lambda values, context: json.dumps({"values": values, "context": context})
    replies = spark.createDataFrame([
        (1, "aaaa", 2001, "Net Income", "m1", reply(["-6", None, "none", "1.5", "9"], "Net income  was (6), up from 1.50..."), None, at),
        (2, "AAAA", 2001, "Other", "m1", reply(["7"], ""), None, at),
        (3, "AAAA", 2001, "Other", "m2", reply(["6"], None), None, at),
        (4, "ZZZZ", 2001, "Other", "m2", reply(["6"], "x"), None, at),
        (5, "AAAA", 2001, "None", "m2", reply([], "x"), None, at),
    ], "reply_id long, company string, year int, variable string, model string, raw_response string, error string, received_at timestamp")
    got = verification.verify_extractions(replies, directory_of(spark, {"AAAA": 11}), corpus).collect()
    assert sorted(map(tuple, got)) == [
        ("AAAA", 2001, "Other", 0, "6", "m2", 1, True, False),
        ("ZZZZ", 2001, "Other", 0, "6", "m2", None, None, None),
        ("aaaa", 2001, "Net Income", 0, "-6", "m1", 1, True, True),
        ("aaaa", 2001, "Net Income", 3, "1.5", "m1", 1, False, True),
        ("aaaa", 2001, "Net Income", 4, "9", "m1", 1, False, True),
    ]


def plainly_stated(text, value):
    value = re.sub(r"(?i)\s*(million|billion|thousand|mn|bn)(?!\w).*$", "", value.strip()).replace(",", "").replace("$", "")
    value, text = " ".join(value.split()).lower(), text.lower().replace(",", "").replace("$", "")
    forms = [value] + ([f"({value[1:]})"] if value.startswith("-") else [])
    for form in filter(None, forms):
        for at in (i for i in range(len(text)) if text.startswith(form, i)):
            before, after = text[max(0, at - 2) : at], text[at + len(form) : at + len(form) + 2]
            touched = before[-1:].isalnum() or after[:1].isalnum()
            decimal = (before[-1:] == "." and before[:1].isdigit()) or (after[:1] == "." and after[1:].isdigit())
            if not touched and not decimal:
                return True
    return False


def test_equals_a_plain_check_of_the_tables(spark, odd):
    t = Tables(spark, odd)
    texts = {r.source_pos: cleaned(r) for r in t.filings().collect()}
    expected = {}
    for r in label_filings(counted_replies(t.model_replies()), t.ticker_directory(), t.filings()).collect():
        quote = " ".join((r.context or "").split()).lower().rstrip(".")
        for pos, value in enumerate(r["values"]):
            if value is not None and value.strip().lower() not in ("", "none", "null"):
                own = texts.get(r.source_pos)
                expected[r.company, r.year, r.variable, pos] = (
                    r.source_pos, own and any(plainly_stated(x, value) for x in own), own and bool(quote) and any(quote in x.lower() for x in own)
                )
    got = verification.verify_extractions(t.model_replies(), t.ticker_directory(), t.filings()).collect()
    assert {tuple(r[:4]): tuple(r[6:]) for r in got} == expected and len(got) == len(expected)


def test_reports_are_compared_with_the_one_before(spark):
    long = "same words here " * 20
    corpus = corpus_of(spark, [
        (9, "11", 2005, {"section_1": long.upper(), "section_7": "new " * 60}),
        (1, "0000000011", 2001, {"section_1": f"\n{long}", "section_7": "old " * 60, "section_8": long}),
        (2, " 11 ", 2001, {"section_1": "a later copy " * 20}),  # a re-submission doesn't count
        (3, "11", 2002, {"section_1": "here same words " * 40, "section_7": "short"}),
        (4, "22", 2002, {"section_1": long}), (5, "x", 2003, {"section_1": long}), (6, "x", 2004, {"section_1": long}),
    ])
    got = sorted(map(tuple, changes.yearly_text_change(corpus).collect()))
    assert [r[:6] for r in got] == [(11, 2002, "section_1", 2001, 120, 60), (11, 2005, "section_1", 2002, 60, 120)]
    assert [r[6] for r in got] == pytest.approx([1, 1], abs=1e-12)


def test_similarity_equals_a_plain_cosine(spark, odd):
    import numpy as np

    rows = Tables(spark, odd).filings().collect()
    reports = {}
    for r in sorted(rows, key=lambda r: -r.source_pos):
        if r.cik.strip().isdecimal() and r.year is not None:
            reports[int(r.cik), r.year] = cleaned(r)
    expected = {}
    for (cik, year), texts in reports.items():
        earlier = [y for c, y in reports if c == cik and y < year]
        for name, a, b in zip(("section_1", "section_7", "section_7A", "section_8"), texts, reports[cik, max(earlier)] if earlier else ()):
            if min(len(a), len(b)) >= 200:
                a, b = a.lower().split(), b.lower().split()
                index = {w: i for i, w in enumerate({*a, *b})}
                x, y = (np.bincount([index[w] for w in text], minlength=len(index)).astype(float) for text in (a, b))
                expected[cik, year, name] = (max(earlier), len(a), len(b), x @ y / np.linalg.norm(x) / np.linalg.norm(y))
    got = {tuple(r[:3]): tuple(r[3:]) for r in changes.yearly_text_change(Tables(spark, odd).filings()).collect()}
    assert got.keys() == expected.keys() and len(got) > 50
    assert all(got[k] == pytest.approx(expected[k]) for k in got)
