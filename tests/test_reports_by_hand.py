"""Scores and status reports against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from filingscan.operators import evaluation, jobs

from .filings import corpus_of, directory_of, labels_of, requests_of, specs_of


def replies_of(spark, rows):
    """(company, variable, model, values or None for a failed call), each received a day after the one before."""
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i, c, 2001, v, m, None if values is None else json.dumps({"values": values}), None if values is not None else "made-up outage", at + dt.timedelta(i))
         for i, (c, v, m, values) in enumerate(rows)],
        "reply_id long, company string, year int, variable string, model string, raw_response string, error string, received_at timestamp",
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_scores(spark):
    labels = labels_of(spark, [
        ("AAAA", 2001, "Income", "$5 million"), ("AAAA", 2001, "Income", "7"), ("AAAA", 2001, "Unit", "Retail "), ("BBBB", 2001, "Income", None),
    ])
    replies = replies_of(spark, [
        ("AAAA", "Income", "m1", ["5"]), ("AAAA", "Unit", "m1", ["RETAIL", "Mines"]), ("AAAA", "Income", "m2", ["7.0", "8", None]), ("BBBB", "Income", "m1", ["x"]),
    ])
    results = evaluation.build_results(labels, replies)
    assert rows(evaluation.label_results(results)) == [
        ("AAAA", 2001, "Income", "FAIL", "$5 million", "7.0, 8, None"), ("AAAA", 2001, "Income", "PASS", "7", "7.0, 8, None"),
        ("AAAA", 2001, "Unit", "PASS", "Retail ", "RETAIL, Mines"), ("BBBB", 2001, "Income", "FAIL", None, "x"),
    ]
    assert [r[:3] for r in rows(evaluation.accuracy_by_variable(results))] == [("Income", 1, 3), ("Unit", 1, 1)]
    assert rows(evaluation.accuracy_by_model(labels, replies)) == [
        ("m1", "Income", 1, 3, 100 / 3), ("m1", "Unit", 1, 1, 100.0), ("m2", "Income", 1, 2, 50.0),
    ]
    assert rows(evaluation.extracted_value_hit_rate(labels, replies)) == [("Income", 3, 1, 1 / 3), ("Unit", 2, 1, 0.5)]
    assert rows(evaluation.fact_disagreement(replies)) == [("AAAA", 2001, "Income", 2, 2, 2)]
    facts = evaluation.extracted_facts(replies)
    assert rows(evaluation.segment_catalog(facts, "Unit")) == [("mines", 1, 1, 2001, 2001), ("retail", 1, 1, 2001, 2001)]


def test_status_of_requests(spark):
    corpus = corpus_of(spark, [(1, "11", 2001, {"section_1": "word " * 600}), (2, "22", 2001, "short")])
    labels = labels_of(spark, [("AAAA", 2001, "Income", "5"), ("AAAA", 2001, "Unit", "x")])
    replies = replies_of(spark, [("AAAA", "Income", "m", ["5"]), ("AAAA", "Income", "m", ["5"]), ("AAAA", "Other", "m", ["5"]), ("ZZZZ", "Income", "m", None)])
    requests = requests_of(spark, [("aaaa", 2001), ("AAAA ", 2001), ("BBBB", 2001), ("AAAA", 1999), ("ZZZZ", 2001)])
    got = jobs.request_status(
        requests, directory_of(spark, {"AAAA": 11, "BBBB": 22}), corpus, specs_of(spark, [("Income", "q", None, None), ("Unit", "q", None, None)]), labels, replies
    )
    assert rows(got) == [
        ("AAAA", 1999, None, 0, 0, 0, 0, "no_filing"), ("AAAA", 2001, 1, 2, 1, 2, 1, None),
        ("BBBB", 2001, 2, 0, 0, 0, 0, "no_ground_truth"), ("ZZZZ", 2001, None, 0, 1, 0, 0, "unknown_ticker"),
    ]
