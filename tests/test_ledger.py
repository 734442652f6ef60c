"""The ledger of answers, batches for offline services, segments as variables and stored vectors."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from filingscan.operators import batch_requests, segments

from .filings import corpus_of, directory_of, labels_of, requests_of, specs_of

REPLIES = "reply_id long, company string, year int, variable string, model string, raw_response string, error string, received_at timestamp"
REPORT = {"section_7": "Net income was $5 million in the Retail unit. " * 8, "section_8": "Retail revenue and operating income rose. " * 8}


def replies_of(spark, rows):
    """(company, variable, model, raw_response), each received a day after the one before."""
    first = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(i, c, 2001, v, m, raw, None if raw else "made-up outage", first + dt.timedelta(i)) for i, (c, v, m, raw) in enumerate(rows)], REPLIES
    )


def test_batches_hold_what_is_unanswered(spark, tmp_path):
    corpus = corpus_of(spark, [(1, "11", 2001, REPORT), (2, "22", 2001, "none")])
    inputs = (
        requests_of(spark, [("aaaa", 2001), ("AAAA", 2001), ("BBBB", 2001), ("CCCC", 2001)]), directory_of(spark, {"AAAA": 11, "BBBB": 22}), corpus,
        specs_of(spark, [("Net Income", "net income", ["section_7"], None), ("Revenue | all", "revenue", ["section_8"], None)]),
        labels_of(spark, [("AAAA", 2001, "Staff", "1")]), replies_of(spark, [("AAAA", "Net Income", "m", '{"values": []}'), ("BBBB", "Net Income", "m", None)]),
    )
    for _ in range(2):  # the second batch finds filings and chunks in place
        table = batch_requests.batch_extraction_requests(*inputs, str(tmp_path), model="a-model").collect()
    got = {(r.company, r.variable): (r.source_pos, r.chunk_ids) for r in table}
    assert got == {
        ("AAAA", "Revenue | all"): (1, ["section_8_0"]), ("AAAA", "Staff"): (1, got["AAAA", "Staff"][1]),
        ("BBBB", "Net Income"): (2, []), ("BBBB", "Revenue | all"): (2, []),
    }
    assert sorted(got["AAAA", "Staff"][1]) == ["section_7_0", "section_8_0"]  # without a spec all chunks count
    assert spark.read.parquet(str(tmp_path / "chunks")).count() == 2
    bodies = {(r.company, r.year, r.variable): json.loads(r.request) for r in table if r.request}
    lines = spark.read.text(str(next((tmp_path / "batches").iterdir()) / "requests"))
    key = batch_requests.request_key(F.get_json_object("value", "$.custom_id"))
    assert {tuple(r.key): json.loads(r.value)["body"] for r in lines.select("value", key.alias("key")).collect()} == bodies
    body = bodies["AAAA", 2001, "Revenue | all"]
    assert (body["model"], body["temperature"]) == ("a-model", 0) and REPORT["section_8"].strip() in body["messages"][1]["content"]


def test_segments_are_searched_in_their_own_filing(spark):
    corpus = corpus_of(spark, [(1, "11", 2001, REPORT), (2, "22", 2001, {**REPORT, "section_8": "Nothing else to say here. " * 9})])
    segment = lambda *names: json.dumps({"values": names})
    replies = replies_of(spark, [
        ("AAAA", "Business Segment", "m", segment("Retail Revenue", "RETAIL revenue", "5")), ("BBBB", "Business Segment", "m", segment("Mines")),
        ("ZZZZ", "Business Segment", "m", segment("Lost")), ("AAAA", "Net Income", "m", segment("Text")),
    ])
    got = segments.segment_evidence(replies, directory_of(spark, {"AAAA": 11, "BBBB": 22}), corpus).collect()
    assert sorted((r.company, r.segment, r.rank, r.source_pos, r.named) for r in got) == [
        ("AAAA", "retail revenue", 1, 1, True), ("BBBB", "mines", 1, 2, False), ("BBBB", "mines", 2, 2, False),
    ]
