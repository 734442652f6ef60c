"""Reply parsing, reply choice and scoring against labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from filingscan.functions.replies import parse_reply
from filingscan.operators import evaluation, extraction

# Replies below are made up for the test; they imitate what a model may return.
REPLY_CASES = [
    ('{"values": ["1", "1"]}', ["1", "1"], None),
    ('{"values": [], "value": "7"}', [], None),
    ('{"value": "7"}', ["7"], None),
    ('{"value": 7}', ["7"], None),
    ('{"value": "0"}', ["0"], None),
    ('{"value": 0}', [], None),
    ('{"value": false}', [], None),
    ('{"value": "None"}', [], None),
    ('{"value": "NULL"}', [], None),
    ("{}", [], None),
    ('{"values": null, "value": "7"}', [], None),
    ('{"values": "abc"}', ["abc"], None),
    ('{"values": 5}', ["5"], None),
    ('{"values": ["a", null, 3]}', ["a", None, "3"], None),
    ('{"values": ["a"], "values": ["b"]}', ["b"], None),
    ("{'values': ['a']}", [], "invalid_reply"),
    ('```json\n{"values": ["a"]}\n```', [], "invalid_reply"),
    ('["a", "b"]', [], "invalid_reply"),
    ('{"values": ["a", ', [], "invalid_reply"),
    ('{"values": [NaN]}', [], "invalid_reply"),
]


@pytest.mark.parametrize("raw, values, error", REPLY_CASES)
def test_parse_reply_rules(raw, values, error):
    got = parse_reply(raw, None)
    assert got["values"] == values
    assert got["error"] == error


def test_failed_call_keeps_its_error():
    got = parse_reply(None, "upstream error 503")
    assert got == {"values": [], "context": None, "error": "upstream error 503", "has_values_key": None, "used_fallback": False}


def test_spark_parse_matches_python_parse(spark):
    rows = [(i, "C", 2020, "V", raw, None) for i, (raw, _, _) in enumerate(REPLY_CASES)] + [(99, "C", 2020, "V", None, "timeout")]
    df = spark.createDataFrame(rows, "reply_id long, company string, year int, variable string, raw_response string, error string")
    got = {r.reply_id: (list(r["values"]), r.error) for r in extraction.parse_extractions(df).collect()}
    for i, (raw, values, error) in enumerate(REPLY_CASES):
        assert got[i] == (values, error)
    assert got[99] == ([], "timeout")


# Companies, labels and replies in the tests below are made up.
def _replies(spark, rows):
    schema = ("reply_id long, company string, year int, variable string, model string, "
              "raw_response string, error string, received_at timestamp")
    return spark.createDataFrame(rows, schema)


def _labels(spark, rows):
    return spark.createDataFrame(rows, "company string, year int, variable string, value string")


T0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def test_latest_reply_wins_even_when_it_arrives_first(spark):
    replies = _replies(spark, [
        (2, "A", 2019, "Net Income", "m1", '{"values": ["5"]}', None, T0 + dt.timedelta(days=2)),
        (1, "A", 2019, "Net Income", "m1", '{"values": ["4"]}', None, T0 + dt.timedelta(days=1)),
        (3, "A", 2019, "Net Income", "m2", '{"values": ["6"]}', None, T0 + dt.timedelta(days=2)),
    ])
    latest = extraction.latest_replies(replies).first()
    assert (latest.reply_id, latest.n_replies) == (3, 3)


def test_results_rules(spark):
    replies = _replies(spark, [
        (1, "A", 2019, "Total Revenues", "m", '{"values": ["49,746", null, "$47,389 million"]}', None, T0),
        (2, "A", 2019, "Segment", "m", '{"values": []}', None, T0),
        (3, "A", 2019, "Unlabelled", "m", '{"values": ["1"]}', None, T0),
    ])
    labels = _labels(spark, [
        ("A", 2019, "Total Revenues", "49746"),
        ("A", 2019, "Total Revenues", "47,389"),
        ("A", 2019, "Total Revenues", "47,389"),
        ("A", 2019, "Total Revenues", None),
        ("A", 2019, "Segment", "North America"),
        ("A", 2019, "Net Income", "5"),
        ("a", 2019, "Total Revenues", "49746"),
    ])
    results = evaluation.build_results(labels, replies)
    got = sorted((r.company, r.variable, r.ground_truth or "", r.extracted_values, r.match) for r in results.collect())
    shown = "49,746, None, $47,389 million"
    assert got == sorted([
        ("A", "Total Revenues", "49746", shown, True),
        ("A", "Total Revenues", "47,389", shown, True),
        ("A", "Total Revenues", "47,389", shown, True),
        ("A", "Total Revenues", "", shown, False),
        ("A", "Segment", "North America", "", False),
        ("A", "Net Income", "5", "", False),
        ("a", "Total Revenues", "49746", "", False),
    ])
    summary = {(r.company, r.year): (r.matched, r.total, r.accuracy_pct) for r in evaluation.accuracy_summary(results).collect()}
    assert summary[("A", 2019)] == (3, 6, 50.0)
    assert summary[(None, None)] == (3, 7, pytest.approx(300 / 7))


def test_empty_results_still_give_an_overall_row(spark):
    empty = spark.createDataFrame([], "company string, year int, variable string, ground_truth string, extracted_values string, match boolean")
    rows = evaluation.accuracy_summary(empty).collect()
    assert [(r.company, r.year, r.matched, r.total, r.accuracy_pct) for r in rows] == [(None, None, 0, 0, 0.0)]


def test_recorded_run_replays_to_14_of_15(spark):
    # Labels and extracted values recorded for one filing and three variables.
    truth = {
        "Total Revenues": ["49,746", "47,389", "49,520", "48,802", "46,506"],
        "Net Income": ["3,701", "3,348", "3,326", "3,268", "4,169"],
        "Business Segment": ["North America", "International", "Individual Retirement", "Group Retirement", "Life Insurance"],
    }
    extracted = {
        "Total Revenues": ["49,520", "47,389", "49,746", "48,802", "3,360", "1,328"],
        "Net Income": ["3,701", "3,348", "4,757", "4,169", "3,326", "-6", "-262", "3,268", "-401", "-2,538", "-6,084"],
        "Business Segment": ["General Insurance", "Life and Retirement", "Other Operations", "Legacy Portfolio",
                             "North America", "International", "Individual Retirement", "Group Retirement",
                             "Life Insurance", "Institutional Markets"],
    }
    import json

    labels = _labels(spark, [("X", 2019, v, x) for v, xs in truth.items() for x in xs])
    replies = _replies(spark, [
        (i, "X", 2019, v, "m", json.dumps({"variable": v, "values": xs, "context": "c"}), None, T0)
        for i, (v, xs) in enumerate(extracted.items())
    ])
    results = evaluation.build_results(labels, replies)
    misses = [r.ground_truth for r in results.where(~F.col("match")).collect()]
    assert misses == ["46,506"]
    overall = [r for r in evaluation.accuracy_summary(results).collect() if r.company is None][0]
    assert (overall.matched, overall.total) == (14, 15)


def test_write_results_round_trip(spark, tmp_path):
    results = spark.createDataFrame(
        [("A", 2019, "V", 'a "quoted", value\nwith a break', "", False), ("B", 2020, "W", "", "x, y", True)],
        "company string, year int, variable string, ground_truth string, extracted_values string, match boolean",
    )
    path = str(tmp_path / "results")
    evaluation.write_results(results, path)
    back = evaluation.write_results(results, path)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("A", 2019, "V", 'a "quoted", value\nwith a break', None, False), ("B", 2020, "W", None, "x, y", True)]


def test_reply_error_summary_counts(spark):
    replies = _replies(spark, [
        (1, "A", 2019, "V", "m", None, "timeout", T0),
        (2, "A", 2019, "V", "m", "not json", None, T0),
        (3, "A", 2019, "V", "m", '{"values": []}', None, T0),
        (4, "A", 2019, "V", "m", '{"value": "7"}', None, T0),
        (5, "A", 2019, "V", "m", '{"values": ["1", null]}', None, T0),
    ])
    r = extraction.reply_error_summary(replies).first()
    assert (r.n_replies, r.n_failed, r.n_invalid, r.n_empty, r.n_fallback, r.n_with_null_value) == (5, 1, 1, 1, 1, 1)


def test_extracted_facts_keys(spark):
    replies = _replies(spark, [
        (1, "A", 2019, "V", "m", '{"values": ["1,000", "1000.0", "-0", "0", "North", "north ", null, "none"]}', None, T0),
    ])
    facts = [(r.value_num, r.value_text, r.n, r.raw_value) for r in evaluation.extracted_facts(replies).collect()]
    assert (1000.0, None, 2, "1,000") in facts
    assert (None, "north", 2, "North") in facts
    nums = [f for f in facts if f[0] == 0.0]
    assert len(nums) == 2


def test_vectors_are_handed_on_call_by_call(spark, monkeypatch):
    """Only one call's vectors are held at a time, however many texts a batch has."""
    import pandas as pd

    found = {}
    texts = spark.createDataFrame([("a",)], "text string")
    monkeypatch.setattr(type(texts), "mapInPandas", lambda self, run, schema: found.update(run=run) or self)
    extraction.embed_texts(texts, lambda: lambda part: [[1.0]] * len(part), batch=2)
    parts = list(found["run"](iter([pd.DataFrame({"text": list("abcde")})])))
    assert [len(part) for part in parts] == [2, 2, 1]
