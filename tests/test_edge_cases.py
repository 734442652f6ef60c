"""Replies of odd shapes, exact reruns, spaces in result files and plans that leave unselected text alone."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from filingscan import session
from filingscan.config import ALL_SECTIONS
from filingscan.functions.replies import parsed_reply
from filingscan.operators import evaluation, ingest, jobs, requests as request_log, retrieval
from filingscan.operators.extraction import render_prompts

# All rows below are made up for the tests.
SECTIONS = ", ".join(f"{s} string" for s in ALL_SECTIONS)


def corpus_of(spark, rows):
    """(source_pos, cik, year, text): the text fills every section."""
    return spark.createDataFrame(
        [(p, f"{cik}_{year}.txt", cik, year, *[body] * len(ALL_SECTIONS)) for p, cik, year, body in rows],
        f"source_pos long, filename string, cik string, year int, {SECTIONS}",
    )


def requests_of(spark, rows):
    return spark.createDataFrame(
        [(i, c, y, "10-K", None) for i, (c, y) in enumerate(rows)],
        "request_id long, company string, year int, filing_type string, requested_at timestamp",
    )


@pytest.fixture
def directory(spark):
    return spark.createDataFrame(
        [(0, "AAAA", 11, "A"), (1, "BBBB", 22, "B")], "entry_pos long, ticker string, cik_str long, title string"
    )


def test_replies_keep_numbers_as_written_and_survive_half_pairs(spark):
    replies = {
        '{"values": [1e999, 1.50, -0, 12345678901234567890, [1.0, {"a": 2.10}], true, null]}':
            ["1e999", "1.50", "-0", "12345678901234567890", '[1.0,{"a":2.10}]', "true", None],
        r'{"values": ["\ud83d", "😀", "a\udc00b"]}': ["�", "\U0001f600", "a�b"],
        '{"value": 0}': [], '{"value": 0.0}': [], '{"value": 7.0}': ["7.0"], "[" * 100_000: [],
    }
    df = spark.createDataFrame([(r,) for r in replies], "raw string").withColumn("error", F.lit(None).cast("string"))
    got = {r.raw: r.p["values"] for r in df.select("raw", parsed_reply(F.col("raw"), F.col("error")).alias("p")).collect()}
    assert got == replies


def test_written_results_keep_their_spaces(spark, tmp_path):
    values = [" leading", "trailing ", "  ", 'quo"te ', "line\nbreak ", "plain"]
    rows = [("AAAA", 2001, "Business Segment", v, v, True) for v in values]
    schema = "company string, year int, variable string, ground_truth string, extracted_values string, match boolean"
    back = evaluation.write_results(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_a_rerun_adds_no_reject_twice(spark, tmp_path, directory):
    corpus = corpus_of(spark, [(5, "0000000011", 2001, "text")])
    paths = str(tmp_path / "cache"), str(tmp_path / "rejects")
    wanted = [("aaaa", 2001), ("aaaa", None), ("CCCC", 2001), ("BBBB", 2001)]
    for more in ([], [], [("DDDD", 2002)]):
        wanted += more
        ingest.cache_filings(requests_of(spark, wanted), directory, corpus, *paths)
    rejects = spark.read.parquet(paths[1]).select("company", "year", "reason").collect()
    assert sorted(map(str, map(tuple, rejects))) == sorted(map(str, [
        ("AAAA", None, "null_year"), ("CCCC", 2001, "unknown_ticker"), ("BBBB", 2001, "no_filing"), ("DDDD", 2002, "unknown_ticker"),
    ]))
    assert ingest.read_cache(spark, paths[0]).count() == 1


def test_many_chosen_rows_leave_other_text_unshuffled(spark, monkeypatch, directory):
    rows = [(p * 40_000 + 3, f"{p}", 2001, f"text {p}") for p in range(30)]
    corpus = corpus_of(spark, rows)
    chosen = spark.createDataFrame([(40_003,), (280_003,), (99,)], "source_pos long")
    few = session.rows_at(corpus, chosen).select("source_pos", "section_1").collect()
    many = session.rows_at(corpus, chosen, max_rows=0)
    assert sorted(many.select("source_pos", "section_1").collect()) == sorted(few)
    assert sorted(r.source_pos for r in few) == [40_003, 280_003]
    plan = many._jdf.queryExecution().executedPlan().toString()
    # Bitmaps filter the text before the shuffle that joins it.
    assert "getbit" in plan and plan.index("getbit") > plan.index("SortMergeJoin" if "SortMergeJoin" in plan else "Join")


def test_spreading_a_scan_starts_no_job(spark, sf001):
    scan = spark.read.parquet(f"{sf001}/annual_filings.parquet")
    spark.sparkContext.setJobGroup("spread-test", "no job is expected")
    try:
        session.spread(scan)
        assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("spread-test")) == []
    finally:
        spark.sparkContext._jsc.clearJobGroup()


def test_filings_without_chunks_have_empty_pools(spark):
    corpus = corpus_of(spark, [(1, "1", 2001, "word " * 100), (2, "2", 2001, "None.")])
    specs = spark.createDataFrame(
        [("Net Income", "net income", None, ["word"], "numeric")],
        "variable string, query string, sections array<string>, keywords array<string>, kind string",
    )
    ranked = jobs.corpus_ranked(corpus, specs, keep_empty=True)
    assert sorted((r.source_pos, len(r.ranked) > 0) for r in ranked.select("source_pos", "ranked").collect()) == [(1, True), (2, False)]
    assert jobs.corpus_ranked(corpus, specs).count() == 1


def test_keywords_count_in_chunks_and_filings(spark):
    chunks = spark.createDataFrame(
        [(1, "section_1", "Net INCOME here"), (1, "section_7", "net income"), (2, "section_7", "nothing")],
        "source_pos long, section string, text string",
    )
    specs = spark.createDataFrame(
        [("a", ["section_7"], ["net income", "net income", "Net"]), ("b", None, None)],
        "variable string, sections array<string>, keywords array<string>",
    )
    got = sorted(map(tuple, retrieval.keyword_hits(chunks, specs).collect()))
    assert got == [("a", "Net", 0, 0, 0), ("a", "net income", 2, 1, 1)]


def test_heavy_hitters_reach_their_share(spark):
    rows = [("big", 2001)] * 300 + [("edge", 2001)] * 10 + [("half", 2001)] * 4 + [(f"c{i}", 2001) for i in range(686)]
    got = {r.company: r.est_requests for r in request_log.heavy_hitter_companies(requests_of(spark, rows)).collect()}
    assert got == {"BIG": 300, "EDGE": 10}


def test_scores_round_by_their_exact_value(spark):
    scores = spark.createDataFrame([([0.00015, 0.00025, 0.12345, 1.0],)], "s array<double>")
    # 0.00015 is stored a little below the middle of its neighbours, the others a little above.
    assert scores.select(retrieval._to_four_places("s")).first()[0] == [0.0001, 0.0003, 0.1235, 1.0]
