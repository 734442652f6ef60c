"""Filing selection, the filing cache, and per-filing candidate pools and ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from filingscan.operators import ingest, jobs, retrieval, text

T0 = dt.datetime(2026, 1, 5)

# Tickers, CIKs and filings below are made up for the tests.


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, c, y, "10-K", T0) for i, (c, y) in enumerate(rows)],
        "request_id long, company string, year int, filing_type string, requested_at timestamp",
    )


def _directory(spark, rows):
    return spark.createDataFrame(rows, "entry_pos long, ticker string, cik_str long, title string")


def _corpus(spark, rows):
    schema = ("source_pos long, filename string, cik string, year int, section_1 string, section_1A string, "
              "section_2 string, section_7 string, section_7A string, section_8 string")
    return spark.createDataFrame([(p, f"{c}.txt", c, y, s1, None, None, s7, None, s8) for p, c, y, s1, s7, s8 in rows], schema)


def test_case_insensitive_ticker_first_entry_wins(spark):
    directory = _directory(spark, [(0, "ABC", 42, "a"), (1, "abc", 43, "b"), (2, "BIG", 12345678901, "c")])
    requests = _requests(spark, [(" abc ", 2019), ("big", 2019), ("nope", 2019)])
    got = sorted(tuple(r) for r in ingest.resolve_companies(requests, directory).collect())
    assert got == [("ABC", 42, "0000000042"), ("BIG", 12345678901, "12345678901")]
    first = {r.entry_pos: r.is_first for r in ingest.read_ticker_directory(directory).collect()}
    assert first == {0: True, 1: False, 2: True}


def test_padded_spelling_wins_and_partial_never_matches(spark):
    directory = _directory(spark, [(0, "ABC", 42, "a"), (1, "DEF", 7, "d"), (2, "GHI", 9, "g")])
    corpus = _corpus(spark, [
        (10, "0000000042", 2019, None, None, None),
        (11, "42", 2019, None, None, None),
        (12, " 7 ", 2019, None, None, None),
        (13, "0009", 2019, None, None, None),
        (14, "0000000042", 2019, None, None, None),
    ])
    requests = _requests(spark, [("abc", 2019), ("def", 2019), ("ghi", 2019), ("abc", 2019), ("abc", None)])
    got = sorted(tuple(r) for r in ingest.select_filings(requests, directory, corpus).collect())
    assert got == [("ABC", 2019, 10, "padded"), ("ABC", 2019, 14, "padded"), ("DEF", 2019, 12, "plain")]
    first = sorted((r.company, r.source_pos) for r in ingest.first_filing(requests, directory, corpus).collect())
    assert first == [("ABC", 10), ("DEF", 12)]
    reasons = {(r.company, r.year): r.reason for r in ingest.reject_report(requests, directory, corpus).collect()}
    assert reasons == {("GHI", 2019): "no_filing", ("ABC", None): "null_year"}


def test_cache_appends_only_new_keys(spark, tmp_path):
    directory = _directory(spark, [(0, "ABC", 42, "a"), (1, "DEF", 7, "d")])
    corpus = _corpus(spark, [(10, "0000000042", 2019, "x", None, None), (12, "7", 2020, "y", None, None)])
    cache = str(tmp_path / "cache")
    first = ingest.cache_filings(_requests(spark, [("abc", 2019)]), directory, corpus, cache, str(tmp_path / "rejects"))
    assert first.count() == 1
    again = ingest.cache_filings(_requests(spark, [("abc", 2019), ("DEF", 2020)]), directory, corpus, cache)
    assert sorted((r.company, r.year, r.source_pos) for r in again.collect()) == [("ABC", 2019, 10), ("DEF", 2020, 12)]
    rerun = ingest.cache_filings(_requests(spark, [("abc", 2019), ("DEF", 2020)]), directory, corpus, cache)
    assert rerun.count() == 2
    loaded = ingest.load_filings(rerun).collect()
    assert {r.n_columns for r in loaded} == {len(rerun.columns)}


def _sentences(word: str, n: int) -> str:
    return " ".join([word] * n)


def _specs(spark, rows):
    return spark.createDataFrame(rows, "variable string, query string, sections array<string>, keywords array<string>, kind string")


def _pools(spark, corpus_rows, spec_rows):
    corpus = spark.createDataFrame(corpus_rows, "source_pos long, section_1 string, section_7 string, section_7A string, section_8 string")
    chunks = text.filing_chunk_array(corpus)
    pools = retrieval.variable_pools(chunks, retrieval.VariableSet.from_specs(_specs(spark, spec_rows)))
    members = retrieval.pool_members(pools, "pool_idx").collect()
    return {(r.source_pos, r.variable): (r.tier, sorted(m.chunk_id for m in members if m.source_pos == r.source_pos and m.variable == r.variable))
            for r in members}


def test_pool_fallbacks_per_filing(spark):
    filler = _sentences("alpha", 60)
    rev = filler + " total revenues were 10"
    rows = [
        # in scope, keyword in one in-scope chunk
        (1, filler, rev, None, filler),
        # keyword only out of scope; in-scope chunks exist
        (2, rev, filler, None, filler),
        # nothing in scope; keyword somewhere
        (3, rev, None, None, None),
        # nothing in scope and no keyword
        (4, filler, None, None, None),
    ]
    specs = [
        ("Total Revenues", "total revenues", ["section_7", "section_8"], ["total revenues"], "numeric"),
        ("Capital", "x", ["section_7"], ["Total Revenues"], "numeric"),
        ("Open", "x", None, None, "categorical"),
    ]
    pools = _pools(spark, rows, specs)
    assert pools[(1, "Total Revenues")] == (3, ["section_7_0"])
    assert pools[(2, "Total Revenues")] == (2, ["section_7_0", "section_8_0"])
    assert pools[(3, "Total Revenues")] == (1, ["section_1_0"])
    assert pools[(4, "Total Revenues")] == (0, ["section_1_0"])
    # A keyword with a capital never matches, so only the section scope decides.
    assert pools[(1, "Capital")] == (2, ["section_7_0"])
    assert pools[(1, "Open")] == (0, ["section_1_0", "section_7_0", "section_8_0"])


def test_equal_scores_put_the_later_chunk_first_and_zero_vectors_score_zero(spark):
    same = _sentences("gamma", 50)
    corpus = spark.createDataFrame([(1, same, same, None, same)], "source_pos long, section_1 string, section_7 string, section_7A string, section_8 string")
    specs = _specs(spark, [("V", "gamma", None, None, "numeric"), ("Z", "", None, None, "numeric")])
    hits = retrieval.retrieve(text.filing_chunk_array(corpus), retrieval.VariableSet.from_specs(specs), k=3)
    v = [(r.rank, r.chunk_id, r.score) for r in hits.where("variable = 'V'").orderBy("rank").collect()]
    assert [c for _, c, _ in v] == ["section_8_0", "section_7_0", "section_1_0"]
    assert all(abs(s - 1.0) < 1e-12 for _, _, s in v)
    z = [r.score for r in hits.where("variable = 'Z'").collect()]
    assert z == [0.0, 0.0, 0.0]


def test_one_chunk_pool_gives_one_hit(spark):
    filler = _sentences("beta", 60)
    corpus = spark.createDataFrame([(1, filler, filler + " net income was 5", None, None)],
                                   "source_pos long, section_1 string, section_7 string, section_7A string, section_8 string")
    specs = _specs(spark, [("Net Income", "net income", ["section_7"], ["net income"], "numeric")])
    hits = retrieval.retrieve(text.filing_chunk_array(corpus), retrieval.VariableSet.from_specs(specs), k=3)
    assert [(r.rank, r.chunk_id) for r in hits.collect()] == [(1, "section_7_0")]


def test_unknown_variables_get_the_default_query(spark):
    specs = _specs(spark, [("Net Income", "q", ["section_7"], ["net income"], "numeric")])
    labels = spark.createDataFrame([("A", 2019, "Net Income", "1"), ("A", 2019, "Headcount", "2")],
                                   "company string, year int, variable string, value string")
    got = {r.variable: (r.query, r.sections, r.known) for r in retrieval.resolve_variables(specs, labels).collect()}
    assert got["Headcount"] == ("What is the Headcount?", None, False)
    assert got["Net Income"] == ("q", ["section_7"], True)


def test_results_of_a_filing_do_not_depend_on_other_filings(spark, sf001):
    from filingscan.sources.tables import Tables

    t = Tables(spark, sf001)
    corpus = t.filings()
    vs = retrieval.VariableSet.from_specs(t.variable_specs())
    every = retrieval.retrieve(text.filing_chunk_array(corpus), vs).where("source_pos = 0")
    alone = retrieval.retrieve(text.filing_chunk_array(corpus.where("source_pos = 0")), vs)
    cols = ["variable", "rank", "chunk_id", "score"]
    assert sorted(tuple(r) for r in every.select(cols).collect()) == sorted(tuple(r) for r in alone.select(cols).collect())


def test_chunk_count_closed_form_matches_chunks(spark, sf001):
    from filingscan.sources.tables import Tables

    corpus = Tables(spark, sf001).filings()
    counted = corpus.select("source_pos", jobs.filing_chunk_count(corpus).alias("n"))
    built = text.chunk_filings(corpus).groupBy("source_pos").agg(F.count(F.lit(1)).alias("n"))
    got = {r.source_pos: r.n for r in counted.collect() if r.n}
    assert got == {r.source_pos: r.n for r in built.collect()}


def test_cached_keys_are_never_refreshed(spark, tmp_path):
    directory = _directory(spark, [(0, "ABC", 42, "a")])
    before = _corpus(spark, [(10, "0000000042", 2019, "old text", None, None)])
    after = _corpus(spark, [(10, "0000000042", 2019, "new text", None, None), (11, "0000000042", 2019, "resent", None, None)])
    cache = str(tmp_path / "cache")
    ingest.cache_filings(_requests(spark, [("abc", 2019)]), directory, before, cache)
    kept = ingest.cache_filings(_requests(spark, [("ABC", 2019)]), directory, after, cache)
    assert [(r.source_pos, r.section_1) for r in kept.collect()] == [(10, "old text")]


def test_hot_ticker_has_one_first_entry(spark):
    # One made-up ticker holds a third of the directory, in mixed case.
    rows = [(i, "hot" if i % 2 else "HOT", 1000 + i, None) for i in range(0, 600, 2)]
    rows += [(i, f"T{i}", 5000 + i, None) for i in range(1, 601, 2)]
    directory = _directory(spark, rows).repartition(6)
    got = ingest.read_ticker_directory(directory)
    firsts = {r.ticker_key: r.entry_pos for r in got.where("is_first").collect()}
    assert firsts["HOT"] == 0
    assert len(firsts) == 1 + 300
    assert got.count() == 600
    winners = {r.ticker_key: r.cik for r in ingest.directory_winners(directory).collect()}
    assert winners["HOT"] == 1000


def test_many_resubmissions_of_one_report(spark):
    # A made-up company whose one report appears under both spellings many times.
    directory = _directory(spark, [(0, "ABC", 42, "a")])
    rows = [(100 + i, "0000000042" if i % 3 else "42", 2019, None, None, None) for i in range(300)]
    corpus = _corpus(spark, rows).repartition(5)
    requests = _requests(spark, [("abc", 2019)] * 50)
    picked = ingest.select_filings(requests, directory, corpus).collect()
    assert {r.spelling for r in picked} == {"padded"}
    assert len(picked) == sum(1 for i in range(300) if i % 3)
    first = ingest.first_filing(requests, directory, corpus).collect()
    assert [(r.company, r.source_pos) for r in first] == [("ABC", 101)]
