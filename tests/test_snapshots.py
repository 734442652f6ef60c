"""Cache runs that commit at once, also when two of them run at the same time."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from filingscan.operators import ingest, snapshots
from filingscan.sources.tables import Tables

from .filings import corpus_of, directory_of, requests_of


def test_months_by_hand(spark, tmp_path):
    corpus = corpus_of(spark, [(1, "11", 2001, "a"), (2, "11", 2001, "b"), (3, "22", 2001, "c")])
    directory = directory_of(spark, {"AAAA": 11, "BBBB": 22})
    at = lambda *day: dt.datetime(2026, *day, 23, 59, 59, tzinfo=dt.timezone.utc)
    asked = [("AAAA", at(1, 31)), ("aaaa", at(2, 1)), ("ZZZZ", at(2, 3)), ("BBBB", at(4, 1)), ("AAAA", at(1, 2))]
    requests = spark.createDataFrame(
        [(i, c, 2001, "10-K", t) for i, (c, t) in enumerate(asked)], "request_id long, company string, year int, filing_type string, requested_at timestamp"
    )
    path, day = str(tmp_path), lambda month: dt.date(2026, month, 1)
    for _ in range(2):  # starting all runs again adds nothing
        got = snapshots.cache_by_month(requests, directory, corpus, path).collect()
        assert sorted(map(tuple, got)) == [(day(1), 1, 2, 1, 2), (day(2), 0, 0, 1, 2), (day(4), 1, 1, 2, 3)]
    assert [snapshots.read_snapshot(spark, path, n).count() for n in (0, 1, 2, 3, None)] == [0, 2, 2, 3, 3]


def test_two_runs_at_once_add_each_key_once(spark, tmp_path):
    corpus = corpus_of(spark, [(i, str(i), 2001, "a") for i in range(1, 7)])
    directory = directory_of(spark, {f"T{i}": i for i in range(1, 7)})
    halves = [requests_of(spark, [(f"T{i}", 2001) for i in ids]) for ids in ((1, 2, 3, 4), (3, 4, 5, 6))]
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(snapshots.cache_run, half, directory, corpus, str(tmp_path), f"run{i}") for i, half in enumerate(halves)]
        assert sorted(r.result() for r in runs) == [1, 2]
    assert sorted(r.source_pos for r in snapshots.read_snapshot(spark, str(tmp_path)).collect()) == [1, 2, 3, 4, 5, 6]


def test_all_runs_give_the_plain_cache(spark, odd, tmp_path):
    t = Tables(spark, odd)
    months = snapshots.cache_by_month(t.requests(), t.ticker_directory(), t.filings(), str(tmp_path / "runs"))
    cache = ingest.cache_filings(t.requests(), t.ticker_directory(), t.filings(), str(tmp_path / "plain"))
    last = months.agg(F.max("n_keys"), F.max("n_rows")).first()
    assert tuple(last) == (cache.select("company", "year").distinct().count(), cache.count())
    assert snapshots.read_snapshot(spark, str(tmp_path / "runs")).exceptAll(cache).count() == 0
