"""Coverage, latency and re-submission reports against plain pandas over the same tables."""

from __future__ import annotations

import numpy as np
import pandas as pd

from filingscan.operators import jobs, text
from filingscan.sources.tables import Tables


def _key(s: pd.Series) -> pd.Series:
    return s.str.strip().str.upper()


def test_label_coverage_matches_pandas(spark, sf01):
    t = Tables(spark, sf01)
    got = jobs.label_coverage(t.requests(), t.ticker_directory(), t.filings(), t.variable_specs(), t.ground_truth()).toPandas()
    reqs = t.requests().toPandas()
    reqs = reqs[reqs["year"].notna()]
    keys = pd.DataFrame({"company": _key(reqs["company"]), "year": reqs["year"].astype(int)}).drop_duplicates()
    specs = set(t.variable_specs().toPandas()["variable"])
    gt = t.ground_truth().toPandas()
    gt = gt[gt["variable"].isin(specs)][["company", "year", "variable"]].drop_duplicates()
    pairs = gt.merge(keys, on=["company", "year"])
    per_year = keys.groupby("year").size().rename("n_keys").to_frame()
    per_year["n_labelled_pairs"] = pairs.groupby("year").size()
    per_year = per_year.fillna(0).reset_index()
    merged = got.merge(per_year, on="year", suffixes=("", "_want"))
    assert len(merged) == len(per_year) == len(got)
    assert (merged["n_keys"] == merged["n_keys_want"]).all()
    assert (merged["n_labelled_pairs"] == merged["n_labelled_pairs_want"]).all()
    assert (merged["n_pairs"] == merged["n_keys"] * len(specs)).all()


def test_reply_latency_medians(spark, sf01):
    t = Tables(spark, sf01)
    got = jobs.reply_latency(t.requests(), t.model_replies()).toPandas().set_index("model")
    reqs = t.requests().toPandas()
    reqs = reqs[reqs["year"].notna()]
    reqs["key"] = _key(reqs["company"])
    first = reqs.groupby(["key", "year"])["requested_at"].min().rename("first").reset_index()
    rep = t.model_replies().toPandas().sort_values(["received_at", "reply_id"])
    latest = rep.groupby(["company", "year", "variable"]).tail(1).copy()
    latest["key"] = _key(latest["company"])
    merged = latest.merge(first, on=["key", "year"])
    merged["hours"] = (merged["received_at"] - merged["first"]).dt.total_seconds() / 3600
    merged = merged[merged["hours"] >= 0]
    for model, part in merged.groupby("model"):
        values = np.sort(part["hours"].to_numpy())
        assert got.loc[model, "n_replies"] == len(values)
        assert abs(got.loc[model, "max_hours"] - values[-1]) < 1e-6
        assert np.min(np.abs(values - got.loc[model, "p50_hours"])) < 1e-6


def test_filing_changes_compare_with_first_row(spark, odd):
    t = Tables(spark, odd)
    got = jobs.filing_changes(t.filings()).toPandas()
    sections = text.clean_sections(text.unpivot_sections(t.filings())).toPandas().set_index(["source_pos", "section"])
    assert len(got) > 0
    for r in got.itertuples():
        later = sections.loc[(r.source_pos, r.section), "text"]
        first = sections.loc[(r.first_source_pos, r.section), "text"]
        assert r.changed == (later != first)
        assert r.first_source_pos < r.source_pos


def test_vocabulary_estimate_within_five_percent(spark, sf01):
    from filingscan.operators import profile

    corpus = Tables(spark, sf01).filings()
    got = {r.section: (r.n_words, r.n_distinct) for r in profile.approx_vocabulary(corpus).collect()}
    sections = text.clean_sections(text.unpivot_sections(corpus)).toPandas()
    for section, part in sections.groupby("section"):
        words = [w.lower() for t in part["text"] if t for w in t.split(" ")]
        if not words:
            assert section not in got
            continue
        n, d = got[section]
        assert n == len(words)
        assert abs(d - len(set(words))) <= 0.05 * len(set(words))


def test_word_count_quantiles_within_one_percent_of_rank(spark, sf01):
    from filingscan.operators import profile

    corpus = Tables(spark, sf01).filings()
    got = {r.section: r for r in profile.section_length_quantiles(corpus).collect()}
    kept = text.kept_sections(corpus).toPandas()
    for section, part in kept.groupby("section"):
        counts = np.sort(np.array([len(t.split(" ")) for t in part["text"]]))
        r = got[section]
        assert r.n == len(counts)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in set(counts.tolist())
            lo = np.searchsorted(counts, value, side="left")
            hi = np.searchsorted(counts, value, side="right")
            target = q * len(counts)
            assert lo - 0.01 * len(counts) - 1 <= target <= hi + 0.01 * len(counts) + 1


def test_segment_trends_gaps(spark):
    from filingscan.operators import evaluation

    # Made-up facts for the test.
    facts = spark.createDataFrame(
        [("A", 2015, "Business Segment", None, "retail"), ("A", 2017, "Business Segment", None, "retail"),
         ("A", 2018, "Business Segment", None, "retail"), ("A", 2018, "Net Income", 5.0, None),
         ("B", 2018, "Business Segment", None, "retail")],
        "company string, year int, variable string, value_num double, value_text string",
    )
    got = {(r.company, r.value_text): (list(r.years), r.first_year, r.last_year, r.missing_years)
           for r in evaluation.segment_trends(facts).collect()}
    assert got == {("A", "retail"): ([2015, 2017, 2018], 2015, 2018, 1), ("B", "retail"): ([2018], 2018, 2018, 0)}
