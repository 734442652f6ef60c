"""Draft label sheets and keywords learnt from labels."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import functions as F

from filingscan.operators import ingest, labelling, retrieval, text
from filingscan.operators.jobs import label_filings
from filingscan.sources.tables import Tables

from .filings import cleaned, corpus_of, directory_of, labels_of, requests_of, specs_of
from .test_verification import plainly_stated


def test_figures_of_words():
    cases = {
        "$1,234.5,": "1,234.5", "(262)": "-262", "(-262);": "-262", "-7": "-7", "--7": None, "12%": None, "1,,2": None, "1.": "1",
        "(5": "5", ".5": None, "": None, "$": None, "2019.": "2019", "٣": None, "1.2.3": None,
    }
    assert {word: labelling.figure(word) for word in cases} == cases


def test_places_in_overlapping_windows_count_once(spark, tmp_path):
    report = "Total revenues were $500 million; total revenue (500) in 2019. " + "word " * 6 + "700 900"
    corpus = corpus_of(spark, [(1, "11", 2019, {"section_7": report, "section_2": "total revenue 1"}), (2, "22", 2019, "none")])
    requests = requests_of(spark, [("aaaa", 2019), ("AAAA", 2019), ("BBBB", 2019), ("CCCC", 2019), ("AAAA", None)])
    specs = specs_of(spark, [("Revenue", "q", None, ["total revenue", "total revenues"]), ("Name", "q", None, None)])
    got = labelling.draft_ground_truth(
        requests, directory_of(spark, {"AAAA": 11, "BBBB": 22}), corpus, specs, labels_of(spark, [("BBBB", 2019, "Revenue", "1")]), str(tmp_path / "sheet")
    ).collect()
    found = {(r.company, r.year, r.variable, r.value): r.n_mentions for r in got}
    assert found == {
        ("AAAA", 2019, "Revenue", "500"): 1, ("AAAA", 2019, "Revenue", "-500"): 1, ("AAAA", 2019, "Revenue", "2019"): 1,
        ("AAAA", 2019, "Revenue", "700"): 1, ("AAAA", 2019, "Name", None): 0,
    }
    assert all(r.quote in report for r in got if r.value)
    header = spark.read.text(str(tmp_path / "sheet")).where(F.col("value").startswith("company,year,variable,value,"))
    assert header.count() >= 1


def test_drafts_equal_a_plain_search_of_the_tables(spark, odd, tmp_path):
    t = Tables(spark, odd)
    labelled = {tuple(r) for r in t.ground_truth().select("company", "year").collect()}
    specs, expected = t.variable_specs().collect(), {}
    for r in ingest.first_filing(t.requests(), t.ticker_directory(), t.filings()).collect():
        if (r.company, r.year) in labelled:
            continue
        for spec in specs:
            places = set()
            for section, clean in enumerate(cleaned(r)):
                clean = clean.lower()
                ends = {i + len(k) for k in spec["keywords"] or () for i in range(len(clean)) if k and clean.startswith(k, i)}
                starts = [0] + [i + 1 for i, c in enumerate(clean) if c == " "]
                for end in ends:
                    for place in [p for p, s in enumerate(starts) if s >= end][:10]:
                        places.add((section, place, labelling.figure(clean.split(" ")[place])))
            values = [v for *_, v in places if v is not None]
            for value in set(values) or {None}:
                expected[r.company, r.year, spec["variable"], value] = values.count(value)
    got = labelling.draft_ground_truth(
        t.requests(), t.ticker_directory(), t.filings(), t.variable_specs(), t.ground_truth(), str(tmp_path / "sheet")
    ).collect()
    assert {tuple(r[:4]): r.n_mentions for r in got} == expected and len(got) == len(expected)


def test_keywords_equal_a_plain_count(spark, odd):
    t = Tables(spark, odd)
    usable = [
        r for r in label_filings(t.ground_truth(), t.ticker_directory(), t.filings()).collect()
        if r.source_pos is not None and (r.value or "").strip().lower() not in ("", "na", "n/a", "none", "null")
    ]
    chunks = {}
    for r in text.chunk_filings(t.filings()).collect():
        words = r.text.lower().split(" ")
        chunks.setdefault(r.source_pos, []).append((r.text, {f"{a} {b}" for a, b in zip(words, words[1:]) if a.isalpha() and b.isalpha()}))
    expected = []
    for variable in {r.variable for r in usable}:
        values = {}
        for r in usable:
            if r.variable == variable:
                values.setdefault(r.source_pos, set()).add(r.value)
        sides = [[], []]
        for pos, stated in values.items():
            for chunk, phrases in chunks.get(pos, ()):
                sides[any(plainly_stated(chunk, v) for v in stated)].append(phrases)
        other, stating = sides
        scored = []
        for phrase in set().union(*stating):
            n, m = sum(phrase in p for p in stating), sum(phrase in p for p in other)
            score = Fraction(n, len(stating)) - (Fraction(m, len(other)) if other else 0)
            if score > 0:
                scored.append((-score, phrase, n, m))
        expected += [(variable, i, p, n, m, round(float(-s), 9)) for i, (s, p, n, m) in enumerate(sorted(scored)[:20], 1)]
    got = labelling.suggest_keywords(t.ground_truth(), t.ticker_directory(), t.filings()).collect()
    assert sorted((*r[:5], round(r.score, 9)) for r in got) == sorted(expected) and len(got) > 20


def test_many_variables_come_from_a_table(spark):
    """More variables than a plan could hold as literals, all searched in one filing."""
    filler = "plain words of no use " * 30
    corpus = corpus_of(spark, [(1, "11", 2019, {"section_1": filler + "name7 sells", "section_7": filler + "name19999 buys"})])
    specs = specs_of(spark, [(f"v{i}", f"What of name{i}?", ["section_7"], [f"name{i} "]) for i in range(20_000)])
    chunks = retrieval.each_with_variables(text.filing_chunk_array(corpus), retrieval.with_vectors(specs))
    tiers = retrieval.variable_pools(chunks, None).groupBy("tier").agg(F.count("*").alias("n"), F.min("variable").alias("v")).collect()
    assert sorted(map(tuple, tiers)) == [(2, 19_999, "v0"), (3, 1, "v19999")]
