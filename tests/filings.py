"""Small made-up input tables for tests."""

from __future__ import annotations

from filingscan.config import ALL_SECTIONS, TARGET_SECTIONS

SECTIONS = ", ".join(f"{s} string" for s in ALL_SECTIONS)


def corpus_of(spark, rows):
    """(source_pos, cik, year, texts): one text for every section, or a dict by section."""
    def texts(given):
        return [given.get(s) if isinstance(given, dict) else given for s in ALL_SECTIONS]

    return spark.createDataFrame(
        [(p, f"{cik}_{year}.txt", cik, year, *texts(given)) for p, cik, year, given in rows],
        f"source_pos long, filename string, cik string, year int, {SECTIONS}",
    )


def directory_of(spark, ciks):
    return spark.createDataFrame(
        [(i, ticker, cik, None) for i, (ticker, cik) in enumerate(ciks.items())], "entry_pos long, ticker string, cik_str long, title string"
    )


def requests_of(spark, keys):
    return spark.createDataFrame(
        [(i, company, year, "10-K", None) for i, (company, year) in enumerate(keys)],
        "request_id long, company string, year int, filing_type string, requested_at timestamp",
    )


def labels_of(spark, rows):
    return spark.createDataFrame(rows, "company string, year int, variable string, value string")


def specs_of(spark, rows):
    """(variable, query, sections, keywords)"""
    return spark.createDataFrame(
        [(*r, "numeric") for r in rows], "variable string, query string, sections array<string>, keywords array<string>, kind string"
    )


def cleaned(row):
    """Target sections of a corpus row with white space folded, by Python's own rules."""
    return [" ".join((row[s] or "").split()) for s in TARGET_SECTIONS]
