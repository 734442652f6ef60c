"""File-format readers: the JSON ticker directory and labels in CSV."""

from __future__ import annotations

import json

from filingscan.operators import ingest
from filingscan.sources.files import read_labels_csv, read_ticker_json


def test_ticker_json_keeps_directory_order(spark, tmp_path):
    # A made-up directory file in the published layout.
    directory = {
        "0": {"cik_str": 42, "ticker": "ABC", "title": "Abc Corp"},
        "1": {"cik_str": 43, "ticker": "abc", "title": "Abc Corp (old)"},
        "2": {"cik_str": 12345678901, "ticker": "BIG", "title": None},
    }
    path = tmp_path / "tickers.json"
    path.write_text(json.dumps(directory))
    entries = read_ticker_json(spark, str(path))
    assert [tuple(r) for r in entries.orderBy("entry_pos").collect()] == [
        (0, "ABC", 42, "Abc Corp"), (1, "abc", 43, "Abc Corp (old)"), (2, "BIG", 12345678901, None)
    ]
    winners = {r.ticker_key: r.cik for r in ingest.directory_winners(entries).collect()}
    assert winners == {"ABC": 42, "BIG": 12345678901}


def test_labels_csv_blanks_are_null(spark, tmp_path):
    path = tmp_path / "labels.csv"
    path.write_text('company,year,variable,value\nA,2019,Net Income,"3,701"\nA,2019,Segment,\n')
    rows = [tuple(r) for r in read_labels_csv(spark, str(path)).collect()]
    assert rows == [("A", 2019, "Net Income", "3,701"), ("A", 2019, "Segment", None)]
