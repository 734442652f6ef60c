"""Cleaning and chunking: edge cases, closed-form counts against brute force, coverage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filingscan.functions.text import chunk_counts, chunk_word_total, clean_text
from filingscan.operators import text


def _words(n: int) -> str:
    return " ".join(f"w{i}" for i in range(n))


def _corpus(spark, rows):
    schema = "source_pos bigint, section_1 string, section_7 string, section_8 string"
    return spark.createDataFrame(rows, schema)


def _brute_chunks(n: int, size: int, overlap: int) -> list[int]:
    if n <= size:
        return [n]
    stride = size - overlap
    return [min(size, n - s) for s in range(0, n, stride)]


def test_clean_collapses_every_white_space(spark):
    raw = "a\tb\nc d\u001ce　f g  h ​i "
    got = spark.createDataFrame([(raw,)], "t string").select(clean_text(F.col("t"))).first()[0]
    assert got == "a b c d e f g h ​i"


def test_null_and_missing_sections_give_no_chunks(spark):
    corpus = spark.createDataFrame([(1, None)], "source_pos bigint, section_1 string")
    assert text.chunk_filings(corpus).count() == 0
    rows = text.unpivot_sections(corpus).orderBy("section_pos").collect()
    assert [r.section for r in rows] == ["section_1", "section_7", "section_7A", "section_8"]
    assert all(r.text is None for r in rows)


def test_min_chars_boundary(spark):
    corpus = _corpus(spark, [(1, "x" * 199, "y" * 200, None)])
    kept = text.kept_sections(corpus).collect()
    assert [(r.section, r.n_chars) for r in kept] == [("section_7", 200)]


@pytest.mark.parametrize(
    "n, sizes",
    [(500, [500]), (501, [500, 51]), (900, [500, 450]), (901, [500, 451, 1]), (950, [500, 500, 50])],
)
def test_window_sizes(spark, n, sizes):
    corpus = _corpus(spark, [(1, _words(n), None, None)])
    rows = text.chunk_words(text.kept_sections(corpus)).orderBy("chunk_idx").collect()
    assert [r.n_words for r in rows] == sizes
    assert [len(r.text.split(" ")) for r in rows] == sizes
    assert rows[0].text.split(" ")[0] == "w0"
    assert text.chunk_filings(corpus).orderBy("chunk_idx").first().chunk_id == "section_1_0"


def test_overlap_must_be_below_size(spark):
    corpus = _corpus(spark, [(1, _words(600), None, None)])
    with pytest.raises(ValueError):
        text.chunk_filings(corpus, size=100, overlap=100)


@pytest.mark.parametrize("size, overlap", [(500, 50), (250, 25), (1000, 100), (500, 0), (7, 3)])
def test_closed_form_counts_match_brute_force(spark, size, overlap):
    ns = list(range(1, 3001, 7)) + [size, size + 1, 2 * size, 2 * size - overlap, 2 * size - overlap + 1]
    df = spark.createDataFrame([(n,) for n in ns], "n int")
    got = df.select("n", chunk_counts(F.col("n"), size, overlap).alias("c"), chunk_word_total(F.col("n"), size, overlap).alias("w")).collect()
    for r in got:
        brute = _brute_chunks(r.n, size, overlap)
        assert (r.c, r.w) == (len(brute), sum(brute)), r


def test_filing_chunk_array_equals_chunk_rows(spark, sf001):
    from filingscan.sources.tables import Tables

    corpus = Tables(spark, sf001).filings()
    rows = text.chunk_filings(corpus).select("source_pos", "chunk_id", "text")
    arrays = text.filing_chunk_array(corpus).select("source_pos", F.explode("chunks").alias("c")).select(
        "source_pos", "c.chunk_id", "c.text"
    )
    assert rows.exceptAll(arrays).count() == 0
    assert arrays.exceptAll(rows).count() == 0


def test_coverage_audit_holds_on_odd_rows(spark, odd):
    from filingscan.sources.tables import Tables

    audit = text.chunk_coverage_audit(Tables(spark, odd).filings())
    assert audit.count() > 0
    assert audit.where(~F.col("covered") | ~F.col("first_words_ok")).count() == 0
    assert audit.agg(F.max("max_chunk_words")).first()[0] <= 500


def test_chunking_sweep_matches_chunking(spark, sf001):
    from filingscan.sources.tables import Tables

    corpus = Tables(spark, sf001).filings()
    sweep = {(r.size, r.overlap): r for r in text.chunking_sweep(corpus).collect()}
    for (size, overlap), r in sweep.items():
        chunks = text.chunk_words(text.kept_sections(corpus), size, overlap)
        agg = chunks.agg(F.count(F.lit(1)).alias("n"), F.sum("n_words").alias("w")).first()
        assert (r.n_chunks, r.chunk_words) == (agg.n, agg.w)
        assert r.mean_words == pytest.approx(agg.w / agg.n)


def test_documents_repeat_text_are_chunked_each(spark):
    docs = spark.createDataFrame([(1, _words(600)), (2, _words(600)), (3, "short")], "doc_id bigint, text string")
    out = text.chunk_documents(docs)
    assert sorted((r.doc_id, r.chunk_idx, r.n_words) for r in out.collect()) == [
        (1, 0, 500), (1, 1, 150), (2, 0, 500), (2, 1, 150)
    ]
