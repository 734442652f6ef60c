"""Evidence on each business segment that a filing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..config import TOP_K
from ..session import rows_at, run_folder
from . import evaluation, retrieval
from .jobs import FILING_KEYS, K, label_filings
from .text import filing_chunk_array

SEGMENT_VARIABLE = "Business Segment"
SEGMENT_QUERY = "Revenue and operating income of the %s segment"
SEGMENT_SECTIONS = ("section_7", "section_8")


def segment_evidence(replies: DataFrame, directory: DataFrame, corpus: DataFrame, k: int = TOP_K) -> DataFrame:
    """The passages on revenue and income of every segment that the counted replies name.

    Each segment is a variable of its own filing, with itself as the keyword, so the
    variables are a table that grows with the replies. One row per company, year,
    segment and rank; ``named`` tells whether the passage names the segment.
    """
    facts = evaluation.extracted_facts(replies).where((F.col("variable") == SEGMENT_VARIABLE) & (F.col("value_text") != ""))
    named = label_filings(facts.select(*K, F.col("value_text").alias("variable")).distinct(), directory, corpus)
    folder = run_folder(corpus.sparkSession, "segments")
    named.where(F.col("source_pos").isNotNull()).write.parquet(folder)
    segments = corpus.sparkSession.read.parquet(folder)
    variables = segments.select(
        *FILING_KEYS, "variable", F.format_string(SEGMENT_QUERY, F.col("variable")).alias("query"),
        F.array(*map(F.lit, SEGMENT_SECTIONS)).alias("sections"), F.array("variable").alias("keywords"),
    )
    filings = rows_at(corpus.drop("year"), segments.select(*FILING_KEYS).distinct())
    searched = retrieval.each_with_variables(filing_chunk_array(filings, keys=FILING_KEYS), retrieval.with_vectors(variables), FILING_KEYS)
    hits = retrieval.retrieve(searched, None, k, FILING_KEYS)
    return hits.select(
        *K, F.col("variable").alias("segment"), "rank", "source_pos", "chunk_id", "score",
        F.contains(F.lower("text"), F.col("variable")).alias("named"),
    )
