"""Corpus profiling: per-year health, section sizes, word-count quantiles, vocabulary.

Every profile is one scan of the corpus with map-side partial aggregation;
sketches (HyperLogLog++, percentile digests) keep the shuffled state small
however large the corpus grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ..config import ALL_SECTIONS, MIN_SECTION_CHARS, TARGET_SECTIONS
from ..functions.keys import cik_number
from ..functions.text import clean_text, word_count
from .text import kept_sections, section_array

LONG_SECTION_CHARS = 100_000


def corpus_profile(corpus: DataFrame, min_chars: int = MIN_SECTION_CHARS) -> DataFrame:
    """Per year: rows, companies, re-submissions, and reports lacking MD&A or statements.

    A re-submission is a row that is not the first of its (CIK, year); every
    (CIK, year) has exactly one first row, so re-submissions are the rows with
    a CIK minus the distinct CIKs of the year.
    """
    cik = cik_number(F.col("cik"))
    keyed = corpus.select(
        "year",
        cik.alias("cik_num"),
        F.length(clean_text(F.col("section_7"))).alias("mdna"),
        F.length(clean_text(F.col("section_8"))).alias("stmts"),
    )
    return keyed.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("cik_num").alias("n_companies"),
        (F.count("cik_num") - F.count_distinct("cik_num")).alias("n_resubmitted"),
        F.count(F.when(F.col("mdna") < min_chars, 1)).alias("n_no_mdna"),
        F.count(F.when(F.col("stmts") < min_chars, 1)).alias("n_no_statements"),
    )


def section_length_stats(
    corpus: DataFrame,
    sections: Sequence[str] = ALL_SECTIONS,
    min_chars: int = MIN_SECTION_CHARS,
    long_chars: int = LONG_SECTION_CHARS,
) -> DataFrame:
    """Size and emptiness of each section column, raw and cleaned, in one pass.

    Each section value is cleaned once, inside the generator that turns the
    columns into rows; counts are combined map-side per section.
    """
    present = set(corpus.columns)
    items = []
    for name in sections:
        raw = F.col(name) if name in present else F.lit(None).cast("string")
        items.append(
            F.struct(
                F.lit(name).alias("section"),
                raw.isNull().alias("is_null"),
                F.length(raw).alias("raw_chars"),
                clean_text(raw).alias("text"),
            )
        )
    rows = corpus.select(F.inline(F.array(*items))).select(
        "section", "is_null", "raw_chars",
        F.when(~F.col("is_null"), F.length("text")).alias("chars"),
        F.when(~F.col("is_null"), word_count(F.col("text"))).alias("words"),
    )
    stats = rows.groupBy("section").agg(
        F.count(F.when(F.col("is_null"), 1)).alias("n_null"),
        F.count(F.when(F.col("chars") == 0, 1)).alias("n_empty"),
        F.count(F.when((F.col("chars") > 0) & (F.col("chars") < min_chars), 1)).alias("n_short"),
        F.max("raw_chars").cast("long").alias("max_chars"),
        F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("total_words"),
        F.count(F.when(F.col("chars") > long_chars, 1)).alias("n_long"),
    )
    return stats


def section_length_quantiles(
    corpus: DataFrame,
    targets: Sequence[str] = TARGET_SECTIONS,
    min_chars: int = MIN_SECTION_CHARS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Median, 90th and 99th percentile of word counts of kept sections, per target section.

    ``percentile_approx`` returns values of the list whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    kept = kept_sections(corpus, targets, min_chars).select("section", word_count(F.col("text")).alias("w"))
    q = F.percentile_approx("w", [0.5, 0.9, 0.99], accuracy)
    return kept.groupBy("section").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "section",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_vocabulary(
    corpus: DataFrame,
    targets: Sequence[str] = TARGET_SECTIONS,
    rsd: float = 0.01,
) -> DataFrame:
    """Exact word totals and estimated distinct lower-cased words per target section."""
    sections = corpus.select(F.inline_outer(section_array(corpus, targets, clean=True)))
    words = sections.where(F.col("text") != "").select(
        "section", F.explode(F.split(F.lower(F.col("text")), " ")).alias("w")
    )
    return words.groupBy("section").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.approx_count_distinct("w", rsd).alias("n_distinct"),
    )
