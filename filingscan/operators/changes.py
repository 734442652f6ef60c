"""How much a company's report says anew each year."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType

from ..config import MIN_SECTION_CHARS, TARGET_SECTIONS
from ..functions.keys import cik_number
from ..functions.text import word_count
from ..session import rows_at, ship_package
from .text import section_array


def first_reports(corpus: DataFrame) -> DataFrame:
    """``cik_num``, ``year`` and ``source_pos`` of each company's report for a year: its first corpus row.

    Companies are told apart by the number their CIK text stands for.
    """
    keyed = corpus.select(cik_number(F.col("cik")).alias("cik_num"), "year", "source_pos")
    return keyed.where(F.col("cik_num").isNotNull() & F.col("year").isNotNull()).groupBy("cik_num", "year").agg(
        F.min("source_pos").alias("source_pos")
    )


@F.pandas_udf(DoubleType())
def word_similarity(text: pd.Series, other: pd.Series) -> pd.Series:
    """Cosine of two texts' counts of each word; words lie between single spaces."""

    def cosine(a: str, b: str) -> float:
        a, b = Counter(a.split(" ")), Counter(b.split(" "))
        shared = sum(n * b[w] for w, n in a.items() if w in b)
        # Whole numbers stay exact up to the root, so proportional counts give 1.
        return shared / math.sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values()))

    return pd.Series([cosine(a, b) for a, b in zip(text, other)], dtype="float64")


def yearly_text_change(
    corpus: DataFrame, targets: Sequence[str] = TARGET_SECTIONS, min_chars: int = MIN_SECTION_CHARS
) -> DataFrame:
    """How similar each section of a report is to that of the company's report before it.

    A report is compared with the one of the latest earlier year that has one, so gap years
    don't matter, and re-submissions never count. One row per company, year and target
    section that is long enough in both reports; a company's first report gives none.

    One shuffle brings a company's reports together, of which there is one a year; those of
    other rows aren't moved.
    """
    ship_package(corpus.sparkSession)
    sections = F.filter(section_array(corpus, targets, clean=True), lambda s: F.length(s["text"]) >= max(min_chars, 1))
    reports = first_reports(corpus).withColumnRenamed("year", "report_year")
    texts = rows_at(corpus, reports).select("cik_num", F.col("report_year").alias("year"), F.map_from_entries(
        F.transform(sections, lambda s: F.struct(s["section"], s["text"]))
    ).alias("texts"))
    earlier = Window.partitionBy("cik_num").orderBy("year")
    pairs = texts.select(
        "cik_num", "year", "texts", F.lag("year").over(earlier).alias("prev_year"), F.lag("texts").over(earlier).alias("prev_texts")
    ).where(F.col("prev_year").isNotNull())
    both = pairs.select("cik_num", "year", "prev_year", "prev_texts", F.explode("texts").alias("section", "text")).withColumn(
        "prev_text", F.try_element_at("prev_texts", F.col("section"))
    ).where(F.col("prev_text").isNotNull())
    return both.select(
        "cik_num", "year", "section", "prev_year",
        word_count(F.col("text")).cast("long").alias("n_words"), word_count(F.col("prev_text")).cast("long").alias("prev_n_words"),
        word_similarity(F.lower("text"), F.lower("prev_text")).alias("similarity"),
    )
