"""Help for the people who label filings: drafts of label sheets, and keywords learnt from labels."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType

from ..config import BLANK_LABELS, TARGET_SECTIONS
from ..functions.statements import searched_text, searched_value, states
from ..functions.text import let, ws_trim
from ..schemas import LABEL_CANDIDATE, LABEL_SHEET
from ..session import rows_at, run_folder, ship_package
from . import ingest
from .jobs import label_filings
from .retrieval import each_with_variables
from .text import filing_chunk_array, section_array

K = ["company", "year"]

# Words read behind a keyword, and words quoted before and after a figure.
WORDS_READ = 10
QUOTED_BEFORE, QUOTED_AFTER = 15, 5

_figure = re.compile(r"[0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?").fullmatch


def figure(word: str) -> str | None:
    """The figure that a word states, without currency signs and end punctuation; None if it states none."""
    bare = word.replace("$", "").replace("(", "").replace(")", "").rstrip(".,;:")
    negative = bare.startswith("-") or ("(" in word and ")" in word)
    bare = bare.removeprefix("-")
    return f"{'-' * negative}{bare}" if _figure(bare) else None


def figures_behind(text: str, words: list[str], starts: list[int], keywords: Sequence[str]) -> dict[int, str]:
    """Figures among the words that follow a keyword, by their place; each place counts once."""
    found = {}
    for keyword in keywords:
        at = text.find(keyword) if keyword else -1
        while at >= 0:
            first = bisect_left(starts, at + len(keyword))
            for place in range(first, min(first + WORDS_READ, len(words))):
                if place not in found and (value := figure(words[place])) is not None:
                    found[place] = value
            at = text.find(keyword, at + 1)
    return found


@F.pandas_udf(ArrayType(LABEL_CANDIDATE))
def _candidates(texts: pd.Series, lowered: pd.Series, variables: pd.Series) -> pd.Series:
    def of_filing(texts, lowered, variables):
        sections = []
        for text, lower in zip(texts, lowered):
            words, starts = lower.split(" "), [0]
            for word in words[:-1]:
                starts.append(starts[-1] + len(word) + 1)
            sections.append((text.split(" "), lower, words, starts))
        out = []
        for variable in variables:
            keywords = variable["keywords"] if variable["keywords"] is not None else ()
            mentions: dict[str, list] = {}
            for shown, lower, words, starts in sections:
                for place, value in sorted(figures_behind(lower, words, starts, [k for k in keywords if k]).items()):
                    quote = " ".join(shown[max(0, place - QUOTED_BEFORE) : place + 1 + QUOTED_AFTER])
                    mentions.setdefault(value, [0, quote])[0] += 1
            out += [(variable["variable"], value, n, quote) for value, (n, quote) in mentions.items()] or [(variable["variable"], None, 0, None)]
        return [dict(zip(LABEL_CANDIDATE.names, row)) for row in out]

    return pd.Series([of_filing(*row) for row in zip(texts, lowered, variables)], dtype=object)


def draft_ground_truth(
    requests: DataFrame, directory: DataFrame, corpus: DataFrame, specs: DataFrame, labels: DataFrame, sheet_path: str
) -> DataFrame:
    """Draft a label sheet for the requested filings that have no labels yet, for a person to check.

    Candidates for a variable are the figures among the ten words behind each of its
    keywords, in any target section. One row per filing, variable and distinct figure,
    with the number of places that state it and the words around one of them; a variable
    without candidates gets a row to be filled in by hand. The sheet is written as CSV
    with a header to the new folder ``sheet_path``. It has the columns of the labels, which
    stay as they are: checked rows are added to them by hand.
    """
    ship_package(requests.sparkSession)
    chosen = ingest.select_filings(requests, directory, corpus).groupBy(*K).agg(F.min("source_pos").alias("source_pos"))
    unlabelled = chosen.join(labels.select(*K).distinct(), K, "left_anti")
    texts = F.transform(section_array(corpus, TARGET_SECTIONS, clean=True), lambda s: s["text"])
    filings = rows_at(corpus.drop("year"), unlabelled).select(*K, texts.alias("texts"))
    asked = each_with_variables(filings, specs.select("variable", "keywords"))
    rows = asked.select(*K, F.inline(_candidates("texts", F.transform("texts", F.lower), "variables")))
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.write.options(**options).csv(sheet_path)
    return requests.sparkSession.read.options(**options).schema(LABEL_SHEET).csv(sheet_path)


def usable_labels(labels: DataFrame) -> DataFrame:
    """Labels whose value isn't blank."""
    return labels.where(F.col("value").isNotNull() & ~F.lower(ws_trim(F.col("value"))).isin(*BLANK_LABELS))


def suggest_keywords(labels: DataFrame, directory: DataFrame, corpus: DataFrame, most: int = 20) -> DataFrame:
    """The two-word phrases most typical of chunks that state a variable's labelled values.

    For every variable the chunks of its labelled filings are told apart by whether they
    state one of the filing's values. A phrase scores the share of stating chunks that hold
    it, less the share of the others; the ``most`` best above 0 are ranked, equal fractions
    in code point order. Phrases are counted by the variables that a chunk belongs to, so
    a phrase is shuffled once for all of them.
    """
    mapped = label_filings(usable_labels(labels).select(*K, "variable", "value").distinct(), directory, corpus)
    values = mapped.where(F.col("source_pos").isNotNull()).groupBy("source_pos", "variable").agg(
        F.collect_set(searched_value(F.col("value"))).alias("values")
    )
    wanted = values.groupBy("source_pos").agg(F.array_sort(F.collect_list(F.struct("variable", "values"))).alias("wanted"))
    chunks = filing_chunk_array(rows_at(corpus, wanted), keys=("source_pos", "wanted")).select(
        "wanted", F.explode_outer("chunks").alias("chunk")
    ).where(F.col("chunk").isNotNull())

    def stating(text: Column) -> Column:
        return F.transform("wanted", lambda w: F.struct(w["variable"].alias("variable"), F.exists(w["values"], lambda v: states(text, v)).alias("stating")))

    def phrases(words: Column) -> Column:
        letters = F.transform(words, lambda w: F.rlike(w, F.lit(r"^\p{L}+$")))
        return let(F.struct(words.alias("w"), letters.alias("ok")), lambda b: F.array_distinct(F.filter(
            F.transform(b["w"], lambda w, i: F.when(
                F.get(b["ok"], i) & F.coalesce(F.get(b["ok"], i + 1), F.lit(False)), F.concat_ws(" ", w, F.get(b["w"], i + 1))
            )), lambda p: p.isNotNull(),
        )))

    # The sides are settled before the phrases become rows, or they would be for each of them.
    text = F.col("chunk.text")
    marked = chunks.select(let(searched_text(text), stating).alias("sides"), F.lower(text).alias("text")).select(
        # The empty phrase stands for the chunk itself.
        "sides", F.explode_outer(F.concat(F.array(F.lit("")), phrases(F.split("text", " ")))).alias("phrase"),
    )
    by_side = marked.groupBy("sides", "phrase").agg(F.count("*").alias("n")).select("phrase", "n", F.inline("sides"))
    counts = by_side.groupBy("variable", "phrase").agg(
        F.sum(F.when(F.col("stating"), F.col("n")).otherwise(0)).alias("n_stating"),
        F.sum(F.when(F.col("stating"), 0).otherwise(F.col("n"))).alias("n_other"),
    )
    folder = run_folder(corpus.sparkSession, "keywords")
    counts.write.parquet(folder)
    counts = corpus.sparkSession.read.parquet(folder)
    totals = counts.where("phrase = ''").select("variable", F.col("n_stating").alias("all_stating"), F.col("n_other").alias("all_other"))
    scored = counts.where("phrase <> ''").join(totals.where("all_stating > 0"), "variable")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    # The score times both totals, a whole number, ranks without rounding.
    difference = exact("n_stating") * F.greatest(exact("all_other"), F.lit(1)) - exact("n_other") * exact("all_stating")
    best = Window.partitionBy("variable").orderBy(F.desc("difference"), "phrase")
    ranked = scored.withColumn("difference", difference).where("difference > 0").withColumn("rank", F.row_number().over(best))
    score = F.col("n_stating") / F.col("all_stating") - F.coalesce(F.try_divide("n_other", "all_other"), F.lit(0.0))
    return ranked.where(F.col("rank") <= most).select("variable", "rank", "phrase", "n_stating", "n_other", score.alias("score"))
