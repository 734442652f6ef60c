"""Checks of extracted values and quotes against the text of their filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..config import TARGET_SECTIONS
from ..functions.statements import searched_text, searched_value, states
from ..functions.text import clean_text, let
from ..functions.values import has_no_key
from ..session import rows_at
from .extraction import counted_replies
from .jobs import label_filings
from .text import section_array

REPLY = ["company", "year", "variable", "model"]


def verify_extractions(replies: DataFrame, directory: DataFrame, corpus: DataFrame) -> DataFrame:
    """For every value of the replies that count, whether its filing states it and the quote given for it.

    One row per reply and list element, except elements that stand for no value. A value
    is stated when it occurs in a target section by the rules of ``functions.statements``;
    a quote when the section texts hold it, whatever its case, white space and final full
    stops. ``source_pos`` and both checks are null for replies whose filing can't be found.

    All replies on a filing are checked against its text at once, in the filing's row, so
    the text is cleaned once and never shuffled for each value.
    """
    listed = F.transform(
        "values", lambda v, i: F.struct(i.alias("value_pos"), v.alias("value"), searched_value(v).alias("searched"), has_no_key(v).alias("none"))
    )
    quote = F.regexp_replace(F.lower(clean_text(F.col("context"))), r"\.+$", "")
    extracted = counted_replies(replies).select(*REPLY, F.filter(listed, lambda e: ~e["none"]).alias("elements"), quote.alias("quote"))
    asked = label_filings(extracted.where(F.size("elements") > 0), directory, corpus)
    # A filing has one counted reply for each variable, so its list stays short.
    by_filing = asked.where(F.col("source_pos").isNotNull()).groupBy("source_pos").agg(
        F.collect_list(F.struct(*REPLY, "elements", "quote")).alias("replies")
    )
    lowered = F.transform(section_array(corpus, TARGET_SECTIONS, clean=True), lambda s: F.lower(s["text"]))

    def checked(texts: Column) -> Column:
        return F.transform("replies", lambda r: F.struct(
            *(r[c].alias(c) for c in REPLY),
            F.transform(r["elements"], lambda e: F.struct(
                e["value_pos"].alias("value_pos"), e["value"].alias("value"),
                F.exists(texts, lambda t: states(t["searched"], e["searched"])).alias("value_stated"),
            )).alias("elements"),
            ((r["quote"] != "") & F.exists(texts, lambda t: F.contains(t["text"], r["quote"]))).alias("quote_stated"),
        ))

    texts = F.transform(lowered, lambda t: F.struct(t.alias("text"), searched_text(t).alias("searched")))
    filings = rows_at(corpus, by_filing)
    found = filings.select("source_pos", F.inline(let(texts, checked))).select(*REPLY, "source_pos", F.inline("elements"), "quote_stated")
    lost = asked.where(F.col("source_pos").isNull()).select(*REPLY, F.inline("elements"))
    columns = ["company", "year", "variable", "value_pos", "value", "model", "source_pos", "value_stated", "quote_stated"]
    return found.select(*columns).unionByName(lost.drop("searched", "none"), allowMissingColumns=True)
