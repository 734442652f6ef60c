"""Key expressions: company keys, CIK spellings and CIK numbers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ..config import CIK_WIDTH
from .text import ws_trim


def company_key(col: Column) -> Column:
    """A ticker as typed, with surrounding white space removed and upper-cased."""
    return F.upper(ws_trim(col))


def cik_padded(cik: Column) -> Column:
    """CIK in decimal, zero-padded to ten digits; a longer CIK is never truncated."""
    text = cik.cast("string")
    return F.when(F.length(text) < CIK_WIDTH, F.lpad(text, CIK_WIDTH, "0")).otherwise(text)


def cik_plain(cik: Column) -> Column:
    """CIK in decimal without padding."""
    return cik.cast("string")


def cik_number(cik_text: Column) -> Column:
    """CIK text trimmed and read as a decimal integer when it is all ASCII digits, else null."""
    t = ws_trim(cik_text)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def cik_spelling(cik_text: Column) -> Column:
    """How a corpus CIK is written: padded, plain, partial or other."""
    t = ws_trim(cik_text)
    digits = t.rlike("^[0-9]+$")
    return (
        F.when(digits & t.startswith("0") & (F.length(t) == CIK_WIDTH), F.lit("padded"))
        .when(digits & ~t.startswith("0"), F.lit("plain"))
        .when(digits, F.lit("partial"))
        .otherwise(F.lit("other"))
    )
