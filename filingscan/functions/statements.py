"""Whether a text states a value: the same figure or name, not a part of another one.

Texts and values are compared lower-cased and without commas and dollar signs. A value
counts where no letter or digit touches it, nor a full stop with a digit beyond, so
that 1.5 is stated neither by 21.5 nor by 1.50. A negative figure may also stand in
parentheses.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .text import clean_text
from .values import bare_value

_BEFORE = r"(?<![\p{L}\p{Nd}])(?<!\p{Nd}\.)"
_AFTER = r"(?![\p{L}\p{Nd}])(?!\.\p{Nd})"


def searched_text(clean_col: Column) -> Column:
    """Cleaned text in the form that ``states`` looks values up in."""
    return F.translate(F.lower(clean_col), ",$", "")


def searched_value(value: Column) -> Column:
    """A value in the form that ``states`` looks for; '' if nothing is left of it."""
    return F.lower(clean_text(bare_value(value)))


def _quoted(col: Column) -> Column:
    return F.concat(F.lit(r"\Q"), F.replace(col, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def states(text: Column, value: Column) -> Column:
    """Whether a ``searched_text`` states a ``searched_value``; false for an empty value.

    The plain search comes first: it is fast, and most texts end there.
    """
    rest = F.substring(value, F.lit(2), F.length(value))
    bracketed = F.concat(F.lit("("), rest, F.lit(")"))
    negative = value.startswith("-")
    alone = F.concat(F.lit(_BEFORE), _quoted(value), F.lit(_AFTER))
    alone_bracketed = F.concat(F.lit(_BEFORE), _quoted(bracketed), F.lit(_AFTER))
    return (value != "") & (
        (F.contains(text, value) & F.rlike(text, alone)) | (negative & F.contains(text, bracketed) & F.rlike(text, alone_bracketed))
    )
