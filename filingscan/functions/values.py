"""Match keys for label and extracted values.

A value becomes a key in four steps:

1. null, or text that trimmed is empty, ``none`` or ``null`` in any case: no key;
2. from the first unit word (million, billion, thousand, mn, bn; any case) that
   no letter, digit or underscore follows and after which no line break comes
   (one final line break may), drop it, the white space before it and the rest;
   units are dropped, not scaled;
3. remove every ``,`` and ``$`` and trim;
4. a decimal or exponent number (any Unicode decimal digits, single underscores
   between digits) or inf, infinity or nan, optionally signed, is a number key;
   anything else is the lower-cased text.

Two keys are equal when both are numbers with the same double (``-0.0`` is not
``0.0``; NaN equals NaN) or both are the same text. ``match_key`` encodes that
rule as one string, so keys can be grouped and joined on directly.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column, functions as F

from ..config import UNIT_WORDS, WS
from .text import ws_trim

# (?i) any case with (?u) Unicode case folding; (?d) only \n ends a line, as in
# Python, so '.' stops at \n and '$' also matches before one final \n.
UNIT_TAIL = (
    r"(?iud)" + WS + "*(?:" + "|".join(UNIT_WORDS) + r")(?![\p{L}\p{N}_]).*$"
)

# An optionally signed decimal or exponent number in ASCII digits, with single
# underscores between digits, as Python's float() reads it.
NUMBER = r"^[+-]?(?:(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)(?:[eE][+-]?\d(?:_?\d)*)?)$"
SPECIAL_NUMBER = r"(?i)^[+-]?(?:inf|infinity|nan)$"


@functools.lru_cache(maxsize=1)
def decimal_digit_map() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII digit, from Python's tables."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        d = unicodedata.decimal(ch, None)
        if d is not None:
            src.append(ch)
            dst.append(str(d))
    return "".join(src), "".join(dst)


def bare_value(value: Column) -> Column:
    """A value without its unit, commas and dollar signs, trimmed (steps 2 and 3)."""
    return ws_trim(F.translate(F.regexp_replace(ws_trim(value), UNIT_TAIL, ""), ",$", ""))


def has_no_key(value: Column) -> Column:
    """Whether a value is null or stands for none (step 1)."""
    return value.isNull() | F.lower(ws_trim(value)).isin("", "none", "null")


def value_parts(value: Column) -> tuple[Column, Column, Column]:
    """``(kind, key_num, key_text)`` of a value; kind is 'number', 'text' or null."""
    blank, rest = has_no_key(value), bare_value(value)
    src, dst = decimal_digit_map()
    ascii_rest = F.translate(rest, src, dst)
    plain = F.regexp_replace(ascii_rest, "_", "")
    special = F.lower(F.regexp_replace(plain, "^[+-]", ""))
    negative = plain.startswith("-")
    special_value = (
        F.when(special == "nan", F.lit(float("nan")))
        .when(negative, F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    is_number = ascii_rest.rlike(NUMBER)
    is_special = ascii_rest.rlike(SPECIAL_NUMBER)
    kind = (
        F.when(blank, F.lit(None).cast("string"))
        .when(is_number | is_special, F.lit("number"))
        .otherwise(F.lit("text"))
    )
    key_num = (
        F.when(blank, F.lit(None).cast("double"))
        .when(is_special, special_value)
        .when(is_number, plain.try_cast("double"))
    )
    key_text = F.when(kind == "text", F.lower(rest))
    return kind, key_num, key_text


def match_key(value: Column) -> Column:
    """One string per equal key: 'n' + the double's text, 't' + the text, or null."""
    kind, key_num, key_text = value_parts(value)
    return (
        F.when(kind == "number", F.concat(F.lit("n"), key_num.cast("string")))
        .when(kind == "text", F.concat(F.lit("t"), key_text))
    )


def key_columns(value: Column, prefix: str = "") -> list[Column]:
    """``kind``, ``key_num``, ``key_text`` and ``match_key`` columns for ``value``."""
    kind, key_num, key_text = value_parts(value)
    mk = (
        F.when(kind == "number", F.concat(F.lit("n"), key_num.cast("string")))
        .when(kind == "text", F.concat(F.lit("t"), key_text))
    )
    return [
        kind.alias(prefix + "kind"),
        key_num.alias(prefix + "key_num"),
        key_text.alias(prefix + "key_text"),
        mk.alias(prefix + "match_key"),
    ]
