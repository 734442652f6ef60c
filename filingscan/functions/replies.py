"""Parsing of language-model replies into a list of values.

Replies are free text from a model and arrive in every shape: objects with
``values`` or ``value``, nulls, strings, fenced code blocks, cut-off JSON,
repeated keys. Reading them exactly like a strict JSON parser needs Python's
``json`` module, so the parse runs as an Arrow-batched pandas UDF over the
reply and error columns; everything before and after it stays in Spark.

Rules, per reply:

* no reply text: no values, no context, the transport error;
* not strict JSON (double quotes only, no NaN or Infinity, nothing around the
  value) or not an object: no values, no context, error ``invalid_reply``;
* a repeated key takes its last value;
* key ``values`` present: an array gives its elements in order (strings as is,
  other values as JSON text with numbers as written, nulls kept, repeats kept); a string gives
  ``[it]``; another non-null value ``[its JSON text]``; null gives ``[]``;
* key ``values`` absent: ``value`` gives ``[its text]`` unless it is null,
  false, 0, empty, or reads null or none in any case;
* ``context`` is the context member when it is a string;
* half a surrogate pair, which no column can hold, becomes U+FFFD.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, functions as F

from ..config import INVALID_REPLY
from ..schemas import PARSED_REPLY


def _reject_constant(token: str):
    raise ValueError(f"not strict JSON: {token}")


class _Number(float):
    """A JSON number that remembers how it was written."""

    def __new__(cls, text: str):
        number = super().__new__(cls, text)
        number.text = text
        return number


_half_pair = re.compile("[\ud800-\udfff]")


def _storable(text: str | None) -> str | None:
    return text if text is None else _half_pair.sub("\ufffd", text)


def _json_text(v) -> str:
    if isinstance(v, _Number):
        return v.text
    if isinstance(v, list):
        return f"[{','.join(map(_json_text, v))}]"
    if isinstance(v, dict):
        return "{%s}" % ",".join(f"{_json_text(k)}:{_json_text(x)}" for k, x in v.items())
    return json.dumps(v, ensure_ascii=False)


def parse_reply(raw: str | None, error: str | None) -> dict:
    """Parse one reply; never raises."""
    try:
        return _parsed(raw, error)
    except RecursionError:  # nested too deeply to be read or written
        return _parsed("", None)


def _parsed(raw: str | None, error: str | None) -> dict:
    out = {"values": [], "context": None, "error": None, "has_values_key": None, "used_fallback": False}
    if raw is None:
        out["error"] = error
        return out
    try:
        obj = json.loads(raw, parse_constant=_reject_constant, parse_float=_Number, parse_int=_Number)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        out["error"] = INVALID_REPLY
        return out
    if "values" in obj:
        out["has_values_key"] = True
        v = obj["values"]
        if v is None:
            values = []
        elif isinstance(v, list):
            values = [e if isinstance(e, str) or e is None else _json_text(e) for e in v]
        elif isinstance(v, str):
            values = [v]
        else:
            values = [_json_text(v)]
    else:
        out["has_values_key"] = False
        v = obj.get("value")
        text = v if isinstance(v, str) else (None if v is None else _json_text(v))
        if not v or text is None or text.lower() in ("null", "none"):
            values = []
        else:
            values = [text]
            out["used_fallback"] = True
    out["values"] = [_storable(v) for v in values]
    ctx = obj.get("context")
    out["context"] = _storable(ctx) if isinstance(ctx, str) else None
    return out


@F.pandas_udf(PARSED_REPLY)
def _parse_batch(raw: pd.Series, error: pd.Series) -> pd.DataFrame:
    rows = [
        parse_reply(None if pd.isna(r) else r, None if pd.isna(e) else e)
        for r, e in zip(raw, error)
    ]
    return pd.DataFrame(rows, columns=[f.name for f in PARSED_REPLY.fields])


def parsed_reply(raw: Column, error: Column) -> Column:
    """``struct<values, context, error, has_values_key, used_fallback>`` of a reply."""
    from pyspark.sql import SparkSession

    from ..session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return _parse_batch(raw, error)
