"""Model extraction: contexts, prompts, model calls and reply parsing.

Model calls are the only paid, slow and non-deterministic step. They run in
``mapInPandas`` with one provider per task and at most one request per prompt,
and their output should be written to a table before any reuse, so that a
retried task or a second action does not call the model again for rows that
already have a reply.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from ..config import CONTEXT_SEPARATOR, EMBED_BATCH, FILING_TYPE
from ..functions.replies import parsed_reply
from ..session import ship_package

REPLY_KEY = ["company", "year", "variable"]


# --- replies ---------------------------------------------------------------


def parse_extractions(replies: DataFrame, keep_flags: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """Parse every logged reply into values, context and error; never fails the job.

    Columns named in ``also`` are kept.
    """
    p = parsed_reply(F.col("raw_response"), F.col("error"))
    out = replies.withColumn("_p", p)
    cols = [
        "reply_id", "company", "year", "variable",
        F.col("_p.values").alias("values"), F.col("_p.context").alias("context"), F.col("_p.error").alias("error"),
    ]
    if keep_flags:
        cols += [
            "model", "raw_response", "received_at",
            F.col("_p.has_values_key").alias("has_values_key"), F.col("_p.used_fallback").alias("used_fallback"),
        ]
    return out.select(*cols, *also)


def latest_replies(replies: DataFrame) -> DataFrame:
    """The reply that counts per (company, year, asked variable): the one received last.

    Ties on ``received_at`` go to the greater ``reply_id``. The maximum is
    combined map-side, so a key that was re-run many times costs one row per
    task in the shuffle.
    """
    latest = F.max(F.struct("received_at", "reply_id", "model"))
    return replies.groupBy(*REPLY_KEY).agg(latest.alias("m"), F.count(F.lit(1)).alias("n_replies")).select(
        *REPLY_KEY,
        F.col("m.reply_id").alias("reply_id"),
        F.col("m.model").alias("model"),
        F.col("m.received_at").alias("received_at"),
        "n_replies",
    )


def counted_replies(replies: DataFrame, per_model: bool = False) -> DataFrame:
    """The counted reply per key, parsed: company, year, variable, [model,] reply_id, values, context, error.

    With ``per_model`` the key includes the model, giving each model's latest
    reply. Only the winning replies are parsed.
    """
    key = REPLY_KEY + (["model"] if per_model else [])
    latest = F.max(F.struct("received_at", "reply_id", "model", "raw_response", "error"))
    chosen = replies.groupBy(*key).agg(latest.alias("m")).select(
        *REPLY_KEY,
        F.col("m.model").alias("model"),
        F.col("m.reply_id").alias("reply_id"),
        F.col("m.received_at").alias("received_at"),
        F.col("m.raw_response").alias("raw_response"),
        F.col("m.error").alias("error"),
    )
    return parse_extractions(chosen, keep_flags=True).select(
        *REPLY_KEY, "model", "reply_id", "received_at", "values", "context", "error"
    )


def reply_error_summary(replies: DataFrame) -> DataFrame:
    """Reply outcomes per model: failures, unparsable replies, empty lists, fallbacks, nulls."""
    parsed = parse_extractions(replies, keep_flags=True)
    ok = F.col("error").isNull()
    return parsed.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count(F.when(F.col("raw_response").isNull(), 1)).alias("n_failed"),
        F.count(F.when(F.col("error") == "invalid_reply", 1)).alias("n_invalid"),
        F.count(F.when(ok & (F.size("values") == 0), 1)).alias("n_empty"),
        F.count(F.when(ok & F.col("used_fallback"), 1)).alias("n_fallback"),
        F.count(F.when(ok & F.exists("values", lambda v: v.isNull()), 1)).alias("n_with_null_value"),
    )


# --- contexts and prompts --------------------------------------------------


def context_from_ranked(ranked: Column, chunks: Column, separator: str = CONTEXT_SEPARATOR) -> Column:
    """Context struct from an in-row ranked list: ``struct<context, n_hits, n_words>``."""
    hits = F.transform(ranked, lambda r: F.element_at(chunks, r["i"] + 1))
    return F.struct(
        F.array_join(F.transform(hits, lambda c: c["text"]), separator).alias("context"),
        F.size(hits).alias("n_hits"),
        F.aggregate(hits, F.lit(0).cast("long"), lambda acc, c: acc + c["n_words"]).alias("n_words"),
    )


def assemble_context(hits: DataFrame, keys: Sequence[str] = ("source_pos",), separator: str = CONTEXT_SEPARATOR) -> DataFrame:
    """Join each pool's hit texts in rank order into one context (from a table of hits).

    Groups hold at most k hits, so gathering them is bounded.
    """
    n_words = F.size(F.split(F.col("text"), " "))
    grouped = hits.groupBy(*keys, "variable").agg(
        F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("h"),
        F.sum(n_words).cast("long").alias("n_words"),
    )
    return grouped.select(
        *keys,
        "variable",
        F.array_join(F.transform("h", lambda x: x["text"]), separator).alias("context"),
        F.size("h").alias("n_hits"),
        "n_words",
    )


SYSTEM_TEMPLATE = (
    "You take figures and names from %s filings into a database. "
    "The excerpts you are given are your only source: what they don't state isn't recorded."
)

# The offline extractor in providers.py finds the variable and the excerpts by these marks.
USER_TEMPLATE = """<excerpts from="%s filing">
%s
</excerpts>

Record this variable: "%s"

Reply in JSON, as an object with the keys variable, values and context. Under values goes an array of strings with all distinct values that the excerpts state. Amounts are bare numbers, free of units and currency signs; business segments are separate entries; nothing is repeated. If the excerpts state no value, the array is an empty list. Under context goes the passage that the values were taken from.
"""


def render_prompts(contexts: DataFrame, filing_type: str = FILING_TYPE, keys: Sequence[str] = ("source_pos",)) -> DataFrame:
    """System and user messages asking for every distinct value of a variable.

    The filing type changes only the wording of the prompts.
    """
    ft = F.lit(filing_type)
    return contexts.select(
        *keys,
        "variable",
        F.format_string(SYSTEM_TEMPLATE, ft).alias("system_prompt"),
        F.format_string(USER_TEMPLATE, ft, F.col("context"), F.col("variable")).alias("user_prompt"),
    )


# --- model calls -----------------------------------------------------------


def call_extractor(
    prompts: DataFrame, provider, keys: Sequence[str] = ("source_pos",), max_concurrent: int | None = None
) -> DataFrame:
    """One chat call per prompt; keeps the raw reply, or the error when the call fails.

    Rows whose ``user_prompt`` is null are kept without a call, a reply or an error.

    ``provider`` is a factory returning ``complete(system, user) -> str``; it is
    built once per task on the worker. One failed call affects only its row.
    ``max_concurrent`` caps the tasks calling the model at once (a hosted
    model's rate limit), by spreading the prompts over that many partitions.
    """
    if max_concurrent is not None:
        prompts = prompts.repartition(max_concurrent)
    key_fields = [f for f in prompts.schema.fields if f.name in (*keys, "variable")]
    schema = StructType(key_fields + [StructField("raw_response", StringType()), StructField("error", StringType())])
    names = [f.name for f in key_fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        complete = provider()
        for pdf in batches:
            raws, errors = [], []
            for system, user in zip(pdf["system_prompt"], pdf["user_prompt"]):
                try:
                    raws.append(None if user is None else complete(system, user))
                    errors.append(None)
                except Exception as exc:
                    raws.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = pdf[names].copy()
            out["raw_response"] = raws
            out["error"] = errors
            yield out

    ship_package(prompts.sparkSession)
    return prompts.mapInPandas(run, schema)


def embed_texts(
    df: DataFrame, provider, text_col: str = "text", batch: int = EMBED_BATCH, max_concurrent: int | None = None
) -> DataFrame:
    """Add ``embedding array<double>`` by calling an embedding provider in batches.

    Each call sends at most ``batch`` texts; a reply of the wrong length fails the
    task, so vectors are never paired with the wrong text. ``max_concurrent``
    caps the tasks calling the provider at once.
    """
    if max_concurrent is not None:
        df = df.repartition(max_concurrent)
    schema = StructType(df.schema.fields + [StructField("embedding", ArrayType(DoubleType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        embed = provider()
        for pdf in batches:
            # Handed on call by call, so only one call's vectors are held at a time.
            for start in range(0, len(pdf), batch):
                part = pdf.iloc[start:start + batch]
                got = embed(part[text_col].tolist())
                if len(got) != len(part):
                    raise RuntimeError(f"embedding provider returned {len(got)} vectors for {len(part)} texts")
                yield part.assign(embedding=[list(map(float, v)) for v in got])

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def extract_all(
    pools: DataFrame,
    calls: DataFrame,
    keys: Sequence[str] = ("source_pos",),
) -> DataFrame:
    """One extraction per filing and variable; pools without evidence get an empty record.

    ``pools`` holds every (keys, variable) with ``n_hits``; ``calls`` holds the
    raw replies (``raw_response``, ``error``) of the pools that had hits, as
    ``call_extractor`` returns them.
    """
    joined = pools.select(*keys, "variable", "n_hits").join(
        calls.select(*keys, "variable", "raw_response", "error"), [*keys, "variable"], "left"
    )
    p = parsed_reply(F.col("raw_response"), F.col("error"))
    return joined.withColumn("_p", p).select(
        *keys,
        "variable",
        F.col("_p.values").alias("values"),
        F.col("_p.context").alias("context"),
        F.col("_p.error").alias("error"),
        (F.col("n_hits") > 0).alias("called"),
    )
