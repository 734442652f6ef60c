"""Model requests prepared for a provider's offline batch service."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F

from ..config import CHUNK_OVERLAP, CHUNK_SIZE, FILING_TYPE, TOP_K
from . import extraction, ledger, retrieval
from .jobs import FILING_KEYS, K, stored_chunks


def request_id(company: Column, year: Column, variable: Column) -> Column:
    """The id of a request, from which ``request_key`` reads its key again."""
    return F.concat_ws("|", F.url_encode(company), year.cast("string"), F.url_encode(variable))


def request_key(custom_id: Column) -> Column:
    """``struct<company, year, variable>`` of a ``request_id``."""
    parts = F.split(custom_id, r"\|")
    return F.struct(
        F.url_decode(parts[0]).alias("company"), parts[1].cast("int").alias("year"), F.url_decode(parts[2]).alias("variable")
    )


def batch_extraction_requests(
    requests: DataFrame, directory: DataFrame, corpus: DataFrame, specs: DataFrame, labels: DataFrame, replies: DataFrame,
    work_path: str, model: str, k: int = TOP_K, filing_type: str = FILING_TYPE, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
) -> DataFrame:
    """One model request for every requested filing and variable that no counted reply answers.

    Filings go through the cache under ``work_path`` and their chunks are stored there, so a
    later batch on the same folder reads and cuts only new ones. The requests are written to
    a new folder of JSON lines under ``work_path/batches``, each with a ``custom_id`` that leads back
    to its key and variable (see ``request_key``).

    Returns company, year, variable, source_pos, the ``chunk_ids`` of the evidence, best
    first, and the ``request`` itself, which is null for filings without chunks.
    """
    spark = requests.sparkSession
    chunks = stored_chunks(requests, directory, corpus, work_path, size, overlap)
    answered = extraction.counted_replies(replies).where(F.col("error").isNull()).select(*extraction.REPLY_KEY)
    wanted = ledger.wanted_variables(chunks, specs, labels).drop("settings").join(answered, extraction.REPLY_KEY, "left_anti")
    searched = retrieval.each_with_variables(chunks, retrieval.with_vectors(wanted), K)
    pools = retrieval.variable_pools(searched, None, FILING_KEYS, keep_empty=True)
    ranked = retrieval.ranked_pools(retrieval.scored_pools(pools), k)
    context = extraction.context_from_ranked(F.col("ranked"), F.col("chunks"))
    ids = F.transform("ranked", lambda r: F.element_at("chunks", r["i"] + 1)["chunk_id"])
    evidence = ranked.select(*FILING_KEYS, "variable", ids.alias("chunk_ids"), context["context"].alias("context"))
    prompts = extraction.render_prompts(evidence, filing_type, keys=(*FILING_KEYS, "chunk_ids"))
    message = lambda role, text: F.struct(F.lit(role).alias("role"), F.col(text).alias("content"))
    body = F.struct(
        F.lit(model).alias("model"), F.lit(0).alias("temperature"), F.struct(F.lit("json_object").alias("type")).alias("response_format"),
        F.array(message("system", "system_prompt"), message("user", "user_prompt")).alias("messages"),
    )
    run = f"{work_path}/batches/{uuid.uuid4().hex}"
    prompts.select(
        *K, "variable", "source_pos", "chunk_ids", F.when(F.size("chunk_ids") > 0, F.to_json(body)).alias("request")
    ).write.parquet(f"{run}/table")
    table = spark.read.parquet(f"{run}/table")
    # The body is JSON already and goes in before the closing brace.
    line = F.to_json(F.struct(
        request_id(*(F.col(c) for c in (*K, "variable"))).alias("custom_id"), F.lit("POST").alias("method"),
        F.lit("/v1/chat/completions").alias("url"),
    ))
    lines = table.where(F.col("request").isNotNull()).select("request", line.alias("line"))
    lines.select(F.concat(F.expr("left(line, length(line) - 1)"), F.lit(',"body":'), "request", F.lit("}"))).write.text(f"{run}/requests")
    return table
