"""Composite jobs built from the operators: chunk store, pipelines, audits and status.

Keys: ``K = (company, year)`` for requests and labels, ``source_pos`` for
corpus rows. Retrieval for requested filings runs inside each filing row
(see ``retrieval``), keyed by ``(company, year, source_pos)``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..config import (
    CHUNK_OVERLAP,
    CHUNK_SIZE,
    EMBED_BATCH,
    FILING_TYPE,
    MIN_SECTION_CHARS,
    TARGET_SECTIONS,
    TOP_K,
)
from ..functions.keys import company_key
from ..functions.text import let, word_count, ws_trim
from ..functions.text import chunk_counts as chunk_count_expr
from ..schemas import ASKED_REPLIES, CHUNK_ARRAYS, CHUNKS
from ..session import require_rows, rows_at, small_side
from . import evaluation, extraction, ingest, ledger, retrieval, text

FILING_KEYS = ("company", "year", "source_pos")
K = ["company", "year"]
# Model calls after which their replies are kept for good.
CALLS_AT_ONCE = 10_000


# --- labels ------------------------------------------------------------------


def load_ground_truth(labels: DataFrame, requests: DataFrame) -> DataFrame:
    """Labels of the requested keys, matched exactly on company and year.

    Fails early, before any model call, when no label matches a request.
    """
    keys = ingest.request_keys(requests)
    out = labels.join(small_side(keys), (labels["company"] == keys["company"]) & (labels["year"] == keys["year"]), "left_semi")
    return require_rows(out.select("company", "year", "variable", "value"), "labels for the requested keys")


def ground_truth_audit(labels: DataFrame, directory: DataFrame, corpus: DataFrame, specs: DataFrame) -> DataFrame:
    """Label groups flagged as repeated, blank, of unknown variable or without a filing."""
    groups = labels.groupBy("company", "year", "variable", "value").agg(F.count(F.lit(1)).alias("n_copies"))
    blank = F.col("value").isNull() | F.lower(ws_trim(F.col("value"))).isin("", "na", "n/a", "none", "null")
    known = specs.select("variable").distinct().withColumn("known_variable", F.lit(True))
    lookup = groups.select("company", "year").distinct().withColumn("key", company_key(F.col("company")))
    found = ingest.first_filing_keys(
        lookup.select(F.col("key").alias("company"), "year").distinct(), directory, corpus
    ).select(F.col("company").alias("key"), "year", F.col("source_pos").isNotNull().alias("filing_found"))
    flags = lookup.join(found, ["key", "year"], "left").select("company", "year", "key", "filing_found")
    out = groups.join(F.broadcast(known), "variable", "left").join(flags, ["company", "year"], "left")
    return out.select(
        "company", "year", "variable", "value", "n_copies",
        blank.alias("blank"),
        F.coalesce("known_variable", F.lit(False)).alias("known_variable"),
        F.coalesce("filing_found", F.lit(False)).alias("filing_found"),
        (F.col("company") == F.col("key")).alias("exact_company"),
    )


# --- chunk store -------------------------------------------------------------


def store_chunks(requests: DataFrame, directory: DataFrame, corpus: DataFrame, chunk_path: str) -> DataFrame:
    """Write the chunks of every requested filing as a durable table and read it back.

    The table is overwritten under its declared schema and read back under that
    schema. Each row carries its filing's chunk count, taken from the filing's word
    counts, so no chunk text is shuffled for it.
    """
    filings = ingest.first_filing(requests, directory, corpus)
    filings = filings.withColumn("n_chunks_of_filing", filing_chunk_count(filings))
    chunks = text.chunk_filings(filings, keys=(*FILING_KEYS, "n_chunks_of_filing"))
    chunks.select([F.col(f.name).cast(f.dataType) for f in CHUNKS.fields]).write.mode("overwrite").parquet(chunk_path)
    return requests.sparkSession.read.schema(CHUNKS).parquet(chunk_path)


def model_call_budget(
    requests: DataFrame, directory: DataFrame, corpus: DataFrame, specs: DataFrame, batch: int = EMBED_BATCH
) -> DataFrame:
    """Embedding and chat calls each requested filing needs.

    Chunk counts follow from section word counts, so no chunk text is built.
    """
    filings = ingest.first_filing(requests, directory, corpus)
    n = filing_chunk_count(filings)
    n_specs = specs.select(F.count(F.lit(1))).scalar()
    return filings.select(
        "company", "year", n.alias("n_chunks")
    ).select(
        "company", "year", "n_chunks",
        F.ceil(F.col("n_chunks") / F.lit(batch)).cast("long").alias("embed_calls"),
        F.when(F.col("n_chunks") > 0, n_specs).otherwise(F.lit(0)).cast("long").alias("chat_calls"),
    )


def filing_chunk_count(
    filings: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    min_chars: int = MIN_SECTION_CHARS,
    targets: Sequence[str] = TARGET_SECTIONS,
) -> Column:
    """Chunk count of a filing row, summed over its kept target sections.

    Each section is cleaned once (inside the array argument) and its words
    counted once; the chunk count follows in closed form.
    """
    sections = text.section_array(filings, targets, clean=True)
    counts = F.transform(
        F.filter(sections, lambda s: F.length(s["text"]) >= max(min_chars, 1)),
        lambda s: let(word_count(s["text"]), lambda n: chunk_count_expr(n, size, overlap).cast("long")),
    )
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, c: acc + c)


# --- retrieval over requested filings and over the corpus ---------------------


def corpus_pools(corpus: DataFrame, specs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Pools of every corpus row and spec variable (see ``retrieval.variable_pools``)."""
    chunks = text.filing_chunk_array(corpus)
    return retrieval.variable_pools(chunks, retrieval.VariableSet.from_specs(specs), keep_empty=keep_empty)


def corpus_ranked(corpus: DataFrame, specs: DataFrame, k: int = TOP_K, keep_empty: bool = False) -> DataFrame:
    return retrieval.ranked_pools(retrieval.scored_pools(corpus_pools(corpus, specs, keep_empty)), k)


def corpus_contexts(corpus: DataFrame, specs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Assembled context of every corpus row and variable with a pool; pools are never empty."""
    ranked = corpus_ranked(corpus, specs, k)
    ctx = extraction.context_from_ranked(F.col("ranked"), F.col("chunks"))
    return ranked.select("source_pos", "variable", ctx.alias("c")).select(
        "source_pos", "variable", "c.context", "c.n_hits", "c.n_words"
    )


def context_size_stats(contexts: DataFrame) -> DataFrame:
    """Context sizes per variable, to size prompts and model cost."""
    return contexts.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n_contexts"),
        F.avg("n_words").alias("mean_words"),
        F.max("n_words").cast("long").alias("max_words"),
        F.max(F.length("context")).cast("long").alias("max_chars"),
    )


def pool_tier_counts(pools: DataFrame) -> DataFrame:
    """Pools and their chunks by variable and tier."""
    size = F.size("pool_idx")
    return pools.groupBy("variable", "tier").agg(
        F.count(F.lit(1)).alias("n_pools"),
        F.sum(size).cast("long").alias("n_chunks"),
        F.count(F.when(size == 1, 1)).alias("singleton_pools"),
    )


def chunks_to_embed(requests: DataFrame, directory: DataFrame, corpus: DataFrame, specs: DataFrame) -> DataFrame:
    """Chunks of requested filings that some variable's pool holds; only these need vectors."""
    filings = ingest.first_filing(requests, directory, corpus)
    chunks = text.filing_chunk_array(filings, keys=FILING_KEYS)
    pools = retrieval.variable_pools(chunks, retrieval.VariableSet.from_specs(specs), keys=FILING_KEYS)
    members = pools.select(
        "company", "year", "tier",
        F.explode(F.transform("pool_idx", lambda i: F.element_at(F.col("chunks"), i + 1)["chunk_id"])).alias("chunk_id"),
    )
    return members.groupBy("company", "year", "chunk_id").agg(
        F.count(F.lit(1)).alias("n_variables"), F.max("tier").alias("max_tier")
    )


def label_filings(labels: DataFrame, directory: DataFrame, corpus: DataFrame) -> DataFrame:
    """Labels with the ``source_pos`` of their filing (first-filing rule; null when none)."""
    keyed = labels.withColumn("_key", company_key(F.col("company")))
    keys = keyed.select(F.col("_key").alias("company"), "year").distinct()
    first = ingest.first_filing_keys(keys, directory, corpus).select(
        F.col("company").alias("_key"), "year", "source_pos"
    )
    return keyed.join(first, ["_key", "year"], "left").drop("_key")


def evidence_texts(corpus: DataFrame, source_pos: DataFrame, specs: DataFrame, k: int) -> DataFrame:
    """Lower-cased texts of the top ``k`` hits per (source_pos, variable), best first."""
    rows = rows_at(corpus, source_pos.select("source_pos").distinct(), "left_semi")
    ranked = corpus_ranked(rows, specs, k)
    texts = F.transform("ranked", lambda r: F.lower(F.element_at(F.col("chunks"), r["i"] + 1)["text"]))
    return ranked.select("source_pos", "variable", texts.alias("evidence"))


def evidence_recall(labels: DataFrame, directory: DataFrame, corpus: DataFrame, specs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Whether each label's value text occurs in the evidence retrieved for it."""
    mapped = label_filings(labels, directory, corpus)
    evidence = evidence_texts(corpus, mapped.where(F.col("source_pos").isNotNull()), specs, k)
    joined = mapped.join(evidence, ["source_pos", "variable"], "left")
    needle = F.lower(ws_trim(F.col("value")))
    hit = F.exists(F.coalesce("evidence", F.array().cast("array<string>")), lambda t: F.instr(t, needle) > 0)
    found = F.when(F.col("value").isNull() | (needle == ""), F.lit(False)).otherwise(hit)
    return joined.select("company", "year", "variable", "value", "source_pos", F.coalesce(found, F.lit(False)).alias("found"))


def topk_sweep(
    labels: DataFrame, directory: DataFrame, corpus: DataFrame, specs: DataFrame, max_k: int = 10
) -> DataFrame:
    """Evidence recall per variable for k = 1 .. ``max_k``, from one retrieval at ``max_k``.

    A label is found at k when its value occurs in one of the top k texts, so
    the first rank holding it decides every k at once.
    """
    mapped = label_filings(labels, directory, corpus)
    evidence = evidence_texts(corpus, mapped.where(F.col("source_pos").isNotNull()), specs, max_k)
    needle = F.lower(ws_trim(F.col("value")))
    spec_vars = specs.select("variable").distinct()
    eligible = mapped.where(F.col("source_pos").isNotNull() & F.col("value").isNotNull() & (needle != "")).join(
        F.broadcast(spec_vars), "variable", "left_semi"
    )
    joined = eligible.join(evidence, ["source_pos", "variable"], "left")
    ranks = F.filter(
        F.transform(F.coalesce("evidence", F.array().cast("array<string>")), lambda t, i: F.when(F.instr(t, needle) > 0, i + 1)),
        lambda r: r.isNotNull(),
    )
    first_rank = F.array_min(ranks)
    per_label = joined.select("variable", first_rank.alias("first_rank"))
    aggs = [F.count(F.lit(1)).alias("n_labels")] + [
        F.count(F.when(F.col("first_rank") <= k, 1)).alias(f"f{k}") for k in range(1, max_k + 1)
    ]
    per_variable = spec_vars.join(per_label.groupBy("variable").agg(*aggs), "variable", "left")
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("k"),
                F.coalesce("n_labels", F.lit(0)).cast("long").alias("n_labels"),
                F.coalesce(f"f{k}", F.lit(0)).cast("long").alias("n_found"),
            )
            for k in range(1, max_k + 1)
        ]
    )
    out = per_variable.select("variable", F.inline(rows))
    recall = F.coalesce(F.try_divide(F.col("n_found").cast("double"), F.col("n_labels")), F.lit(0.0))
    return out.select("k", "variable", "n_labels", "n_found", recall.alias("recall"))


# --- status ------------------------------------------------------------------


def request_status(
    requests: DataFrame,
    directory: DataFrame,
    corpus: DataFrame,
    specs: DataFrame,
    labels: DataFrame,
    replies: DataFrame,
) -> DataFrame:
    """One status row per requested key: filing, chunks, replies, labels and matches."""
    keys = ingest.request_keys(requests)
    # Only labels and replies of requested keys are scored.
    asked = small_side(keys)
    labels, replies = labels.join(asked, K, "left_semi"), replies.join(asked, K, "left_semi")
    filings = ingest.first_filing(requests, directory, corpus)
    chunked = filings.select("company", "year", "source_pos", filing_chunk_count(filings).alias("n_chunks"))
    spec_vars = specs.select("variable").distinct()
    replied = (
        replies.select("company", "year", "variable").distinct()
        .join(F.broadcast(spec_vars), "variable", "left_semi")
        .groupBy(*K).agg(F.count(F.lit(1)).alias("n_variables_replied"))
    )
    results = evaluation.build_results(labels, replies)
    labelled = results.groupBy(*K).agg(
        F.count(F.lit(1)).alias("n_labels"), F.count(F.when(F.col("match"), 1)).alias("n_matched")
    )
    reasons = ingest.reject_report(requests, directory, corpus, labels).select(*K, "reason")
    out = keys.join(chunked, K, "left").join(replied, K, "left").join(labelled, K, "left").join(reasons, K, "left")
    return out.select(
        "company", "year", "source_pos",
        F.coalesce("n_chunks", F.lit(0)).cast("long").alias("n_chunks"),
        F.coalesce("n_variables_replied", F.lit(0)).cast("long").alias("n_variables_replied"),
        F.coalesce("n_labels", F.lit(0)).cast("long").alias("n_labels"),
        F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"),
        "reason",
    )


# --- the whole pipeline --------------------------------------------------------


def chunk_contexts(
    chunks: DataFrame, k: int = TOP_K, embedder=None, vectors_path: str | None = None, embedding_model: str = "default"
) -> DataFrame:
    """The assembled context of every filing and variable, empty where a filing has no chunks.

    ``chunks`` are chunk arrays keyed by ``FILING_KEYS``, with the ``variables`` to look for.
    Without ``embedder`` the stand-in vectors are computed inside each filing row. With one,
    pooled chunks are embedded by the provider, whose vectors are stored under ``vectors_path``.
    """
    if embedder is None:
        pools = retrieval.variable_pools(chunks, None, keys=FILING_KEYS, keep_empty=True)
        ranked = retrieval.ranked_pools(retrieval.scored_pools(pools), k)
        ctx = extraction.context_from_ranked(F.col("ranked"), F.col("chunks"))
        return ranked.select(*FILING_KEYS, "variable", ctx.alias("c")).select(
            *FILING_KEYS, "variable", "c.context", "c.n_hits", "c.n_words"
        )
    if vectors_path is None:
        raise ValueError("provider embeddings need a path to keep the vectors")
    hits = retrieval.retrieve_with_provider(chunks, None, embedder, vectors_path, k, FILING_KEYS, embedding_model)
    contexts = extraction.assemble_context(hits, keys=FILING_KEYS)
    every = chunks.select(*FILING_KEYS, F.explode("variables.variable").alias("variable"))
    return every.join(contexts, [*FILING_KEYS, "variable"], "left").select(
        *FILING_KEYS, "variable", "context",
        F.coalesce("n_hits", F.lit(0)).alias("n_hits"), F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
    )


def stored_chunks(
    requests: DataFrame, directory: DataFrame, corpus: DataFrame, work_path: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Chunk arrays of the requested filings, keyed by ``FILING_KEYS``; each filing is cached and cut once.

    Filings go through the cache (``work_path/cache``). Those that ``work_path/chunks``
    lacks, for this size and overlap, are chunked and added to it.
    """
    spark = requests.sparkSession
    cache = ingest.cache_filings(requests, directory, corpus, f"{work_path}/cache", f"{work_path}/rejects")
    wanted = cache.select(*K, "source_pos").join(ingest.request_keys(requests), K, "left_semi")
    first = small_side(wanted.groupBy(*K).agg(F.min("source_pos").alias("source_pos")))
    path = f"{work_path}/chunks/size={size}/overlap={overlap}"
    stored = ingest.read_or_none(spark, path, CHUNK_ARRAYS)
    fresh = first if stored is None else small_side(first.join(stored.select(*FILING_KEYS), [*FILING_KEYS], "left_anti"))
    filings = cache.join(fresh, [*FILING_KEYS], "left_semi")
    text.filing_chunk_array(filings, size, overlap, keys=FILING_KEYS).write.mode("append").parquet(path)
    # Two runs at the same time may both have cut a filing; their chunks are the same.
    return spark.read.schema(CHUNK_ARRAYS).parquet(path).join(first, [*FILING_KEYS], "left_semi")


def asked_replies(spark: SparkSession, work_path: str) -> DataFrame:
    """All replies received under ``work_path`` so far, with the settings that they were asked with."""
    stored = ingest.read_or_none(spark, f"{work_path}/replies", ASKED_REPLIES)
    return spark.createDataFrame([], ASKED_REPLIES) if stored is None else stored


def extract_requested(
    requests: DataFrame,
    directory: DataFrame,
    corpus: DataFrame,
    specs: DataFrame,
    labels: DataFrame,
    provider,
    work_path: str,
    model: str = "default",
    k: int = TOP_K,
    filing_type: str = FILING_TYPE,
    embedder=None,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    calls_at_once: int = CALLS_AT_ONCE,
) -> DataFrame:
    """Ask ``model`` for every variable of the requested filings that it hasn't answered yet.

    The ledger of replies under ``work_path`` decides what is open: variables never asked
    for with their present query, sections and keywords, and those whose last call failed.
    Nothing else is searched, embedded or asked. Replies are added to the ledger after
    every ``calls_at_once`` calls, so a run that is stopped keeps all but the last of them.
    Returns the extractions of all requested filings: company, year, variable, values,
    context and error, without values where a filing has no chunks.
    """
    spark = requests.sparkSession
    chunks = stored_chunks(requests, directory, corpus, work_path, size, overlap)
    wanted = ledger.wanted_variables(chunks, specs, labels)
    models = spark.createDataFrame([(model,)], "model string")
    state = ledger.extraction_ledger(wanted, models, asked_replies(spark, work_path))
    pending = state.where(F.col("state") != ledger.ANSWERED).select(*K, "variable", "query", "sections", "keywords", "settings")
    run = f"{work_path}/runs/{uuid.uuid4().hex}"
    pending.write.parquet(f"{run}/pending")
    pending = spark.read.parquet(f"{run}/pending")
    searched = retrieval.each_with_variables(
        chunks.where(F.size("chunks") > 0), retrieval.with_vectors(pending.drop("settings")), K
    )
    chunk_contexts(searched, k, embedder, f"{work_path}/vectors").write.parquet(f"{run}/contexts")
    contexts = spark.read.parquet(f"{run}/contexts").join(pending.select(*K, "variable", "settings"), [*K, "variable"])
    n_calls = contexts.count()
    parts = -(-n_calls // calls_at_once)
    prompts = extraction.render_prompts(contexts, filing_type, keys=(*K, "settings"))
    for part in range(parts):
        now = prompts.where(F.pmod(F.xxhash64(*K, "variable"), F.lit(parts)) == part)
        calls = extraction.call_extractor(now, provider, keys=(*K, "settings"))
        calls.select(
            F.monotonically_increasing_id().alias("reply_id"), *K, "variable", F.lit(model).alias("model"),
            "raw_response", "error", F.current_timestamp().alias("received_at"), "settings",
        ).write.mode("append").parquet(f"{work_path}/replies")
    own = asked_replies(spark, work_path).where(F.col("model") == model).join(wanted.select(*K, "variable", "settings"), [*K, "variable", "settings"], "left_semi")
    counted = extraction.counted_replies(own).select(*K, "variable", "values", "context", "error")
    return wanted.select(*K, "variable").join(counted, [*K, "variable"], "left").withColumn(
        "values", F.coalesce("values", F.array().cast("array<string>"))
    )


def extract_and_score(
    requests: DataFrame,
    directory: DataFrame,
    corpus: DataFrame,
    specs: DataFrame,
    labels: DataFrame,
    provider,
    work_path: str,
    **options,
) -> DataFrame:
    """Cache, chunk, embed, retrieve, extract with a model and score every requested filing.

    Labels are checked before any model call. A run on a ``work_path`` that earlier runs
    used asks only for what is still open (see ``extract_requested``, which also takes the
    ``options``), so running again after an outage fills the gaps. Results go to
    ``work_path/results`` (CSV) and accuracy to ``work_path/accuracy``.
    """
    spark = requests.sparkSession
    wanted = load_ground_truth(labels, requests)
    extracted = extract_requested(requests, directory, corpus, specs, labels, provider, work_path, **options)
    results = evaluation.results_from_counted(wanted, extracted.select("company", "year", "variable", "values"))
    results.write.mode("overwrite").parquet(f"{work_path}/results_table")
    table = spark.read.parquet(f"{work_path}/results_table")
    evaluation.write_results(table, f"{work_path}/results")
    evaluation.accuracy_summary(table).write.mode("overwrite").parquet(f"{work_path}/accuracy")
    return table


def replay_scoring(requests: DataFrame, labels: DataFrame, replies: DataFrame, work_path: str) -> DataFrame:
    """Score logged replies against the labels of the requested filings.

    The counted reply of every labelled key is parsed once and kept, parse
    failures with their error (``work_path/replies``); a failed parse scores as
    an empty list and never stops the job. Writes the results as CSV
    (``work_path/results``) and the accuracy per filing and overall
    (``work_path/accuracy``); returns the results.
    """
    spark = requests.sparkSession
    wanted = load_ground_truth(labels, requests)
    counted = extraction.counted_replies(replies).join(
        wanted.select("company", "year", "variable").distinct(), ["company", "year", "variable"], "left_semi"
    )
    counted.write.mode("overwrite").parquet(f"{work_path}/replies")
    parsed = spark.read.parquet(f"{work_path}/replies")
    results = evaluation.results_from_counted(wanted, parsed)
    results.write.mode("overwrite").parquet(f"{work_path}/results_table")
    table = spark.read.parquet(f"{work_path}/results_table")
    evaluation.write_results(table, f"{work_path}/results")
    evaluation.accuracy_summary(table).write.mode("overwrite").parquet(f"{work_path}/accuracy")
    return table


def retry_failed_replies(
    replies: DataFrame,
    directory: DataFrame,
    corpus: DataFrame,
    specs: DataFrame,
    provider,
    work_path: str,
    max_attempts: int = 3,
    k: int = TOP_K,
    filing_type: str = FILING_TYPE,
) -> DataFrame:
    """Ask the model again where the counted reply failed or could not be parsed.

    The evidence is rebuilt for each failed (company, year, variable) from its
    filing, and the prompt is sent again up to ``max_attempts`` times, each
    attempt only for the keys still failing. Every attempt's replies are
    written before the next one reads them, so no prompt is sent twice within
    an attempt. Returns one row per failed key: attempts used, the last raw
    reply, its parsed values and its error (null once it succeeded). Keys that
    can't be asked about again have 0 attempts and the reason as their error:
    ``no_filing``, ``unknown_variable`` or ``no_evidence``.
    """
    spark = replies.sparkSession
    counted = extraction.counted_replies(replies)
    failed = counted.where(F.col("error").isNotNull()).select("company", "year", "variable")
    keyed = failed.withColumn("_key", company_key(F.col("company")))
    first = ingest.first_filing_keys(keyed.select(F.col("_key").alias("company"), "year").distinct(), directory, corpus)
    filed = keyed.join(
        first.select(F.col("company").alias("_key"), "year", "source_pos"), ["_key", "year"], "left"
    ).select("company", "year", "variable", "source_pos")
    filed.write.mode("overwrite").parquet(f"{work_path}/failed")
    filed = spark.read.parquet(f"{work_path}/failed")
    targets = filed.where(F.col("source_pos").isNotNull())
    rows = rows_at(corpus, targets.select("source_pos").distinct(), "left_semi")
    contexts = corpus_contexts(rows, specs, k)
    prompts = extraction.render_prompts(
        contexts.join(targets, ["source_pos", "variable"]), filing_type, keys=("company", "year", "source_pos")
    )
    prompts.write.mode("overwrite").parquet(f"{work_path}/prompts")
    pending = spark.read.parquet(f"{work_path}/prompts")
    keys = ["company", "year", "source_pos", "variable"]
    for attempt in range(1, max_attempts + 1):
        calls = extraction.call_extractor(pending, provider, keys=("company", "year", "source_pos"))
        parsed = calls.withColumn("_p", parsed_reply_column())
        parsed.select(
            *keys, "raw_response", F.col("_p.values").alias("values"), F.col("_p.error").alias("error"),
            F.lit(attempt).alias("attempts"),
        ).write.mode("overwrite").parquet(f"{work_path}/attempts/attempt={attempt}")
        done = spark.read.parquet(f"{work_path}/attempts/attempt={attempt}")
        still = done.where(F.col("error").isNotNull()).select(*keys)
        if still.limit(1).count() == 0:
            break
        pending = pending.join(still, keys, "left_semi")
    history = spark.read.parquet(f"{work_path}/attempts")
    last = history.groupBy(*keys).agg(F.max(F.struct("attempts", "raw_response", "values", "error")).alias("m"))
    asked = last.select(*keys, "m.*")
    known = specs.select("variable").distinct().withColumn("known", F.lit(True))
    untried = filed.join(asked, keys, "left_anti").join(known, "variable", "left")
    reason = (
        F.when(F.col("source_pos").isNull(), "no_filing").when(F.col("known").isNull(), "unknown_variable").otherwise("no_evidence")
    )
    return asked.unionByName(
        untried.select(*keys, F.lit(0).alias("attempts"), reason.alias("error")), allowMissingColumns=True
    ).select("company", "year", "variable", "source_pos", "attempts", "raw_response", "values", "error")


def parsed_reply_column() -> Column:
    from ..functions.replies import parsed_reply

    return parsed_reply(F.col("raw_response"), F.col("error"))


# --- coverage and latency reports ------------------------------------------------


def label_coverage(
    requests: DataFrame, directory: DataFrame, corpus: DataFrame, specs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Per requested year: keys, keys with a filing, and the share of (key, spec variable)
    pairs that have at least one label, to see where accuracy rests on few labels."""
    keys = ingest.request_keys(requests)
    filed = ingest.select_filings(requests, directory, corpus).select(*K).distinct().withColumn("filed", F.lit(True))
    n_specs = specs.select(F.count(F.lit(1))).scalar()
    labelled = labels.join(F.broadcast(specs.select("variable").distinct()), "variable", "left_semi").select(
        *K, "variable"
    ).distinct().groupBy(*K).agg(F.count(F.lit(1)).alias("n_labelled"))
    per_key = keys.join(filed, K, "left").join(labelled, K, "left")
    out = per_key.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("filed"), 1)).alias("n_keys_with_filing"),
        F.coalesce(F.sum("n_labelled"), F.lit(0)).cast("long").alias("n_labelled_pairs"),
    )
    n_pairs = F.col("n_keys") * n_specs
    return out.select(
        "year", "n_keys", "n_keys_with_filing", n_pairs.cast("long").alias("n_pairs"), "n_labelled_pairs",
        F.coalesce(F.try_divide(F.col("n_labelled_pairs").cast("double"), n_pairs), F.lit(0.0)).alias("labelled_share"),
    )


def reply_latency(requests: DataFrame, replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Hours from a key's first request to the counted reply of each variable, per model.

    Keys are matched on the trimmed, upper-cased company and the year. Replies
    received before the first request (logs replayed from elsewhere) have no
    latency; ``n_before_request`` counts them.
    """
    first_request = requests.where(F.col("year").isNotNull()).groupBy(
        company_key(F.col("company")).alias("key"), "year"
    ).agg(F.min("requested_at").alias("first_requested_at"))
    counted = extraction.latest_replies(replies).withColumn("key", company_key(F.col("company")))
    joined = counted.join(first_request, ["key", "year"])
    hours = (F.unix_micros("received_at") - F.unix_micros("first_requested_at")) / F.lit(3_600_000_000)
    timed = joined.select("model", F.when(hours >= 0, hours).alias("hours"))
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    per_model = timed.groupBy("model").agg(
        F.count("hours").alias("n_replies"), F.count_if(F.col("hours").isNull()).alias("n_before_request"),
        q.alias("q"), F.max("hours").alias("max_hours"),
    )
    return per_model.select(
        "model", "n_replies",
        F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"), F.col("q")[2].alias("p99_hours"),
        "max_hours", "n_before_request",
    )


def filing_changes(corpus: DataFrame, targets: Sequence[str] = TARGET_SECTIONS) -> DataFrame:
    """For every re-submitted report, whether each target section differs from the first row.

    Only rows of (CIK, year) keys with more than one row are read with their
    text; the key table is small next to the corpus.
    """
    from ..functions.keys import cik_number

    keyed = corpus.select("source_pos", "year", cik_number(F.col("cik")).alias("cik_num")).where(
        F.col("cik_num").isNotNull()
    )
    groups = keyed.groupBy("cik_num", "year").agg(
        F.min("source_pos").alias("first_source_pos"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") > 1).drop("n")
    rows = keyed.join(groups, ["cik_num", "year"]).select("source_pos", "cik_num", "year", "first_source_pos")
    subset = rows_at(corpus, rows.select("source_pos"), "left_semi")
    sections = text.clean_sections(text.unpivot_sections(subset, targets)).select(
        "source_pos", "section", "text", word_count(F.col("text")).alias("n_words")
    )
    with_keys = sections.join(rows, "source_pos")
    first = with_keys.where(F.col("source_pos") == F.col("first_source_pos")).select(
        "cik_num", "year", "section", F.col("text").alias("first_text"), F.col("n_words").alias("first_words")
    )
    later = with_keys.where(F.col("source_pos") != F.col("first_source_pos"))
    joined = later.join(first, ["cik_num", "year", "section"])
    return joined.select(
        "cik_num", "year", "section", "source_pos", "first_source_pos",
        (F.col("text") != F.col("first_text")).alias("changed"),
        F.col("first_words").cast("long").alias("first_words"),
        F.col("n_words").cast("long").alias("later_words"),
    )
