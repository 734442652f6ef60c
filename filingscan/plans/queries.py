"""Ready-to-run jobs over a data folder: one function per report or job.

Every function takes a Spark session and a folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that write
(caches, chunk tables, result files, streams) write under a new run folder in
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import (
    batch_requests, changes, evaluation, extraction, ingest, jobs, labelling, profile, requests as req_ops, retrieval,
    segments, snapshots, text, verification,
)
from ..session import run_folder, spread
from ..sources.tables import Tables, scan_corpus as scan_corpus_files


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus, spread over the cluster when it arrives in too few splits."""
    return spread(Tables(spark, folder).filings())


# --- sections and chunks -------------------------------------------------------


def unpivot_sections(spark: SparkSession, folder: str) -> DataFrame:
    """One row per corpus row and target section, in section order; missing sections are null."""
    return text.unpivot_sections(_corpus(spark, folder))


def clean_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Target sections with white-space runs folded to one space and trimmed, with their length."""
    return text.clean_sections(text.unpivot_sections(_corpus(spark, folder)))


def drop_short_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned target sections long enough to chunk (200 characters or more)."""
    return text.kept_sections(_corpus(spark, folder))


def chunk_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word windows of every kept section, with their word counts."""
    return text.chunk_words(text.kept_sections(_corpus(spark, folder))).select(
        "source_pos", "section", "section_pos", "chunk_idx", "text", "n_words"
    )


def chunk_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus row cut into named chunks (section, window index, text)."""
    return text.chunk_filings(_corpus(spark, folder))


def chunk_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The free-text document table cleaned and chunked by the filing rules."""
    return text.chunk_documents(spread(Tables(spark, folder).documents()))


def chunk_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Words, chunks and chunked words (overlap counted twice) per kept section."""
    return text.chunk_stats(_corpus(spark, folder))


def chunk_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each kept section's chunks cover all its words in order."""
    return text.chunk_coverage_audit(_corpus(spark, folder))


def chunking_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk counts and sizes for several window sizes and overlaps, in one pass."""
    return text.chunking_sweep(_corpus(spark, folder))


def store_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks of every requested filing written as a durable table and read back with counts."""
    t = Tables(spark, folder)
    path = run_folder(spark, "store_chunks") + "/chunks"
    return jobs.store_chunks(t.requests(), t.ticker_directory(), t.filings(), path)


# --- corpus profiles -------------------------------------------------------------


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: reports, companies, re-submissions and reports lacking key sections."""
    return profile.corpus_profile(_corpus(spark, folder))


def section_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size and emptiness of every section column, raw and cleaned."""
    return profile.section_length_stats(_corpus(spark, folder))


def section_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile word counts of kept target sections."""
    return profile.section_length_quantiles(_corpus(spark, folder))


def approx_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals and estimated distinct words per target section."""
    return profile.approx_vocabulary(_corpus(spark, folder))


def duplicate_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Companies and years with more than one corpus row, and the row that counts."""
    return ingest.duplicate_filings(Tables(spark, folder).filings())


def cik_spelling_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows per CIK spelling (padded, plain, partial, other) and spacing."""
    return ingest.cik_spelling_audit(Tables(spark, folder).filings())


def filings_per_company(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and filing years per CIK, with the directory tickers that win for it."""
    t = Tables(spark, folder)
    return ingest.filings_per_company(t.filings(), t.ticker_directory())


def keyword_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks and filings holding each spec keyword, in and out of the variable's scope."""
    t = Tables(spark, folder)
    return retrieval.keyword_hits(text.chunk_filings(_corpus(spark, folder)), t.variable_specs())


# --- requests --------------------------------------------------------------------


def top_requested_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten companies with the most distinct requests."""
    return req_ops.top_requested_companies(Tables(spark, folder).requests())


def heavy_hitter_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Companies taking at least 1% of request rows, from one bounded-memory pass."""
    return req_ops.heavy_hitter_companies(Tables(spark, folder).requests())


def approx_distinct_companies_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Request rows and estimated distinct companies per UTC day."""
    return req_ops.approx_distinct_companies_daily(Tables(spark, folder).requests())


def dedupe_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per requested company and year with counts, first and last request times."""
    return ingest.dedupe_requests(Tables(spark, folder).requests())


# --- directory, selection and cache ------------------------------------------------


def read_ticker_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Typed directory entries with the entry that wins for each ticker marked."""
    return ingest.read_ticker_directory(Tables(spark, folder).ticker_directory())


def ticker_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers the directory maps to more than one CIK, with the winning CIK."""
    return ingest.ticker_conflicts(Tables(spark, folder).ticker_directory())


def resolve_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Requested tickers with their winning CIK, plain and padded to ten digits."""
    t = Tables(spark, folder)
    return ingest.resolve_companies(t.requests(), t.ticker_directory())


def scan_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus under its declared schema with a trimmed CIK key; rows without a year dropped."""
    return scan_corpus_files(spark, Tables(spark, folder).path("annual_filings"))


def select_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate corpus rows of each requested company and year, padded CIK spelling first."""
    t = Tables(spark, folder)
    return ingest.select_filings(t.requests(), t.ticker_directory(), t.filings())


def first_filing(spark: SparkSession, folder: str) -> DataFrame:
    """The first candidate corpus row of each requested company and year, with its sections."""
    t = Tables(spark, folder)
    return ingest.first_filing(t.requests(), t.ticker_directory(), t.filings())


def cache_filings(spark: SparkSession, folder: str) -> DataFrame:
    """One ingest run: new requested keys appended to a fresh filing cache, rejects recorded."""
    t = Tables(spark, folder)
    run = run_folder(spark, "cache_filings")
    return ingest.cache_filings(t.requests(), t.ticker_directory(), t.filings(), f"{run}/cache", f"{run}/rejects")


def cache_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ingest runs, each committed to a fresh filing cache as one snapshot, and what it added."""
    t = Tables(spark, folder)
    return snapshots.cache_by_month(t.requests(), t.ticker_directory(), t.filings(), run_folder(spark, "cache_snapshots"))


def load_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows held, first row and column count per cached company and year."""
    return ingest.load_filings(cache_filings(spark, folder))


def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requested keys that cannot be served, with the first reason that applies."""
    t = Tables(spark, folder)
    return ingest.reject_report(t.requests(), t.ticker_directory(), t.filings(), t.ground_truth())


# --- labels and scoring -------------------------------------------------------------


def load_ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the requested keys, matched exactly; fails when there are none."""
    t = Tables(spark, folder)
    return jobs.load_ground_truth(t.ground_truth(), t.requests())


def normalize_values(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys (number or lower-cased text) of every distinct label value."""
    return evaluation.normalize_values(Tables(spark, folder).ground_truth())


def match_values(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each label matches a value of the reply that counts for it."""
    t = Tables(spark, folder)
    return evaluation.match_values(t.ground_truth(), t.model_replies())


def build_results(spark: SparkSession, folder: str) -> DataFrame:
    """One result row per label: the counted reply's values and whether one matches."""
    t = Tables(spark, folder)
    return evaluation.build_results(t.ground_truth(), t.model_replies())


def label_results(spark: SparkSession, folder: str) -> DataFrame:
    """PASS or FAIL per result row."""
    return evaluation.label_results(build_results(spark, folder))


def accuracy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Matched and total labels per filing and overall, with the percentage."""
    return evaluation.accuracy_summary(build_results(spark, folder))


def write_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results written as a CSV folder with a header and read back."""
    path = run_folder(spark, "write_results") + "/results"
    return evaluation.write_results(build_results(spark, folder), path)


def replay_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Logged replies scored against the labels of the requested filings, with files written."""
    t = Tables(spark, folder)
    return jobs.replay_scoring(t.requests(), t.ground_truth(), t.model_replies(), run_folder(spark, "replay_scoring"))


def accuracy_by_variable(spark: SparkSession, folder: str) -> DataFrame:
    """Recall over labels per variable."""
    return evaluation.accuracy_by_variable(build_results(spark, folder))


def accuracy_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Recall per model and variable, each model judged by its own latest replies."""
    t = Tables(spark, folder)
    return evaluation.accuracy_by_model(t.ground_truth(), t.model_replies())


def extracted_value_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of extracted values found among the labels, per variable."""
    t = Tables(spark, folder)
    return evaluation.extracted_value_hit_rate(t.ground_truth(), t.model_replies())


def ground_truth_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Label groups flagged as repeated, blank, of unknown variable or without a filing."""
    t = Tables(spark, folder)
    return jobs.ground_truth_audit(t.ground_truth(), t.ticker_directory(), t.filings(), t.variable_specs())


def draft_ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    """A label sheet for requested filings without labels, with figures found behind the keywords."""
    t = Tables(spark, folder)
    sheet = run_folder(spark, "draft_ground_truth") + "/sheet"
    return labelling.draft_ground_truth(
        t.requests(), t.ticker_directory(), _corpus(spark, folder), t.variable_specs(), t.ground_truth(), sheet
    )


def suggest_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The two-word phrases most typical of chunks that state each variable's labelled values."""
    t = Tables(spark, folder)
    return labelling.suggest_keywords(t.ground_truth(), t.ticker_directory(), t.filings())


def evidence_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each label's value text appears in the evidence retrieved for it."""
    t = Tables(spark, folder)
    return jobs.evidence_recall(t.ground_truth(), t.ticker_directory(), t.filings(), t.variable_specs())


def topk_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evidence recall per variable for k from 1 to 10."""
    t = Tables(spark, folder)
    return jobs.topk_sweep(t.ground_truth(), t.ticker_directory(), t.filings(), t.variable_specs())


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    """One status row per requested key: filing, chunks, replies, labels, matches, reason."""
    t = Tables(spark, folder)
    return jobs.request_status(
        t.requests(), t.ticker_directory(), t.filings(), t.variable_specs(), t.ground_truth(), t.model_replies()
    )


# --- replies ------------------------------------------------------------------------


def parse_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged reply parsed into values, context and error."""
    return extraction.parse_extractions(Tables(spark, folder).model_replies())


def latest_replies(spark: SparkSession, folder: str) -> DataFrame:
    """The reply that counts per company, year and asked variable: the last received."""
    return extraction.latest_replies(Tables(spark, folder).model_replies())


def reply_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reply outcomes per model: failures, unparsable replies, empty lists, fallbacks."""
    return extraction.reply_error_summary(Tables(spark, folder).model_replies())


def extracted_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised facts per filing and variable from the reply that counts."""
    return evaluation.extracted_facts(Tables(spark, folder).model_replies())


def fact_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Filings and variables where successful replies gave different value sets."""
    return evaluation.fact_disagreement(Tables(spark, folder).model_replies())


def verify_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the filings really state each extracted value and the quotes given for them."""
    t = Tables(spark, folder)
    return verification.verify_extractions(t.model_replies(), t.ticker_directory(), t.filings())


def segment_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Segment names each company reports year over year, with gaps."""
    return evaluation.segment_trends(extracted_facts(spark, folder))


def segment_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Business segment names reported across filings, with filings and companies per name."""
    return evaluation.segment_catalog(extracted_facts(spark, folder))


# --- retrieval ------------------------------------------------------------------------


def resolve_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Query, section scope and keywords of every specified or labelled variable."""
    t = Tables(spark, folder)
    return retrieval.resolve_variables(t.variable_specs(), t.ground_truth())


def scope_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Section pool of every corpus row and variable, and whether the scope held."""
    pools = jobs.corpus_pools(_corpus(spark, folder), Tables(spark, folder).variable_specs())
    return retrieval.pool_members(pools, "scope_idx").select("source_pos", "variable", "chunk_id", "scoped")


def prefilter_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks kept after the keyword filter in each pool, with the pool tier."""
    pools = jobs.corpus_pools(_corpus(spark, folder), Tables(spark, folder).variable_specs())
    return retrieval.pool_members(pools, "pool_idx").select("source_pos", "variable", "chunk_id", "tier")


def pool_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pools and their chunks per variable and tier."""
    return jobs.pool_tier_counts(jobs.corpus_pools(_corpus(spark, folder), Tables(spark, folder).variable_specs()))


def score_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine score of every pooled chunk against its variable's query."""
    pools = jobs.corpus_pools(_corpus(spark, folder), Tables(spark, folder).variable_specs())
    scored = retrieval.scored_pools(pools)
    return scored.select("source_pos", "variable", "chunks", F.explode_outer("scored").alias("s")).select(
        "source_pos",
        "variable",
        F.element_at(F.col("chunks"), F.col("s.i") + 1)["chunk_id"].alias("chunk_id"),
        F.col("s.score").alias("score"),
    )


def rank_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The three best chunks of every pool, best first."""
    ranked = jobs.corpus_ranked(_corpus(spark, folder), Tables(spark, folder).variable_specs())
    return ranked.select("source_pos", "variable", "chunks", F.posexplode_outer("ranked").alias("r", "s")).select(
        "source_pos",
        "variable",
        (F.col("r") + 1).alias("rank"),
        F.element_at(F.col("chunks"), F.col("s.i") + 1)["chunk_id"].alias("chunk_id"),
        F.col("s.score").alias("score"),
    )


def retrieve(spark: SparkSession, folder: str) -> DataFrame:
    """Top chunks of every corpus row and variable after scope, keyword filter and ranking."""
    t = Tables(spark, folder)
    chunks = text.filing_chunk_array(_corpus(spark, folder))
    hits = retrieval.retrieve(chunks, retrieval.VariableSet.from_specs(t.variable_specs()))
    return hits.select("source_pos", "variable", "rank", "chunk_id", "section", "score", "text")


def retrieval_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per pool: scope flag, tier, size and the ranked scores."""
    pools = jobs.corpus_pools(_corpus(spark, folder), Tables(spark, folder).variable_specs())
    return retrieval.retrieval_stats(retrieval.scored_pools(pools))


def assemble_context(spark: SparkSession, folder: str) -> DataFrame:
    """Hit texts of every pool joined in rank order into one context."""
    return jobs.corpus_contexts(_corpus(spark, folder), Tables(spark, folder).variable_specs())


def context_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Context sizes per variable, for prompt and cost sizing."""
    return jobs.context_size_stats(assemble_context(spark, folder))


def render_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """System and user messages asking for every distinct value of a variable."""
    return extraction.render_prompts(assemble_context(spark, folder))


def chunks_to_embed(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks of requested filings that some variable's pool holds."""
    t = Tables(spark, folder)
    return jobs.chunks_to_embed(t.requests(), t.ticker_directory(), t.filings(), t.variable_specs())


def model_call_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Embedding batches and chat calls each requested filing needs."""
    t = Tables(spark, folder)
    return jobs.model_call_budget(t.requests(), t.ticker_directory(), t.filings(), t.variable_specs())


# --- model calls (offline stand-in providers) ---------------------------------------------


def batch_extraction_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for an offline batch service, one for each requested filing and variable not answered yet."""
    t = Tables(spark, folder)
    return batch_requests.batch_extraction_requests(
        t.requests(), t.ticker_directory(), t.filings(), t.variable_specs(), t.ground_truth(), t.model_replies(),
        run_folder(spark, "batch_extraction_requests"), model="gpt-4o-mini",
    )


def segment_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """The best passages on revenue and income of every business segment that replies report."""
    t = Tables(spark, folder)
    return segments.segment_evidence(t.model_replies(), t.ticker_directory(), t.filings())


# --- vectors ----------------------------------------------------------------------------


# --- streams (the table files of the folder are the stream's input) --------------------


# --- coverage and latency reports ----------------------------------------------------------


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested year, keys with a filing and the share of key-variable pairs with labels."""
    t = Tables(spark, folder)
    return jobs.label_coverage(t.requests(), t.ticker_directory(), t.filings(), t.variable_specs(), t.ground_truth())


def reply_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from a key's first request to its counted replies, per model."""
    t = Tables(spark, folder)
    return jobs.reply_latency(t.requests(), t.model_replies())


def filing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each re-submitted report's target sections differ from the first row."""
    return jobs.filing_changes(Tables(spark, folder).filings())


def yearly_text_change(spark: SparkSession, folder: str) -> DataFrame:
    """How similar each section of a company's report is to that of its report before."""
    return changes.yearly_text_change(Tables(spark, folder).filings())
