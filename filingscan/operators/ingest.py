"""Request resolution, filing selection, the filing cache and ingest audits.

A request names a company by ticker and a fiscal year. The key of a request
is ``K = (company, year)`` with the ticker trimmed and upper-cased. The
directory maps a ticker to a CIK (the first entry for a ticker wins), and the
corpus rows of ``K`` are those of that year whose trimmed CIK text is the
CIK zero-padded to ten digits or, only when there is none, the plain CIK.

All joins here are on keys. The key tables (requests, directory winners,
candidate keys) are small next to the corpus, so the corpus is joined
map-side against them; the wide section columns are read only for the rows
that are finally selected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from ..config import ALL_SECTIONS
from ..functions.keys import cik_number, cik_padded, cik_plain, cik_spelling, company_key
from ..functions.text import ws_trim
from ..schemas import FILING_CACHE, REJECTS
from ..session import rows_at, small_side
from ..sources.tables import conform

K = ["company", "year"]


# --- directory -------------------------------------------------------------


def read_ticker_directory(directory: DataFrame) -> DataFrame:
    """Typed directory entries; ``is_first`` marks the entry that wins for its ticker.

    Entries without a ticker or CIK are rejected. Tickers compare trimmed and
    upper-cased, so case does not matter.
    """
    valid = directory.where(F.col("ticker").isNotNull() & F.col("cik_str").isNotNull())
    keyed = valid.select(
        "entry_pos", "ticker", company_key(F.col("ticker")).alias("ticker_key"),
        F.col("cik_str").alias("cik"), "title",
    )
    # The first entry per ticker is a map-side combined minimum, joined back on
    # (ticker, position), so a ticker with very many entries never lands whole
    # in one task.
    firsts = keyed.groupBy("ticker_key").agg(F.min("entry_pos").alias("entry_pos")).withColumn(
        "is_first", F.lit(True)
    )
    return keyed.join(firsts, ["ticker_key", "entry_pos"], "left").select(
        "entry_pos", "ticker", "ticker_key", "cik", "title", F.coalesce("is_first", F.lit(False)).alias("is_first")
    )


def directory_winners(directory: DataFrame) -> DataFrame:
    """One row per ticker key: the CIK of its lowest ``entry_pos`` entry."""
    valid = directory.where(F.col("ticker").isNotNull() & F.col("cik_str").isNotNull())
    return valid.groupBy(company_key(F.col("ticker")).alias("ticker_key")).agg(
        F.min_by("cik_str", "entry_pos").alias("cik")
    )


def ticker_conflicts(directory: DataFrame) -> DataFrame:
    """Tickers whose entries carry more than one CIK, with the CIK that wins."""
    valid = directory.where(F.col("ticker").isNotNull() & F.col("cik_str").isNotNull())
    grouped = valid.groupBy(company_key(F.col("ticker")).alias("ticker_key")).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.min_by("cik_str", "entry_pos").alias("winning_cik"),
        F.collect_set("cik_str").alias("ciks"),
    )
    return grouped.where(F.size("ciks") >= 2).select(
        "ticker_key",
        "n_entries",
        "winning_cik",
        F.array_sort(F.array_except("ciks", F.array("winning_cik"))).alias("other_ciks"),
    )


# --- requests --------------------------------------------------------------


def request_keys(requests: DataFrame, drop_null_year: bool = True) -> DataFrame:
    """Distinct requested keys ``(company, year)``, company trimmed and upper-cased."""
    keys = requests.select(company_key(F.col("company")).alias("company"), "year")
    if drop_null_year:
        keys = keys.where(F.col("year").isNotNull())
    return keys.distinct()


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per requested key with request counts and first and last request times.

    Re-sent requests repeat their ``request_id`` and count once. Spark's two-phase
    distinct aggregation combines rows map-side, so a very popular company does
    not land whole on one task.
    """
    keyed = requests.where(F.col("year").isNotNull()).select(
        company_key(F.col("company")).alias("company"), "year", "request_id", "requested_at", "filing_type"
    )
    return keyed.groupBy(*K).agg(
        F.count_distinct("request_id").alias("n_requests"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.array_sort(F.collect_set("filing_type")).alias("filing_types"),
    )


def resolve_companies(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Requested company keys with a directory entry, their CIK and ten-digit CIK."""
    companies = requests.select(company_key(F.col("company")).alias("company")).distinct()
    winners = directory_winners(directory)
    return companies.join(winners, companies["company"] == winners["ticker_key"]).select(
        "company", "cik", cik_padded(F.col("cik")).alias("cik10")
    )


def _cik_forms(resolved: DataFrame) -> DataFrame:
    """Each resolved key with the two CIK spellings it may appear under, best first."""
    padded = cik_padded(F.col("cik"))
    plain = cik_plain(F.col("cik"))
    forms = F.when(
        padded == plain, F.array(F.struct(F.lit("padded").alias("spelling"), padded.alias("cik_text"), F.lit(0).alias("priority")))
    ).otherwise(
        F.array(
            F.struct(F.lit("padded").alias("spelling"), padded.alias("cik_text"), F.lit(0).alias("priority")),
            F.struct(F.lit("plain").alias("spelling"), plain.alias("cik_text"), F.lit(1).alias("priority")),
        )
    )
    return resolved.select("company", "year", "cik", F.inline(forms))


def resolved_keys(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Requested keys (non-null year) whose ticker is in the directory, with the CIK."""
    keys = request_keys(requests)
    winners = directory_winners(directory)
    return keys.join(winners, keys["company"] == winners["ticker_key"]).select("company", "year", "cik")


def select_filings(requests: DataFrame, directory: DataFrame, corpus: DataFrame) -> DataFrame:
    """Candidate corpus rows of each requested key, the padded spelling first.

    Only the key columns of the corpus are read here. Output: company, year,
    source_pos, spelling.
    """
    forms = small_side(_cik_forms(resolved_keys(requests, directory)))
    corpus_keys = corpus.select("source_pos", "year", ws_trim(F.col("cik")).alias("cik_key"))
    cand = corpus_keys.join(
        forms,
        (corpus_keys["year"] == forms["year"]) & (corpus_keys["cik_key"] == forms["cik_text"]),
    ).select(forms["company"], forms["year"], corpus_keys["source_pos"], forms["spelling"], forms["priority"])
    # The best spelling per key is a map-side combined minimum (one row per
    # key), joined back without moving the candidates when it is small.
    best = small_side(cand.groupBy(*K).agg(F.min("priority").alias("priority")))
    return cand.join(best, [*K, "priority"], "left_semi").select("company", "year", "source_pos", "spelling")


def first_filing(requests: DataFrame, directory: DataFrame, corpus: DataFrame) -> DataFrame:
    """The first candidate corpus row of each requested key, with its sections."""
    chosen = select_filings(requests, directory, corpus).groupBy(*K).agg(F.min("source_pos").alias("source_pos"))
    wide = corpus.select("source_pos", "cik", *ALL_SECTIONS)
    return rows_at(wide, chosen).select("company", "year", "source_pos", "cik", *ALL_SECTIONS)


def first_filing_keys(keys: DataFrame, directory: DataFrame, corpus: DataFrame) -> DataFrame:
    """``first_filing``'s rule for an arbitrary key table (company, year): adds ``source_pos``.

    Keys without a filing get a null ``source_pos``; every input row is kept.
    """
    distinct = keys.select("company", "year").where(F.col("year").isNotNull()).distinct()
    as_requests = distinct.select("company", "year")
    sel = select_filings(as_requests, directory, corpus)
    first = sel.groupBy(*K).agg(F.min("source_pos").alias("source_pos"))
    return keys.join(first, K, "left")


# --- rejects ---------------------------------------------------------------


def reject_report(
    requests: DataFrame,
    directory: DataFrame,
    corpus: DataFrame,
    ground_truth: DataFrame | None = None,
) -> DataFrame:
    """Every requested key that cannot be served, with the first reason that holds.

    Reasons in order: null_year, unknown_ticker, no_filing and, when labels are
    given, no_ground_truth (labels match company and year exactly).
    """
    keyed = requests.select(company_key(F.col("company")).alias("company"), "year", "request_id")
    counts = keyed.groupBy(*K).agg(F.count_distinct("request_id").alias("n_requests"))
    winners = directory_winners(directory).select(F.col("ticker_key").alias("company"), F.lit(True).alias("known"))
    filed = select_filings(requests, directory, corpus).select(*K).distinct().withColumn("filed", F.lit(True))
    out = counts.join(winners, "company", "left").join(filed, K, "left")
    reason = (
        F.when(F.col("year").isNull(), F.lit("null_year"))
        .when(F.col("known").isNull(), F.lit("unknown_ticker"))
        .when(F.col("filed").isNull(), F.lit("no_filing"))
    )
    if ground_truth is not None:
        labelled = ground_truth.select(*K).distinct().withColumn("labelled", F.lit(True))
        out = out.join(labelled, K, "left")
        reason = reason.when(F.col("labelled").isNull(), F.lit("no_ground_truth"))
    return out.select("company", "year", reason.alias("reason"), F.col("n_requests").cast("long")).where(
        F.col("reason").isNotNull()
    )


# --- the filing cache ------------------------------------------------------


def read_or_none(spark: SparkSession, path: str, schema, kind: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None if there is no such path yet; other errors are raised."""
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    """The filing cache, or an empty table with its schema when none exists yet."""
    cached = read_or_none(spark, cache_path, FILING_CACHE)
    if cached is None:
        return spark.createDataFrame([], FILING_CACHE)
    return conform(cached, FILING_CACHE, keep_extra=False)


def cache_rows(selected_keys: DataFrame, corpus: DataFrame) -> DataFrame:
    """Cache rows for selected (company, year, source_pos) keys, with the sections."""
    wide = corpus.select("source_pos", "cik", "filename", *ALL_SECTIONS)
    rows = rows_at(wide, selected_keys)
    return conform(rows, FILING_CACHE, keep_extra=False)


def cache_filings(
    requests: DataFrame,
    directory: DataFrame,
    corpus: DataFrame,
    cache_path: str,
    rejects_path: str | None = None,
) -> DataFrame:
    """Append the corpus rows of newly requested keys to the filing cache.

    A key already in the cache keeps its rows and is never refreshed. New rows
    are grouped by key before writing, so each key's rows land in one file of
    its year folder: a run stopped part way leaves every key either whole or
    absent, and a rerun adds only the absent ones. Rejected keys that
    ``rejects_path`` lacks are appended there with a run id. Returns the cache
    after the run.
    """
    spark = requests.sparkSession
    selected = select_filings(requests, directory, corpus).select(*K, "source_pos")
    # Only the year folders of this run's keys are read from the cache.
    years = selected.select("year").distinct()
    cached_keys = read_cache(spark, cache_path).join(years, "year", "left_semi").select(*K).distinct()
    new_keys = selected.join(cached_keys, K, "left_anti")
    new_rows = cache_rows(new_keys, corpus).repartition(*K)
    new_rows.write.mode("append").partitionBy("year").parquet(cache_path)
    if rejects_path is not None:
        rejects = reject_report(requests, directory, corpus).select(*[f.name for f in REJECTS.fields])
        known = read_or_none(spark, rejects_path, REJECTS)
        if known is not None:
            a, b = rejects.alias("a"), known.select(*K).distinct().alias("b")
            same = F.col("a.company").eqNullSafe(F.col("b.company")) & F.col("a.year").eqNullSafe(F.col("b.year"))
            rejects = a.join(b, same, "left_anti")
        # Files appear when the whole write is committed, so a run that stops leaves no part of its rejects.
        rejects.withColumn("run_id", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(rejects_path)
    return read_cache(spark, cache_path)


def load_filings(cache: DataFrame) -> DataFrame:
    """Per cached key: rows held, the first ``source_pos`` and the column count."""
    n_columns = len(cache.columns)
    return cache.groupBy(*K).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("source_pos").alias("first_source_pos"),
    ).withColumn("n_columns", F.lit(n_columns))


# --- corpus audits ---------------------------------------------------------


def duplicate_filings(corpus: DataFrame) -> DataFrame:
    """Companies and years with more than one corpus row; padding-insensitive CIKs."""
    keyed = corpus.select(
        cik_number(F.col("cik")).alias("cik_num"), "year", "source_pos", ws_trim(F.col("cik")).alias("t")
    ).where(F.col("cik_num").isNotNull())
    grouped = keyed.groupBy("cik_num", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_list("source_pos")).alias("source_positions"),
        F.min("source_pos").alias("first_source_pos"),
        F.count_distinct("t").alias("n_spellings"),
    )
    return grouped.where(F.col("n_rows") >= 2)


def cik_spelling_audit(corpus: DataFrame) -> DataFrame:
    """Corpus rows per CIK spelling and whether white space surrounds the CIK."""
    t = ws_trim(F.col("cik"))
    return corpus.groupBy(cik_spelling(F.col("cik")).alias("spelling"), (F.col("cik") != t).alias("spaced")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def filings_per_company(corpus: DataFrame, directory: DataFrame) -> DataFrame:
    """Reports and filing years per CIK, with the winning directory tickers for it."""
    keyed = corpus.select(cik_number(F.col("cik")).alias("cik_num"), "year").where(F.col("cik_num").isNotNull())
    per_cik = keyed.groupBy("cik_num").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("year").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    firsts = directory_winners(directory).groupBy(F.col("cik").alias("cik_num")).agg(
        F.array_sort(F.collect_set("ticker_key")).alias("tickers")
    )
    return per_cik.join(firsts, "cik_num", "left").select(
        "cik_num", "n_rows", "n_years", "first_year", "last_year",
        F.coalesce("tickers", F.array().cast("array<string>")).alias("tickers"),
    )
