"""Request-log analytics: popularity, heavy hitters and daily distinct companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.keys import company_key


def day_utc(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def top_requested_companies(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most requested companies by distinct requests, ties by name.

    Counting is combined map-side; the ranking keeps a top ``n`` per task before
    the final merge, so no task sees more than a few rows per company.
    """
    per_company = requests.select(company_key(F.col("company")).alias("company"), "request_id", "year").groupBy(
        "company"
    ).agg(F.count_distinct("request_id").alias("n_requests"), F.count_distinct("year").alias("n_years"))
    top = per_company.orderBy(F.desc("n_requests"), F.asc("company")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n_requests"), F.asc("company")))
    return top.select(rank.alias("rank"), "company", "n_requests", "n_years")


def heavy_hitter_companies(
    requests: DataFrame,
    share: float = 0.01,
    error: float = 0.0005,
) -> DataFrame:
    """Companies with at least ``share`` of all request rows, in one bounded-memory pass.

    A sketch of ``5 / error`` counters per task estimates the counts, well within
    ``error`` of all rows. Reporting estimates of at least ``share - error`` returns
    every true heavy hitter, and nothing below ``share - 2 * error``.
    """
    most = int(2 / share)  # no more companies can have half the share
    # The sketch passes over nulls, which count towards the total and as a company of their own.
    totals = requests.select(company_key(F.col("company")).alias("company")).agg(
        F.call_function("approx_top_k", F.col("company"), F.lit(most), F.lit(int(5 / error))).alias("top"),
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("company").isNull()).alias("n_null"),
    )
    unnamed = F.array(F.struct(F.lit(None).cast("string").alias("item"), F.col("n_null").alias("count")))
    found = totals.select("n", F.inline(F.concat("top", unnamed)))
    return found.where(F.col("count") >= (share - error) * F.col("n")).where("count > 0").select(
        F.col("item").alias("company"),
        F.col("count").alias("est_requests"),
        (F.col("count") / F.col("n")).alias("share"),
    )


def approx_distinct_companies_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Request rows and an estimate of distinct companies per UTC day (HyperLogLog++)."""
    keyed = requests.select(day_utc(F.col("requested_at")).alias("day"), company_key(F.col("company")).alias("company"))
    return keyed.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.approx_count_distinct("company", rsd).alias("est_companies"),
    )
