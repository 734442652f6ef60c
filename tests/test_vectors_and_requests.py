"""Blocked exact cosine top-k against brute force; request analytics against exact counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from filingscan.functions.keys import company_key
from filingscan.operators import requests as req_ops


def _brute(vecs: dict[int, np.ndarray], lefts, rights, k, exclude_same):
    out = {}
    for a in lefts:
        scored = []
        for b in rights:
            if exclude_same and a == b:
                continue
            na, nb = np.linalg.norm(vecs[a]), np.linalg.norm(vecs[b])
            s = 0.0 if na == 0 or nb == 0 else float(vecs[a] @ vecs[b] / (na * nb))
            scored.append((-s, -b, b, s))
        scored.sort()
        out[a] = [(x[2], x[3]) for x in scored[:k]]
    return out


def test_heavy_hitters_bounds(spark, sf01):
    from filingscan.sources.tables import Tables

    reqs = Tables(spark, sf01).requests()
    exact = reqs.select(company_key(F.col("company")).alias("company")).groupBy("company").count().toPandas()
    n = int(exact["count"].sum())
    got = req_ops.heavy_hitter_companies(reqs).toPandas()
    heavy = set(exact.loc[exact["count"] >= 0.01 * n, "company"])
    assert heavy <= set(got["company"])
    merged = got.merge(exact, on="company")
    assert (merged["count"] >= 0.005 * n).all()
    assert ((merged["count"] - merged["est_requests"]).abs() <= 0.001 * n).all()


def test_misra_gries_with_tiny_capacity_stays_within_bound(spark):
    rows = [("HOT",)] * 300 + [(f"C{i % 40}",) for i in range(700)]
    df = spark.createDataFrame(rows, "company string").repartition(4)
    got = req_ops.heavy_hitter_companies(
        df.withColumn("request_id", F.monotonically_increasing_id()), share=0.2, error=0.05
    ).toPandas()
    assert list(got["company"]) == ["HOT"]
    assert abs(int(got["est_requests"][0]) - 300) <= 0.05 * 1000


def test_daily_distinct_companies_within_five_percent(spark, sf01):
    from filingscan.sources.tables import Tables

    reqs = Tables(spark, sf01).requests()
    got = req_ops.approx_distinct_companies_daily(reqs).toPandas()
    pdf = reqs.select("company", "requested_at").toPandas()
    pdf["day"] = pd.to_datetime(pdf["requested_at"], utc=True).dt.date
    pdf["key"] = pdf["company"].str.strip().str.upper()
    exact = pdf.groupby("day").agg(n=("key", "size"), d=("key", "nunique")).reset_index()
    merged = got.merge(exact, on="day")
    assert len(merged) == len(exact) == len(got)
    assert (merged["n_requests"] == merged["n"]).all()
    assert ((merged["est_companies"] - merged["d"]).abs() <= 0.05 * merged["d"]).all()


def test_top_requested_ranks(spark, sf01):
    from filingscan.sources.tables import Tables

    got = req_ops.top_requested_companies(Tables(spark, sf01).requests()).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    counts = [r.n_requests for r in got]
    assert counts == sorted(counts, reverse=True)
