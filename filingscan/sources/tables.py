"""Readers for the stored input tables, each under its declared schema.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Every reader casts the declared columns to their declared types, adds a declared
column that the files lack as null, and lets extra columns pass through after
the declared ones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from .. import schemas


def conform(df: DataFrame, schema: StructType, keep_extra: bool = True) -> DataFrame:
    """Give ``df`` the declared columns and types; extra columns follow them."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    declared = {f.name for f in schema.fields}
    if keep_extra:
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


class Tables:
    """The input tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: StructType, keep_extra: bool = False) -> DataFrame:
        return conform(self.spark.read.parquet(self.path(name)), schema, keep_extra)

    def ticker_directory(self) -> DataFrame:
        return self.read("ticker_directory", schemas.TICKER_DIRECTORY)

    def filings(self, keep_extra: bool = False) -> DataFrame:
        return self.read("annual_filings", schemas.ANNUAL_FILINGS, keep_extra)

    def requests(self) -> DataFrame:
        return self.read("extraction_requests", schemas.EXTRACTION_REQUESTS)

    def variable_specs(self) -> DataFrame:
        return self.read("variable_specs", schemas.VARIABLE_SPECS)

    def ground_truth(self) -> DataFrame:
        return self.read("ground_truth", schemas.GROUND_TRUTH)

    def model_replies(self) -> DataFrame:
        return self.read("model_replies", schemas.MODEL_REPLIES)

    def documents(self) -> DataFrame:
        return self.read("documents", schemas.DOCUMENTS)

    def embeddings(self) -> DataFrame:
        return self.read("embeddings", schemas.EMBEDDINGS)


def scan_corpus(
    spark: SparkSession,
    path: str,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Scan the filing corpus under its declared schema, for chosen years.

    Extra corpus columns pass through; rows without a year never qualify.
    ``cik_key`` is the CIK text with surrounding white space removed. With
    ``years`` given, the year filter is
    applied to the scan itself, so a corpus partitioned by year reads only those
    folders and a flat one pushes the filter into Parquet.
    """
    from ..functions.text import ws_trim

    raw = spark.read.parquet(path).where(F.col("year").isNotNull())
    if years is not None:
        wanted = sorted({int(y) for y in years})
        raw = raw.where(F.col("year").isin(wanted))
    df = conform(raw, schemas.ANNUAL_FILINGS, keep_extra=True)
    declared = [f.name for f in schemas.ANNUAL_FILINGS.fields]
    extra = [c for c in df.columns if c not in declared]
    return df.select(
        "source_pos", "filename", "cik", ws_trim(F.col("cik")).alias("cik_key"),
        *declared[3:], *extra,
    )
