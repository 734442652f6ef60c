"""Readers for the file formats the inputs arrive in outside the Parquet tables.

* The ticker directory as published: one JSON object whose values hold
  ``ticker``, ``cik_str`` and ``title``, in directory order.
* Hand labels as a CSV file with a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

DIRECTORY_ENTRY = "map<string, struct<cik_str: bigint, ticker: string, title: string>>"


def read_ticker_json(spark: SparkSession, path: str) -> DataFrame:
    """Directory entries from a JSON object file: ``entry_pos, ticker, cik_str, title``.

    The file is one JSON object, so each file is read whole (``wholetext``) and
    parsed into a map of structs; ``posexplode`` keeps the directory order as
    ``entry_pos``. A directory file is small (one entry per listed ticker).
    """
    raw = spark.read.text(path, wholetext=True)
    entries = raw.select(F.posexplode(F.from_json(F.col("value"), DIRECTORY_ENTRY)).alias("entry_pos", "key", "e"))
    return entries.select(
        F.col("entry_pos").cast("long").alias("entry_pos"),
        F.col("e.ticker").alias("ticker"),
        F.col("e.cik_str").alias("cik_str"),
        F.col("e.title").alias("title"),
    )


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Hand labels from a CSV file with a header; blanks read as null, year as integer."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .schema("company string, year int, variable string, value string")
        .csv(path)
    )
