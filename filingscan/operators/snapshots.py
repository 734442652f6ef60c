"""A filing cache whose runs appear all at once or not at all, and which can be read as it stood after any of them.

Each run writes its filings to a folder of its own. They count from the moment that the
run's record takes the next number among the commits; only one run can take a number. A run
that finds its number taken leaves out what the other one has added, and tries the next.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..schemas import FILING_CACHE
from . import ingest
from .requests import day_utc

K = ["company", "year"]
COMMITS = "number int, run string, folder string, n_new_keys long, n_new_rows long"


def _commit(spark: SparkSession, path: str, record: dict) -> bool:
    """Give the record its number; False if another run has taken it."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    draft, final = (hadoop.Path(f"{path}/{part}") for part in (f"drafts/{uuid.uuid4().hex}", f"commits/{record['number']:09d}.json"))
    files = draft.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(final.getParent())
    out = files.create(draft, False)
    out.write(json.dumps(record).encode())
    out.close()
    context = hadoop.FileContext.getFileContext(files.getUri(), files.getConf())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(draft, final, options)  # never replaces a file
    except Exception as error:
        if "FileAlreadyExistsException" not in str(error):
            raise
        return False
    return True


def snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The committed runs by ``number``, with the keys and rows that each added; a row each."""
    found = ingest.read_or_none(spark, f"{path}/commits", COMMITS, "json")
    return spark.createDataFrame([], COMMITS) if found is None else found


def read_snapshot(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """The cache as it stood after the run of that number; by default, as it stands now."""
    runs = snapshots(spark, path).where("n_new_rows > 0")
    if number is not None:
        runs = runs.where(F.col("number") <= number)
    folders = [f"{path}/{r.folder}" for r in runs.select("folder").collect()]  # one name a run
    if not folders:
        return spark.createDataFrame([], FILING_CACHE)
    return spark.read.schema(FILING_CACHE).parquet(*folders)


def cache_run(requests: DataFrame, directory: DataFrame, corpus: DataFrame, path: str, run: str) -> int:
    """Add the filings of newly requested keys to the cache as one snapshot; returns its number.

    Keys that the cache holds are never refreshed. A ``run`` that was committed before, say
    because its job was started again after a crash, adds nothing.
    """
    spark = requests.sparkSession
    selected = ingest.select_filings(requests, directory, corpus).select(*K, "source_pos")
    while True:
        done = {r.run: r.number for r in snapshots(spark, path).select("run", "number").collect()}
        if run in done:
            return done[run]
        number = max(done.values(), default=0) + 1
        new = selected.join(read_snapshot(spark, path, number - 1).select(*K).distinct(), K, "left_anti")
        folder = f"filings/{uuid.uuid4().hex}"
        ingest.cache_rows(new, corpus).write.parquet(f"{path}/{folder}")
        written = spark.read.schema(FILING_CACHE).parquet(f"{path}/{folder}")
        keys, rows = written.agg(F.count_distinct(*K), F.count("*")).first()
        if _commit(spark, path, {"number": number, "run": run, "folder": folder, "n_new_keys": keys, "n_new_rows": rows}):
            return number


def cache_by_month(requests: DataFrame, directory: DataFrame, corpus: DataFrame, path: str) -> DataFrame:
    """One run for each UTC month of the requests, in order, and what every run added to the cache.

    Columns: ``month``, ``n_new_keys`` and ``n_new_rows`` of the run, ``n_keys`` and ``n_rows`` after it.
    """
    spark = requests.sparkSession
    dated = requests.withColumn("month", F.trunc(day_utc(F.col("requested_at")), "month"))
    for (month,) in dated.select("month").where("month is not null").distinct().orderBy("month").collect():
        cache_run(dated.where(F.col("month") == month), directory, corpus, path, run=month.isoformat())
    so_far = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)  # one row a run
    return snapshots(spark, path).select(
        F.col("run").cast("date").alias("month"), "n_new_keys", "n_new_rows",
        F.sum("n_new_keys").over(so_far).alias("n_keys"), F.sum("n_new_rows").over(so_far).alias("n_rows"),
    )
