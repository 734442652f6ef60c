"""How the filters of a corpus interact, for every order they could run in.

Each document passes or fails each filter. Spark counts the documents of every part
by the combination of filters they fail, which gives one small tensor a part, with
an axis of two entries for each filter. Contracting it with a selection along every
axis (those that pass, those that fail, or all) answers each question about any order.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import run_folder, ship_package
from .batches import small

# The filters of ``count_failures``: short, repetitive, many capitals, symbols, copy.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"

# What can be chosen along an axis whose entries are the documents that pass and that fail.
PASS, FAIL, ALL = range(3)
SELECTIONS = np.array([[1, 0], [0, 1], [1, 1]])
COUNTS = "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
# The table has a row for every order and step, so the number of filters is limited.
MAX_FILTERS = 7

_CAPITALS, _CONTINUED = bytes(range(65, 91)), bytes(range(128, 192))


def text_failures(text: bytes) -> int:
    """The first four filters that a UTF-8 text fails, as binary digits in their order."""
    words = text.split()  # of bytes: only ASCII white space splits
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITALS_PERCENT * len(text.translate(None, _CONTINUED)),
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return int("".join("01"[f] for f in failed), 2)


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of every ``part`` (their source) by the filters that they ``failed``.

    ``failed`` has a binary digit for each of ``FILTERS``, the first one highest. ``n``
    counts documents, ``good`` and ``toxic`` those with such a label. The last filter
    fails for all rows of one text but the one of smallest ``doc_id``; rows without an id
    come after the others. A null text is an empty one and a null source an empty name.
    An empty table gives no rows; columns other than these are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def run(batches):
        for batch in small(batches):
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            failed = pa.array([text_failures(t) for t in texts], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), digests, failed], ["doc_id", "part", "digest", "failed"]
            )

    judged = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.col("text").cast("binary").alias("text"),
    ).mapInArrow(run, "doc_id long, part string, digest binary, failed int")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic")))
    )
    kind = ["part", "failed", "good", "toxic"]
    # Copies are added up before anything is gathered by text, so a text with very many costs no more.
    texts = (
        judged.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
        .groupBy("digest", *kind).agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    )
    folder = run_folder(spark, "filter-audit")
    texts.write.parquet(folder)
    texts = spark.read.parquet(folder)
    first = texts.groupBy("digest").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *kind)).alias("first"))
    originals = first.select(*(f"first.{c}" for c in kind)).groupBy(*kind).agg(F.count("*").alias("n"))
    # Everything counts as a copy first; then the original of each text moves to those that pass.
    cells = (
        texts.select(*kind, "n", F.lit(1).alias("copy"))
        .union(originals.select(*kind, -F.col("n"), F.lit(1))).union(originals.select(*kind, "n", F.lit(0)))
    )
    return (
        cells.groupBy("part", (F.col("failed") * 2 + F.col("copy")).alias("failed"))
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    )


def _questions(filters: int) -> tuple[np.ndarray, ...]:
    """For each order and step, the filter and where the contracted tensor has its answers.

    These are, flattened, the selections for documents kept, removed, failing the
    filter, and failing it alone.
    """
    rows = []
    for order in permutations(range(filters)):
        for step, current in enumerate(order):
            before = dict.fromkeys(order[:step], PASS)
            alone = dict.fromkeys(range(filters), PASS)
            rows.append([current] + [
                np.ravel_multi_index([chosen.get(f, ALL) for f in range(filters)], (3,) * filters)
                for chosen in (before | {current: PASS}, before | {current: FAIL}, {current: FAIL}, alone | {current: FAIL})
            ])
    return tuple(np.array(rows).T)


def audit_filters(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, by ``part``.

    ``failures`` is a table as ``count_failures`` makes it, for any filters of one letter
    each. One row per part, ``filter_order`` and ``step``, from 1, with the documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (removed before, though its
    filter would as well), ``unique_fails`` (that fail its filter only), ``good_lost`` and
    ``toxic_lost`` (labelled ones among the removed), and ``shapley``, what its filter
    removes over all orders. Rows that share part and combination are added up.
    """
    size = len(filters)
    if not 0 < size <= MAX_FILTERS:
        raise ValueError(f"the number of filters must lie between 1 and {MAX_FILTERS}, not at {size}")
    ship_package(failures.sparkSession)
    names = ["".join(order) for order in permutations(filters) for _ in order]
    steps = np.array([step + 1 for _ in permutations(filters) for step in range(size)], np.int32)
    measures = "n", "good", "toxic"

    def run(batches):
        current, kept, removed, failing, alone = _questions(size)
        for batch in small(batches, 16):
            counts = np.zeros((batch.num_rows, len(measures), 2**size), np.int64)
            for row, cells in enumerate(batch.column("cells").to_pylist()):
                for cell in cells:
                    counts[row, :, cell["failed"]] = [cell[m] for m in measures]
            # Axes 0 and 1 are parts and measures; then one axis a filter, contracted with the selections.
            axes = range(2, 2 + size)
            operands = [x for a in axes for x in (SELECTIONS, [a + size, a])]
            answers = np.einsum(
                counts.reshape(-1, len(measures), *(2,) * size), [0, 1, *axes], *operands, [0, 1, *(a + size for a in axes)], optimize=True
            ).reshape(batch.num_rows, len(measures), 3**size)
            n = answers[:, 0]
            shares = np.stack([n[:, removed[current == f]].sum(1) for f in range(size)], 1)
            columns = (
                n[:, kept], n[:, removed], n[:, failing] - n[:, removed], n[:, alone],
                answers[:, 1, removed], answers[:, 2, removed], shares[:, current],
            )
            parts = [p for p in batch.column("part").to_pylist() for _ in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.string()), pa.array(names * batch.num_rows, pa.string()), pa.array(np.tile(steps, batch.num_rows)),
                 *(pa.array(c.ravel(), pa.int64()) for c in columns)],
                ["part", "filter_order", "step", *COUNTS],
            )

    cells = failures.groupBy("part", "failed").agg(*(F.sum(m).alias(m) for m in measures))
    tensors = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *measures)).alias("cells"))  # at most 2 ** size
    return tensors.mapInArrow(run, f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in COUNTS)}")
