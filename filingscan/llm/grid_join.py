"""Near-duplicate vectors by a similarity join in epsilon grid order.

Unit vectors within a cosine threshold lie within a distance epsilon. Sorted by
the grid cells (of width epsilon) of their leading principal coordinates, close
vectors mostly stand close together, so blocks of the sequence cover small boxes.
Only blocks whose boxes come within epsilon are joined. The join halves both
sequence intervals again and again, drops halves that are provably distant and
compares what remains exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from ..session import run_folder, ship_package
from .graph import connected_components

MIN_COSINE = 0.98
# Vectors that the principal directions are fitted on; any directions give right results.
FITTED = 5000
# Principal coordinates that form grid cells, and those that bound boxes.
CELL_DIMENSIONS = 3
BOX_DIMENSIONS = 8
BLOCK = 512
# Intervals of at most this many vectors are compared without another cut.
LEAF = 64

BLOCK_SCHEMA = (
    "block long, label string, dims int, low array<double>, high array<double>, "
    "keys binary, copies binary, coordinates binary, vectors binary"
)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def principal_directions(distinct: DataFrame) -> dict[int, np.ndarray]:
    """Leading directions by vector length, fitted on the ``FITTED`` vectors of smallest hash."""
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(FITTED).collect()
    by_size: dict[int, list] = {}
    for row in sample:
        by_size.setdefault(len(row.vector), []).append(row.vector)
    return {
        size: np.linalg.svd(unit(np.array(vectors)) - unit(np.array(vectors)).mean(0), full_matrices=False)[2][:BOX_DIMENSIONS]
        for size, vectors in by_size.items()
    }


def _located(distinct: DataFrame, width: float) -> DataFrame:
    """Each distinct vector as unit-length bytes with its principal coordinates and grid cells."""
    directions = principal_directions(distinct)

    def run(batches):
        names = ["key", "label", "copies", "dims", "coordinates", "vector", *(f"cell_{i}" for i in range(CELL_DIMENSIONS))]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), *[pa.int32()] * CELL_DIMENSIONS]
        for batch in batches:
            out = []
            for key, label, copies, vector in zip(*(batch.column(c).to_pylist() for c in ("key", "label", "copies", "vector"))):
                u = unit(np.array([vector]))[0]
                at = np.zeros(BOX_DIMENSIONS)
                if len(u) in directions:
                    found = directions[len(u)] @ u
                    at[: len(found)] = found
                cells = np.floor(at[:CELL_DIMENSIONS] / width).astype(int).tolist()
                out.append((key, label, copies, len(u), at.tobytes(), u.tobytes(), *cells))
            columns = list(zip(*out)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    cells = ", ".join(f"cell_{i} int" for i in range(CELL_DIMENSIONS))
    return distinct.mapInArrow(run, f"key long, label string, copies long, dims int, coordinates binary, vector binary, {cells}")


def _blocks(size: int):
    """Cut the sorted sequence of a task into blocks of one label and vector length."""

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
        held: list[tuple] = []

        def closed():
            nonlocal number
            keys, labels, copies, dims, coordinates, vectors = zip(*held)
            at = np.frombuffer(b"".join(coordinates)).reshape(len(held), -1)
            row = [
                number, labels[0], dims[0], at.min(0).tolist(), at.max(0).tolist(), np.array(keys, np.int64).tobytes(),
                np.array(copies, np.int64).tobytes(), b"".join(coordinates), b"".join(vectors),
            ]
            types = [pa.int64(), pa.string(), pa.int32(), *[pa.list_(pa.float64())] * 2, *[pa.binary()] * 4]
            number += 1
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "label", "copies", "dims", "coordinates", "vector"))):
                if held and (len(held) == size or (row[1], row[3]) != (held[0][1], held[0][3])):
                    yield closed()
                held.append(row)
        if held:
            yield closed()

    return run


def close_pairs(a: tuple, b: tuple, least: float, width: float, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """Places (in a, in b) of the pairs with a cosine of at least ``least``.

    ``a`` and ``b`` are (coordinates, vectors) of two intervals of the sequence.
    """
    found, todo = [], [(0, len(a[0]), 0, len(b[0]))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        p, q = a[0][a0:a1], b[0][b0:b1]
        gap = np.maximum(0, np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)))
        if (gap * gap).sum() > width * width:
            continue
        if max(a1 - a0, b1 - b0) <= leaf:
            i, j = np.nonzero(a[1][a0:a1] @ b[1][b0:b1].T >= least)
            found.append((i + a0, j + b0))
            continue
        cut = lambda lo, hi: [(lo, (lo + hi) // 2), ((lo + hi) // 2, hi)] if hi - lo > leaf else [(lo, hi)]
        todo += [(*x, *y) for x in cut(a0, a1) for y in cut(b0, b1)]
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return tuple(np.concatenate(c) for c in zip(*found))


def _smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n places the smallest place that links reach."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            return root


def _joined(least: float, width: float, leaf: int):
    """Per pair of blocks: each linked vector, the copies it is linked with, and one link towards its group."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                same = row["a_block"] == row["b_block"]
                side = lambda s: (
                    np.frombuffer(row[f"{s}_coordinates"]).reshape(-1, BOX_DIMENSIONS),
                    np.frombuffer(row[f"{s}_vectors"]).reshape(-1, row["dims"]),
                )
                a, b = side("a"), side("b")
                i, j = close_pairs(a, b, least, width, leaf)
                if same:
                    i, j = i[i < j], j[i < j]
                j = j + (0 if same else len(a[0]))
                sides = ("a",) if same else ("a", "b")
                keys, copies = (np.concatenate([np.frombuffer(row[f"{s}_{c}"], np.int64) for s in sides]) for c in ("keys", "copies"))
                links = np.zeros(len(keys), np.int64)
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                root, linked = _smallest_linked(len(keys), i, j), links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[linked]), pa.array(links[linked]), pa.array(keys[root][linked])], ["key", "links", "near"]
                )

    return run


def near_duplicate_vectors(
    vectors: DataFrame, least: float = MIN_COSINE, block: int = BLOCK, leaf: int = LEAF
) -> DataFrame:
    """Link vectors of equal labels whose cosine is at least ``least``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per
    vector: ``vec_id``, ``n_links``, ``component_id`` (the smallest ``vec_id``
    reachable by links) and ``kept`` (whether that is its own). Vectors without a
    label or a direction, or of another length, link with nothing. Equal vectors
    are compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "grid-join")
    width = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-9
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    fit = F.col("label").isNotNull() & usable(F.col("vector"))
    rows.where(fit).groupBy("label", "vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    ).withColumn("key", F.monotonically_increasing_id()).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    order = ["label", "dims", *(f"cell_{i}" for i in range(CELL_DIMENSIONS)), "key"]
    _located(distinct.select("key", "label", "copies", "vector"), width).repartitionByRange(*order).sortWithinPartitions(
        *order
    ).mapInArrow(_blocks(block), BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    # Boxes can only be close if their ranges on the first coordinate, widened by
    # epsilon, share a cell; the first shared cell stands for the pair.
    cell = lambda x: F.floor(x / width)
    boxes = blocks.select("block", "label", "dims", "low", "high").withColumn(
        "cell", F.explode(F.sequence(cell(F.col("low")[0]), cell(F.col("high")[0] + width)))
    )
    a, b = (boxes.select(*(F.col(c).alias(f"{s}_{c}" if c not in ("label", "dims", "cell") else c) for c in boxes.columns)) for s in "ab")
    gap = F.aggregate(
        F.arrays_zip("a_low", "a_high", "b_low", "b_high"), F.lit(0.0),
        lambda total, x: total + F.pow(F.greatest(F.lit(0.0), x["a_low"] - x["b_high"], x["b_low"] - x["a_high"]), F.lit(2.0)),
    )
    pairs = (
        a.join(b, ["label", "dims", "cell"])
        .where((F.col("a_block") <= F.col("b_block")) & (gap <= width * width))
        .where(F.col("cell") == F.greatest(cell(F.col("a_low")[0]), cell(F.col("b_low")[0])))
        .select("a_block", "b_block", "dims")
    )
    side = lambda s: blocks.select(*(F.col(c).alias(f"{s}_{c}") for c in ("block", "keys", "copies", "coordinates", "vectors")))
    pairs.join(side("a"), "a_block").join(side("b"), "b_block").mapInArrow(
        _joined(least, width, leaf), "key long, links long, near long"
    ).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    groups = connected_components(links.select("key", "near")).toDF("key", "root")
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    named = distinct.join(counted, "key", "left").join(groups, "key", "left").withColumn("root", F.coalesce("root", "key"))
    first = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = named.join(first, "root").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
