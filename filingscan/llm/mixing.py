"""Ordering a corpus so that its sources are mixed to target weights at every point.

Each source is cut into blocks of about equal size. Pfair scheduling gives the
k-th block of a source with weight w the window from k / w to (k + 1) / w, and the
earliest deadline goes first. At no point is a source a whole block ahead of or
behind its weight, however long the schedule is. A document's block follows from the
bytes of its source that come before it in the order of hashes.
"""

from __future__ import annotations

import heapq
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

MAX_SOURCES = 10_000
# Blocks are at most this large, and smaller if a source would have fewer than
# LEAST_BLOCKS; only beyond MAX_BLOCKS in all do they grow.
BLOCK_BYTES = 1 << 20
LEAST_BLOCKS = 64
MAX_BLOCKS = 1 << 18
_HASHES = 1 << 40


def pfair_schedule(weights: list[float], blocks: list[int]) -> list[np.ndarray]:
    """For each source the places of its blocks; windows follow from the exact weights."""
    exact = [Fraction(w) for w in weights]
    apart = [(sum(exact) / w).as_integer_ratio() for w in exact]  # places from one block to the next
    places = [np.zeros(n, np.int64) for n in blocks]
    done = [0] * len(blocks)
    waiting = [(0, s) for s, n in enumerate(blocks) if n]
    ready: list[tuple[int, int]] = []
    place = 0
    while waiting or ready:
        if not ready:
            place = max(place, waiting[0][0])
        while waiting and waiting[0][0] <= place:
            _, s = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(done[s] + 1) * apart[s][0] // apart[s][1]), s))
        _, s = heapq.heappop(ready)
        places[s][done[s]] = place
        done[s] += 1
        place += 1
        if done[s] < blocks[s]:
            heapq.heappush(waiting, (done[s] * apart[s][0] // apart[s][1], s))
    return places


def _block_bytes(amounts: list[float]) -> int:
    """Size of a block for sources that bring these bytes: the smallest one still has many blocks."""
    return max(1, math.ceil(max(min(BLOCK_BYTES, min(amounts) / LEAST_BLOCKS), sum(amounts) / MAX_BLOCKS)))


def _sources(docs: DataFrame) -> list:
    """Name and bytes of each source."""
    totals = docs.groupBy("from_source").agg(F.sum("size").alias("bytes")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    return sorted(totals, key=lambda r: (r.from_source is not None, r.from_source))


def _shares(totals: list, weights: dict | None, temperature: float) -> list[float]:
    """Target share of each source."""
    if weights is None:
        every = sum(r.bytes for r in totals)
        shares = [(max(r.bytes, 1) / max(every, 1)) ** temperature for r in totals]
    elif missing := [r.from_source for r in totals if weights.get(r.from_source, 0) <= 0]:
        raise ValueError(f"sources without a weight: {missing[:10]}")
    else:
        shares = [weights[r.from_source] for r in totals]
    return [share / sum(shares) for share in shares]


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    temperature: float = 1.0,
    repeat: bool = False,
    block_bytes: int | None = None,
) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its ``place`` in the mix and its ``pass``.

    ``weights`` gives each source's target; by default it is the source's share of
    all bytes to the power of ``temperature`` (below 1, small sources weigh more).
    With ``repeat``, sources that run out start again until each document of every
    source has come once, so the weights hold to the end. Otherwise each document
    comes once, and a source that has run out leaves its places to the others.
    Blocks have ``block_bytes``, by default a size of which every source has many.
    A null source is a source of its own. Rows without text count as empty.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct("*").alias("row"), F.col("source").cast("string").alias("from_source"),
        F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(_HASHES)).alias("hash"),
    )
    totals = _sources(rows)
    shares = _shares(totals, weights, temperature)
    bytes_of = [max(r.bytes, 1) for r in totals]
    # Bytes of the whole mix when the source that lasts longest has come once.
    length = max((b / w for b, w in zip(bytes_of, shares)), default=1)
    block = block_bytes or _block_bytes(([w * length for w in shares] if repeat else bytes_of) or [1])
    once = [-(-b // block) for b in bytes_of]
    blocks = once
    if repeat:
        slots = min(max((n / w for n, w in zip(once, shares)), default=0), max(length / block, MAX_BLOCKS))
        blocks = [max(n, math.ceil(slots * w)) for n, w in zip(once, shares)]
    places = pfair_schedule(shares, blocks)
    # The mix ends in the block with which the last source has come once.
    end = max((int(own[n - 1]) for n, own in zip(once, places)), default=0)
    # Repeating a source without text brings no bytes.
    passes = [-(-n * block // b) if repeat and r.bytes else 1 for n, b, r in zip(blocks, bytes_of, totals)]

    first_cell, first_block = (np.cumsum([0, *n])[:-1].tolist() for n in (once, blocks))
    table = F.broadcast(spark.createDataFrame(
        list(zip([r.from_source for r in totals], bytes_of, once, blocks, passes, first_cell, first_block)),
        "of string, bytes long, cells long, blocks long, passes long, first_cell long, first_block long",
    ))  # at most MAX_SOURCES rows
    rows = rows.join(table, F.col("from_source").eqNullSafe(F.col("of")))
    # A source's hashes are cut into as many cells as it has blocks. The bytes before a
    # document are those of the cells before its own, and its part of its own cell.
    in_cells = F.col("hash") * F.col("cells") / _HASHES
    rows = rows.withColumn("cell", F.col("first_cell") + F.floor(in_cells)).withColumn("part", in_cells - F.floor(in_cells))
    found = rows.groupBy("cell").agg(F.sum("size").alias("n")).toArrow()
    filled = np.zeros(sum(once), np.int64)
    filled[found["cell"].to_numpy()] = found["n"].to_numpy()
    before = np.cumsum(filled) - filled
    before -= np.repeat(before[first_cell], once)
    cells = spark.createDataFrame(pa.table({"cell": np.arange(len(filled)), "before": before, "filled": filled}))
    slots = spark.createDataFrame(pa.table({
        "block": np.arange(sum(blocks)), "place": np.concatenate([np.zeros(0, np.int64), *places]),
    }))
    at = F.least(F.col("before") + F.floor(F.col("part") * F.col("filled")), F.col("bytes") - 1)
    return (
        rows.join(F.broadcast(cells), "cell").withColumn("at", at)
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes") - 1)))
        .withColumn("number", F.expr(f"(pass * bytes + at) div {block}"))
        .where(F.col("number") < F.col("blocks"))
        .withColumn("block", F.col("first_block") + F.col("number"))
        .join(F.broadcast(slots), "block")
        .where((F.col("place") < end) | (F.col("pass") == 0))
        .select("row", "place", "pass", "hash")
    )


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """``docs`` sorted into the mix: partitions, and so files, hold consecutive stretches of it."""
    order = ["place", "pass", "hash"]
    return mix_sources(docs, **options).repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")
