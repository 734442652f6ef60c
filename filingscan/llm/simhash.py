"""Near-duplicate documents by SimHash fingerprints that meet halfway.

A fingerprint is linked with every other one at a small Hamming distance. Each distinct
fingerprint looks up all values within half of that distance, over all of its bits. Two
fingerprints within the allowed distance always meet at the value halfway between them,
and their whole distance is then verified. An index of one table per segment of bits
would find the same links, but near copies share their segments, so a large group of
them would be compared in all its pairs. Here no value is looked up by more fingerprints
than its own surroundings have members, however large a group is.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import run_folder, ship_package
from .batches import small
from .graph import connected_components

BITS = 64
SEED = 42
# Hashes whose bits are counted at a time, so that a very long text needs little memory.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as an unsigned number; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # bytes: only ASCII letters change, only ASCII white space splits
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, COUNTED_AT_ONCE):
        part = hashes[at : at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in small(batches):
            bits = [fingerprint(t or b"", shingle_words) for t in batch.column("text").to_pylist()]
            column = pa.array(np.array(bits, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column], ["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def ball(radius: int) -> list[int]:
    """Signed 64-bit masks that change at most ``radius`` bits."""
    masks = [sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct ``bits`` that join all groups within ``max_bits`` (an even number).

    The values that share a looked-up value are linked with the smallest of them,
    which keeps every group connected without listing all of its pairs.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even: both fingerprints search half of the distance")
    # Looking up multiplies the rows, so they are dealt out before it, not merged into few tasks.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = distinct.select("bits").repartition(tasks)
    masks = F.array(*[F.lit(m).cast("long") for m in ball(max_bits // 2)])
    probes = distinct.select("bits", F.explode(F.transform(masks, lambda m: F.col("bits").bitwiseXOR(m))).alias("probe"))
    shared = probes.groupBy("probe").agg(F.array_sort(F.collect_set("bits")).alias("found")).where("size(found) > 1")
    pairs = shared.select(F.col("found")[0].alias("a"), F.explode(F.slice("found", 2, F.size("found"))).alias("b"))
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable by links. Null and empty
    texts share fingerprint zero. Repeated rows each keep their row. A row without
    an id takes part and gets the id of its group, or null if the group has none.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    distinct = rows.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("bits", "root").join(smallest, "root").select("bits", "component_id")
    return rows.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group: that of its smallest ``doc_id``.

    Of rows that share this id one stays. Rows without an id stay as well, as no group
    can be told to hold on to them.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    # Joined on the column's name, so that no other column of docs can clash.
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))
