"""Removing long byte strings that occur more than once in a corpus.

Equal strings must meet in one task to be compared, without gathering a corpus
or a hot passage anywhere. Each string of ``length`` bytes is therefore assigned
to an anchor, the piece inside it with the smallest hash. Neighbouring strings
mostly share their anchor and travel together as one segment. Then

* an anchor that occurs once rules out its strings;
* segments that occur twice or more as a whole are repeats, settled by counting;
* the differing segments of an anchor, found where near copies part, are compared
  by a suffix array and its adjacent common prefixes;
* anchors with very many differing segments are split into single strings first,
  which counting settles.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ..session import run_folder, ship_package
from .batches import small
from .suffixes import repeated_starts

MIN_BYTES = 400
# Texts are scanned in stretches of this many strings, so memory doesn't grow with them.
STRETCH = 1 << 20
# Bytes of segments that one suffix array covers.
BLOCK_BYTES = 1 << 20
# Anchors with more differing segments are split into single strings.
CROWDED = 4000

_POSITION_BITS = np.uint64(21)
# Bases of the two polynomial hashes, for anchors and for whole segments.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SEGMENT_LISTS = "starts array<long>, counts array<int>, anchors array<long>, segments array<long>"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, np.ndarray] = {}


def _cached_powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        _POWERS[base] = _powers(base, max(n, 1 << 16))
    return _POWERS[base][:n]


def _hash_sums(t: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers and running sums from which the hash of any stretch of ``t`` follows."""
    down = _cached_powers(pow(base, -1, 1 << 64), len(t))
    terms = (t.astype(np.uint64) + np.uint64(1)) * down
    return _cached_powers(base, len(t) + 1), np.concatenate([[np.uint64(0)], np.cumsum(terms)])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def segments(text: bytes, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of ``text``: first string, number of strings, anchor hash, hash of the bytes.

    Which anchor a string belongs to depends on its own bytes alone, and no two
    strings of one segment are equal.
    """
    found = []
    for at in range(0, max(0, len(text) - length + 1), STRETCH):
        t = np.frombuffer(text, np.uint8, min(STRETCH + length - 1, len(text) - at), at)
        n = len(t)
        (up, sums), (up_whole, sums_whole) = (_hash_sums(t, base) for base in _BASES)
        pieces = _mixed((sums[anchor:] - sums[:-anchor]) * up[: n - anchor + 1])
        # The smallest piece of every string; equal ones count by position.
        ranked = (pieces >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(pieces), dtype=np.uint64)
        width, strings = length - anchor + 1, n - length + 1
        padded = np.full(-(-len(ranked) // width) * width, np.uint64(2**64 - 1))
        padded[: len(ranked)] = ranked
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:strings]
        behind = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : width - 1 + strings]
        place = (np.minimum(ahead, behind) & np.uint64((1 << int(_POSITION_BITS)) - 1)).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        counts = np.diff(np.append(starts, strings))
        ends = starts + counts + length - 1
        whole = _mixed((sums_whole[ends] - sums_whole[starts]) * up_whole[starts] + counts.astype(np.uint64))
        found.append((starts + at, counts, pieces[place[starts]].view(np.int64), whole.view(np.int64)))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(c) for c in zip(*found))


def _long_lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def _texts(docs: DataFrame, carried: list[str], length: int, anchor: int) -> DataFrame:
    """Each row under a key of its own: its carried columns, compressed text and segments."""

    def run(batches):
        key, pack = TaskContext.get().partitionId() << 40, zstandard.ZstdCompressor(3).compress
        for batch in small(batches):
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            parts = [segments(t, length, anchor) for t in texts]
            lists = [_long_lists([p[i] for p in parts], k) for i, k in enumerate((pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(key, key + len(texts))), batch.column("row"),
                    pa.array([pack(t) for t in texts], pa.binary()), *lists,
                ],
                ["row_key", "row", "packed", "starts", "counts", "anchors", "segments"],
            )
            key += len(texts)

    rows = docs.select(F.struct(*carried).alias("row"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"row_key long, row {rows.schema['row'].dataType.simpleString()}, packed binary, {SEGMENT_LISTS}")


def _compared(length: int):
    """Sort the suffixes of whole anchors, block by block, and return the repeated runs."""

    def run(batches):
        held, size, last = [], 0, None

        def found():
            rows = []
            for (row_key, start, _), repeats in zip(held, repeated_starts([h[2] for h in held], length)):
                if len(repeats):
                    cuts = np.flatnonzero(np.diff(repeats) > 1) + 1
                    for part in np.split(repeats, cuts):
                        rows.append((row_key, start + int(part[0]), len(part)))
            held.clear()
            columns = list(zip(*rows)) or [()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row_key", "start", "count"])

        for batch in small(batches):
            for anchor, row_key, start, text in zip(*(batch.column(c).to_pylist() for c in ("anchor", "row_key", "start", "bytes"))):
                if size >= BLOCK_BYTES and anchor != last:
                    yield found()
                    size = 0
                held.append((row_key, start, text))
                size, last = size + len(text), anchor
        if held:
            yield found()

    return run


def repeated_runs(texts: DataFrame, length: int, crowded: int, folder: str) -> DataFrame:
    """(``row_key``, ``start``, ``count``): runs of strings that also start elsewhere."""
    spark = texts.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        """Written and read again; Spark can then split a hot anchor in a join with it."""
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    every = texts.select("row_key", F.inline(F.arrays_zip("starts", "counts", "anchors", "segments"))).toDF(
        "row_key", "start", "count", "anchor", "segment"
    )
    shared = kept(every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    rows = kept(every.join(shared, "anchor"), "shared")

    kinds = kept(rows.groupBy("anchor", "segment").agg(F.count("*").alias("n"), F.min("row_key").alias("first_key")), "segments")
    per_anchor = kept(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")), "per_anchor")
    kinds = kept(kinds.join(per_anchor, "anchor").where("n > 1 or kinds > 1"), "kinds")
    whole = rows.join(kinds.where("n > 1").select("anchor", "segment"), ["anchor", "segment"]).select("row_key", "start", "count")

    # One of each differing segment takes its bytes along.
    differing = rows.join(kinds.where("kinds > 1"), ["anchor", "segment"]).where("row_key = first_key")
    needed = differing.groupBy("row_key").agg(
        F.collect_list(F.struct("start", "count", "anchor", "segment", (F.col("kinds") > crowded).alias("crowded"))).alias("parts")
    )

    def cut(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        names = ["anchor", "row_key", "start", "bytes", "single"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
        for batch in small(batches):
            for row_key, packed, parts in zip(*(batch.column(c).to_pylist() for c in ("row_key", "packed", "parts"))):
                text, seen, out = unpack(packed), set(), []
                for p in parts:
                    if (kind := (p["anchor"], p["segment"])) in seen:
                        continue  # counted as a repeat already
                    seen.add(kind)
                    piece = text[p["start"] : p["start"] + p["count"] + length - 1]
                    if p["crowded"]:
                        # Anchors as long as the strings: each string on its own.
                        at, _, strings, checks = segments(piece, length, length)
                        out += [(h, row_key, p["start"] + a, None, c) for a, h, c in zip(at.tolist(), strings.tolist(), checks.tolist())]
                    else:
                        out.append((p["anchor"], row_key, p["start"], piece, None))
                columns = list(zip(*out)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    pieces = kept(
        texts.select("row_key", "packed").join(needed, "row_key").mapInArrow(
            cut, "anchor long, row_key long, start long, bytes binary, single long"
        ),
        "pieces",
    )
    compared = (
        pieces.where("single is null").select("anchor", "row_key", "start", "bytes")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_compared(length), "row_key long, start long, count long")
    )
    singles = pieces.where("single is not null").select("anchor", "single", "row_key", "start")
    again = singles.groupBy("anchor", "single").agg(F.count("*").alias("n")).where("n > 1")
    alone = singles.join(again, ["anchor", "single"]).select("row_key", "start", F.lit(1).cast("long").alias("count"))
    return whole.unionByName(compared).unionByName(alone)


def kept_parts(text: bytes, runs: list[tuple[int, int]], length: int) -> tuple[list[bytes], int]:
    """The parts of ``text`` outside the repeated strings, and the number of removed spans."""
    parts, at, spans = [], 0, 0
    for start, count in sorted(runs):
        end = start + count + length - 1
        if start > at or not spans:
            parts.append(text[at:start])
            spans += 1
        at = max(at, end)
    parts.append(text[at:])
    return parts, spans


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_BYTES,
    carried: tuple[str, ...] = ("doc_id",),
    with_text: bool = True,
    crowded: int = CROWDED,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are compared as UTF-8 bytes, within and across all rows of ``docs``, as
    they are in the input; a null text counts as empty and repeated rows are
    repeats of each other. Returns per row ``row_key`` (unique), ``row`` (a struct of
    the ``carried`` columns), ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``, the
    remaining bytes (null unless ``with_text``).
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "repeats")
    _texts(docs, list(carried), length, anchor=max(1, length // 4)).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    runs = repeated_runs(texts, length, crowded, folder)
    per_row = runs.groupBy("row_key").agg(F.collect_list(F.struct("start", "count")).alias("runs"))

    def run(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
        for batch in small(batches):
            out = []
            for packed, found in zip(*(batch.column(c).to_pylist() for c in ("packed", "runs"))):
                text = unpack(packed)
                parts, spans = kept_parts(text, [(r["start"], r["count"]) for r in found or ()], length)
                kept = b"".join(parts)
                out.append((
                    len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(),
                    kept if with_text else None,
                ))
            columns = list(zip(*out)) or [()] * 5
            made = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), batch.column("row"), *made], ["row_key", "row", *names])

    kind = texts.schema["row"].dataType.simpleString()
    return texts.select("row_key", "row", "packed").join(per_row, "row_key", "left").mapInArrow(
        run, f"row_key long, row {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def without_repeats(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """``docs`` with the repeated strings cut out of ``text``, and ``n_chars``, if there, recounted.

    All rows and other columns stay. A character that a cut divides goes as a
    whole; a null text becomes empty.
    """
    kinds = dict(docs.dtypes)
    carried = tuple(c for c in docs.columns if c not in ("text", "n_chars")) or ("text",)
    found = remove_repeats(docs, length, carried=carried)
    text = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))
    changed = {"text": text.alias("text"), "n_chars": F.char_length(text).cast(kinds.get("n_chars", "long")).alias("n_chars")}
    return found.select(*(changed[c] if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns))
