"""Packing documents into fixed-length training sequences with almost no padding.

Each document is cut into full windows and one remainder. Remainders are packed
by the minimum-bin-slack method: every window starts from the longest remainder
left, and a subset-sum over the remaining lengths (a bitset with backtracking)
picks the multiset that comes closest to filling it. Where no multiset fills the
window, a further remainder is cut to fill the gap. Tasks pack their own pools of
documents, so nothing is shuffled and memory is bounded by the pool.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ..session import ship_package
from .batches import small
from .tokens import encoder, tokenizer_path

CAPACITY = 2048
# Remainders that a task holds before it packs them.
POOL = 4096
# Packing runs beside other stages' data in the same workers, so it keeps fewer words.
CACHE_WORDS = 500_000

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum is closest to ``room``, not above it.

    ``counts`` says how many of each length there are. Bit n of ``reach`` is set
    once some multiset of the lengths seen so far adds up to n; the search ends as
    soon as the room can be filled exactly.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:  # this step was needed to reach the total
            chosen[length] += take
            total -= length * take
    return dict(chosen)


def pack_remainders(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (item, start in item, length); each item is placed once, whole or in parts.

    All windows but the last are full. The last is cut into windows whose
    lengths are powers of two, which need no padding.
    """
    by_length: dict[int, list[tuple[int, int]]] = defaultdict(list)
    counts: dict[int, int] = defaultdict(int)
    for item, length in enumerate(lengths):
        if length:
            by_length[length].append((item, 0))
            counts[length] += 1

    def take(length: int) -> tuple[int, int]:
        counts[length] -= 1
        if not counts[length]:
            del counts[length]
        return by_length[length].pop()

    windows = []
    while counts:
        longest = max(counts)
        window = [(*take(longest), longest)]
        room = capacity - longest
        for length, n in best_fill(counts, room).items():
            window += [(*take(length), length) for _ in range(n)]
            room -= length * n
        if room and counts:  # cut a further remainder, longer than the gap
            longer = min(n for n in counts if n > room)
            item, start = take(longer)
            window.append((item, start, room))
            by_length[longer - room].append((item, start + room))
            counts[longer - room] += 1
            room = 0
        windows.append(window)
    if windows and (used := sum(n for *_, n in windows[-1])) < capacity:
        windows[-1:] = _cut_at_powers_of_two(windows[-1], used)
    return windows


def _cut_at_powers_of_two(window: list[tuple[int, int, int]], used: int) -> list[list[tuple[int, int, int]]]:
    sizes = [1 << b for b in reversed(range(used.bit_length())) if used >> b & 1]
    out, queue = [], list(reversed(window))
    for size in sizes:
        part = []
        while size:
            item, start, length = queue.pop()
            n = min(length, size)
            part.append((item, start, n))
            if n < length:
                queue.append((item, start + n, length - n))
            size -= n
        out.append(part)
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = CAPACITY,
    folder: str | None = None,
    with_ids: bool = True,
    pool: int = POOL,
) -> DataFrame:
    """Pack every document's ids, closed by ``end_id``, into sequences of ``capacity`` ids.

    Returns one row per piece: its document, ``start`` and ``length`` in the
    document's ids, their checksum, the document's total, and the piece's
    ``sequence_id`` and ``offset`` there. ``ids`` holds the piece's packed 32-bit
    ids unless ``with_ids`` is off (then null). A null text counts as empty and
    yields its end id; repeated rows are packed one by one.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        encode = encoder(tokenizer_path(tokenizer, folder), CACHE_WORDS).encode
        end = np.array([end_id], "<u4").tobytes()
        # Sequence numbers of different tasks never meet.
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple[int | None, int, int, bytes]] = []  # doc_id, start, doc_tokens, ids

        def batch_of(rows):
            columns = list(zip(*rows)) or [()] * 8
            types = [pa.int64()] * 7 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        def row(doc_id, start, total, ids, at, offset):
            return (doc_id, start, len(ids) // 4, zlib.crc32(ids), total, at, offset, ids if with_ids else None)

        def packed():
            nonlocal sequence
            rows = []
            for window in pack_remainders([len(h[3]) // 4 for h in held], capacity):
                offset = 0
                for item, start, length in window:
                    doc_id, first, total, ids = held[item]
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append(row(doc_id, first + start, total, part, sequence, offset))
                    offset += length
                sequence += 1
            held.clear()
            return batch_of(rows)

        for batch in small(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                full = total - total % capacity
                for start in range(0, full, capacity):
                    part = ids[4 * start : 4 * (start + capacity)]
                    rows.append(row(doc_id, start, total, part, sequence, 0))
                    sequence += 1
                if full < total:
                    held.append((doc_id, full, total, ids[4 * full :]))
                if len(held) >= pool:
                    yield packed()
            yield batch_of(rows)
        if held:
            yield packed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, PIECE_SCHEMA)
