"""Two-stage suffix sorting of a block of texts, for finding long repeats.

Only suffixes smaller than their successor are sorted directly. The rest follow
from them: scanning the buckets of the sorted suffixes in order places each
remaining suffix right behind those that precede it. Adjacent suffixes that share
a long prefix are repeats.
"""

from __future__ import annotations

import numpy as np

# Symbols (bytes 1 to 256, 0 between texts) packed into one comparable number.
_PACKED, _SYMBOL_BITS = 7, 9


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one array of symbols, each text followed by a 0, and their starts."""
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    symbols = np.zeros(int(starts[-1]), np.uint16)
    inside = np.ones(len(symbols), bool)
    inside[starts[1:] - 1] = False
    symbols[inside] = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint16) + 1
    return symbols, starts[:-1]


def _packed(symbols: np.ndarray, depth: int) -> np.ndarray:
    """At each position its next symbols as one number; zeros follow the end."""
    padded = np.concatenate([symbols, np.zeros(depth + _PACKED, np.uint16)]).astype(np.uint64)
    out = np.zeros(len(padded) - _PACKED + 1, np.uint64)
    for i in range(_PACKED):
        out = (out << np.uint64(_SYMBOL_BITS)) | padded[i : i + len(out)]
    return out


def _offsets(depth: int) -> list[int]:
    return list(range(0, depth, _PACKED))


def _sorted_directly(positions: np.ndarray, packed: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by at least their first ``depth`` symbols."""
    if not len(positions):
        return positions
    order = positions[np.argsort(packed[positions], kind="stable")]
    keys = packed[order]
    group = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]]))
    at = np.arange(len(order))
    for offset in _offsets(depth)[1:]:
        same = group[1:] == group[:-1]
        tied = np.concatenate([same, [False]]) | np.concatenate([[False], same])  # in a group of two or more
        at, group = at[tied], group[tied]
        if not len(at):
            break
        keys = packed[order[at] + offset]
        differs = np.concatenate([[False], (group[1:] == group[:-1]) & (keys[1:] != keys[:-1])])
        if differs.any():
            mixed = np.isin(group, group[differs])
            chosen = np.lexsort((keys[mixed], group[mixed]))
            where = at[mixed]
            order[where] = order[where][chosen]
            keys[mixed] = keys[mixed][chosen]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])])
        group = np.cumsum(new)
    return order


def sort_suffixes(symbols: np.ndarray, depth: int, packed: np.ndarray | None = None) -> np.ndarray:
    """All suffixes of ``symbols``, ordered by at least their first ``depth`` symbols."""
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    packed = _packed(symbols, depth) if packed is None else packed
    # A suffix is smaller than its successor if the next different symbol is larger.
    step = np.concatenate([np.diff(symbols.astype(np.int32)), [-1]])
    nearest = np.where(step != 0, np.arange(n), n)
    nearest = np.minimum.accumulate(nearest[::-1])[::-1]
    smaller = step[nearest] > 0

    direct = _sorted_directly(np.flatnonzero(smaller), packed, depth)
    firsts = symbols[direct]
    largest = int(symbols.max())
    bounds = np.searchsorted(firsts, np.arange(largest + 2))
    induced: list[list[np.ndarray]] = [[] for _ in range(largest + 1)]
    out = []

    def place_predecessors(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            heads = symbols[before]
            order = np.argsort(heads, kind="stable")
            before, heads = before[order], heads[order]
            cuts = np.flatnonzero(np.diff(heads)) + 1
            for part in np.split(before, cuts):
                induced[symbols[part[0]]].append(part)

    place_predecessors(np.array([n]))
    for symbol in range(largest + 1):
        bucket = induced[symbol]
        done = 0
        while done < len(bucket):  # a scanned suffix can add to its own bucket
            found = bucket[done] if len(bucket) == done + 1 else np.concatenate(bucket[done:])
            done = len(bucket)
            out.append(found)
            place_predecessors(found)
        found = direct[bounds[symbol] : bounds[symbol + 1]]
        if len(found):
            out.append(found)
            place_predecessors(found)
        induced[symbol] = []
    return np.concatenate(out)


def common_prefix_at_least(order: np.ndarray, packed: np.ndarray, depth: int, whole: np.ndarray) -> np.ndarray:
    """Whether each suffix but the last shares ``depth`` symbols with the next one in order.

    Only positions marked in ``whole``, whose texts go on for so long, are compared.
    """
    left, right = order[:-1], order[1:]
    alike = np.flatnonzero(whole[left] & whole[right])
    for offset in [*_offsets(depth - _PACKED), depth - _PACKED]:
        alike = alike[packed[left[alike] + offset] == packed[right[alike] + offset]]
    out = np.zeros(len(left), bool)
    out[alike] = True
    return out


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts of its ``length``-byte strings that also start elsewhere in the texts."""
    if length < _PACKED:
        raise ValueError(f"repeats must have at least {_PACKED} bytes")
    symbols, starts = join_texts(texts)
    packed = _packed(symbols, length)
    order = sort_suffixes(symbols, length, packed)
    whole = np.zeros(len(symbols), bool)
    for start, text in zip(starts, texts):
        whole[start : start + max(0, len(text) - length + 1)] = True
    alike = common_prefix_at_least(order, packed, length, whole) if len(order) else np.zeros(0, bool)
    repeated = np.zeros(len(symbols) + 1, bool)
    repeated[order[:-1][alike]] = True
    repeated[order[1:][alike]] = True
    return [
        np.flatnonzero(repeated[start : start + max(0, len(text) - length + 1)]) for start, text in zip(starts, texts)
    ]
