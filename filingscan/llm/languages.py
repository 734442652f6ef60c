"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Letter sequences of one to four characters, with the ends of words marked, are
hashed into a fixed number of buckets. Their counts by language are added up in
Spark over all labelled documents. The matrix of log-probabilities made from them is
broadcast, and every task scores its texts in batches with numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import ship_package
from .batches import small

BITS = 15
BUCKETS = 1 << BITS
# Characters worked on at a time, so that a very long text needs little memory. Where a
# longer text is cut, a word ends.
STRETCH = 1 << 18
# Every language takes BUCKETS * 4 bytes of the model, which bounds the broadcast at 131 MB.
MAX_LANGUAGES = 1000
# Languages whose counts a task holds before it hands them on.
HELD_LANGUAGES = 64
# Each bucket counts as if it had been seen this often in every language.
SMOOTHING = 0.1
UNDETERMINED = "und"

_MIX, _SPREAD = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and bucket of every letter sequence of ``text``.

    Characters other than letters end a word; they only count at the ends of a sequence.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes + np.uint32(1), np.uint32(0))
    # Where a sequence of one, two, three or four characters may start.
    valid = letter, letter[:-1] | letter[1:], letter[1:-1], letter[1:-2] & letter[2:-1]
    hashed, starts, buckets = np.uint32(0) * codes, [], []
    for n, starting in enumerate(valid):
        hashed = (hashed[: len(starting)] + codes[n:]) * _MIX
        at = np.flatnonzero(starting)
        found = (hashed[at] + np.uint32(n)) * _SPREAD
        starts.append(at)
        buckets.append((found ^ found >> np.uint32(16)) * _MIX >> np.uint32(32 - BITS))
    return np.concatenate(starts), np.concatenate(buckets)


def letter_sequences(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Position of its text and bucket of every letter sequence, for some texts at a time."""
    owners, parts, size = [], [], 0

    def found():
        start, buckets = _buckets("".join(parts))
        return np.repeat(owners, [len(p) for p in parts])[start], buckets

    for owner, text in enumerate(texts):
        text = (text or "").lower()
        for at in range(0, len(text), STRETCH):
            owners.append(owner)
            parts.append(f" {text[at : at + STRETCH]} ")
            size += len(parts[-1])
            if size >= STRETCH:
                yield found()
                owners, parts, size = [], [], 0
    if parts:
        yield found()


@dataclass
class LanguageModel:
    """Languages in alphabetical order, with their log-probabilities."""

    languages: list[str]
    prior: np.ndarray
    buckets: np.ndarray  # one row per language

    def best(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The most likely language of each text and its probability."""
        odds = np.zeros((len(texts), len(self.languages)))
        for owner, buckets in letter_sequences(texts):
            for column, logs in zip(odds.T, self.buckets):
                column += np.bincount(owner, logs[buckets], len(texts))
        # Sequences of the four lengths cover the same letters, which count once.
        odds = self.prior + odds / 4
        odds -= odds.max(1, keepdims=True)
        chosen = odds.argmax(1)
        score = 1 / np.exp(odds).sum(1)
        known = np.array([has_letter(t) for t in texts], bool)
        return [self.languages[i] if k else UNDETERMINED for i, k in zip(chosen, known)], np.where(known, score, 0.0)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs`` that have a ``lang`` and a letter in their ``text``.

    Repeated rows count as often as they occur; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        held: dict[str, np.ndarray] = {}  # by language: documents, then sequences by bucket

        def counted():
            for lang, counts in held.items():
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at), pa.string()), pa.array(at - 1, pa.int32()), pa.array(counts[at])], ["lang", "bucket", "n"]
                )

        for batch in small(batches):
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                if has_letter(text):
                    texts.setdefault(lang, []).append(text)
            for lang, group in texts.items():
                counts = held.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                counts[0] += len(group)
                for _, buckets in letter_sequences(group):
                    counts[1:] += np.bincount(buckets, minlength=BUCKETS)
                if len(held) >= HELD_LANGUAGES:
                    yield from counted()
                    held.clear()
        yield from counted()

    rows = docs.where("lang is not null and text is not null").select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")
    )
    counts = rows.mapInArrow(run, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # One row more than the largest model has is enough to see that there are too many languages.
    found = counts.limit(MAX_LANGUAGES * (BUCKETS + 1) + 1).toArrow()
    languages = sorted(found.column("lang").unique().to_pylist())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values, which can't all be languages")
    matrix = np.zeros((len(languages), BUCKETS + 1))
    row = found.column("lang").combine_chunks().dictionary_encode()
    place = np.array([languages.index(v) for v in row.dictionary.to_pylist()], int)
    if len(languages):
        matrix[place[row.indices.to_numpy()], found.column("bucket").to_numpy() + 1] = found.column("n").to_numpy()
    sequences = matrix[:, 1:] + SMOOTHING
    return LanguageModel(
        languages, np.log(matrix[:, 0] / max(matrix[:, 0].sum(), 1)),
        np.log(sequences / sequences.sum(1, keepdims=True)).astype(np.float32),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs``.

    Null and empty texts and those without a letter get ``und`` with score 0, as do all
    texts when the model has learnt no language. Equally likely languages go by their
    name. Very long texts count whole, repeated rows are judged one by one, and columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        for batch in small(batches):
            texts = batch.column("text").to_pylist()
            if shared.value.languages and texts:
                names, scores = shared.value.best(texts)
            else:
                names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
