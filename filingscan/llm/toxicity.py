"""Toxicity scores that see through disguised spelling.

Disguised words ("1d10t", "i d i o t", "idiooot") are restored first: each becomes
a lattice of possible letters, and a Viterbi search picks the reading that a
character model of the corpus finds most likely. The restored text is then scored
by letter sequences learnt from labelled documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..session import ship_package
from .batches import small

# Letters that a digit or symbol can stand for.
LEET = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
# Log-probabilities of the channel: a symbol stands for a letter or for itself, as it often
# does at a word's end, and a separator between single letters is dropped or kept.
AS_LETTER, AS_ITSELF, LAST_AS_ITSELF, DROPPED, KEPT = -0.7, -6.0, -1.5, -0.7, -1.5

LETTERS = 27  # a to z, and 0 for anything between words
GRAM = 5
# Labelled documents that letter sequences are learnt from, and as many again to
# calibrate the score on.
LABELLED = 20_000
# Letter sequences kept, the most telling first, and how many count in a document.
KEPT_GRAMS, COUNTED_GRAMS = 20_000, 5
# A sequence starts as if seen this often at the usual share of toxic documents.
PRIOR = 5.0
STRETCH = 1 << 20

_symbols = re.escape("".join(LEET))
_sign = f"[a-z{_symbols}]"
# Words with a letter and a symbol in any place, single letters and symbols set apart, and
# words that repeat a letter. Each alternative starts at the start of a word only, so the
# search takes no longer for long words.
_disguised = re.compile(
    rf"(?<!{_sign})(?:(?:[a-z]++[{_symbols}]|[{_symbols}]++[a-z]){_sign}*+"
    rf"|(?:{_sign}[ ._*-]++){{2,}}{_sign}(?!{_sign})"
    r"|[a-z]*?([a-z])\1\1[a-z]*+)"
)
# Longer words are restored as well, but not remembered.
REMEMBERED_CHARS = 64


def _letter_codes() -> np.ndarray:
    """Code of each Latin-1 character; accented letters count as plain ones."""
    import unicodedata

    out = np.zeros(256, np.uint8)
    for i in range(256):
        base = unicodedata.normalize("NFD", chr(i).lower())[0]
        out[i] = ord(base) - 96 if "a" <= base <= "z" else 0
    out[ord("ß")] = ord("s") - 96
    return out


_CODES = _letter_codes()


def letter_codes(text: str) -> np.ndarray:
    return _CODES[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]


def grams(codes: np.ndarray, size: int) -> np.ndarray:
    """Every run of ``size`` letters as one number."""
    if len(codes) < size:
        codes = np.concatenate([codes, np.zeros(size - len(codes), np.uint8)])
    out = np.zeros(len(codes) - size + 1, np.int32)
    for i in range(size):
        out = out * LETTERS + codes[i : i + len(out)]
    return out


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter after two others, counted over all documents."""
    ship_package(docs.sparkSession)

    def run(batches):
        total = np.zeros(LETTERS**3, np.int64)
        for batch in small(batches):
            for text in batch.column("text").to_pylist():
                codes = letter_codes(text.lower())
                for at in range(0, len(codes), STRETCH):
                    total += np.bincount(grams(codes[at : at + STRETCH + 2], 3), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["gram", "n"])

    rows = docs.where(F.length("text") > 0).select(F.col("text").cast("string").alias("text")).mapInArrow(run, "gram int, n long")
    counts = np.full(LETTERS**3, 0.1)
    for r in rows.groupBy("gram").agg(F.sum("n").alias("n")).collect():  # at most 27 ** 3 rows
        counts[r.gram] += r.n
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(counts / counts.sum(2, keepdims=True)).astype(np.float32)


def _lattice(word: str) -> list[list[tuple[float, tuple[int, ...]]]]:
    """For each observed sign or run its readings: log-probability of the channel and letters.

    Runs of more than two count as one or two, so stretched words stay short.
    """
    out = []
    for run in re.finditer(r"(.)\1*", word, re.S):
        c, n = run[1], len(run[0])
        if "a" <= c <= "z":
            code = ord(c) - 96
            out.append([(0.0, (code,)), (0.0, (code, code))] if n > 2 else [(0.0, (code,) * n)])
        elif c in LEET:
            itself = LAST_AS_ITSELF if run.end() == len(word) else AS_ITSELF
            letters = [ord(x) - 96 for x in LEET[c]]
            if n > 2:
                out.append([(AS_LETTER, (x,) * times) for x in letters for times in (1, 2)] + [(itself, (0,))])
            else:
                out += [[(AS_LETTER, (x,)) for x in letters] + [(itself, (0,))]] * n
        else:
            out.append([(DROPPED, ()), (KEPT, (0,))])
    return out


def restore(word: str, model: np.ndarray) -> str:
    """The most likely reading of a disguised word; 0 codes come back as spaces."""
    best = {(0, 0): (0.0, ())}
    for readings in [*_lattice(word), [(0.0, (0,))]]:
        found: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, path) in best.items():
            for channel, letters in readings:
                x, y, total, way = a, b, score + channel, path
                for c in letters:
                    total += float(model[x, y, c])
                    x, y, way = y, c, (way, c)
                if (x, y) not in found or total > found[x, y][0]:
                    found[x, y] = (total, way)
        best = found
    way, out = max(best.values(), key=lambda v: v[0])[1], []
    while way:
        way, c = way
        out.append(" " if c == 0 else chr(96 + c))
    return "".join(reversed(out[1:]))


def reader(model: np.ndarray):
    """A function that restores words and remembers those it has seen."""
    remembered = lru_cache(100_000)(lambda word: restore(word, model))
    return lambda word: remembered(word) if len(word) <= REMEMBERED_CHARS else restore(word, model)


def restored_text(text: str, reading) -> str:
    """Lower-case text in which ``reading`` replaces each disguised word."""
    return _disguised.sub(lambda m: reading(m[0]) if any("a" <= c <= "z" for c in m[0]) else m[0], text.lower())


@dataclass
class ToxicityModel:
    """What scoring needs; its size doesn't depend on the corpus."""

    characters: np.ndarray  # log-probabilities of letters
    sequences: np.ndarray  # learnt letter sequences, sorted
    shares: np.ndarray  # share of toxic documents among those with the sequence
    weights: np.ndarray  # of the constant, the strongest and the mean evidence

    def evidence(self):
        """A function that gives a text's strongest and mean evidence, as log-odds."""
        reading = reader(self.characters)
        known = np.zeros(LETTERS**GRAM, bool)
        known[self.sequences] = True
        odds = np.log(self.shares / (1 - self.shares)) if len(self.shares) else self.shares
        least = -3.0

        def of(text: str) -> tuple[float, float]:
            codes = letter_codes(restored_text(text, reading))
            found = [
                np.unique(part[known[part]])
                for at in range(0, max(1, len(codes)), STRETCH)
                for part in [grams(np.concatenate([[0], codes[at : at + STRETCH + GRAM - 1], [0]]).astype(np.uint8), GRAM)]
            ]
            hits = np.unique(np.concatenate(found))
            top = np.sort(odds[np.searchsorted(self.sequences, hits)])[::-1][:COUNTED_GRAMS]
            top = np.concatenate([top, np.full(COUNTED_GRAMS - len(top), least)])
            return max(float(top[0]), least), float(top.mean())

        return of


def _evidence(docs: DataFrame, model: ToxicityModel, kept: list[str]) -> DataFrame:
    """``docs``' columns ``kept`` with ``strongest`` and ``mean_evidence`` of each text."""

    def run(batches):
        of = model.evidence()
        for batch in small(batches):
            pairs = np.array([of(t or "") for t in batch.column("text").to_pylist()], float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                [*kept, "strongest", "mean_evidence"],
            )

    schema = ", ".join(f"{c} {t}" for c, t in docs.dtypes if c in kept)
    rows = docs.select(*kept, F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"{schema}, strongest double, mean_evidence double")


def _labelled(docs: DataFrame, labels: DataFrame, condition: Column, most: int) -> DataFrame:
    """``text`` and ``toxic`` of at most ``most`` labelled documents, those of smallest id hash."""
    chosen = (
        labels.where(condition & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def _learnt_sequences(rows: DataFrame, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letter sequences that tell toxic documents, and their share of toxic ones."""

    def run(batches):
        reading = reader(characters)
        for batch in small(batches):
            groups = {0: [], 1: []}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                codes = letter_codes(f" {restored_text(text or '', reading)} ")
                groups[toxic].append(np.unique(grams(codes, GRAM)))
            for toxic, found in groups.items():
                if found:
                    seen, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seen), pa.array(n * toxic, pa.int64()), pa.array(n * (1 - toxic), pa.int64())], ["gram", "toxic", "clean"]
                    )

    totals = rows.agg(F.sum("toxic"), F.count("*")).first()
    usual = (totals[0] or 0) / max(totals[1], 1)
    share = (F.col("toxic") + PRIOR * usual) / (F.col("toxic") + F.col("clean") + PRIOR)
    top = (
        rows.mapInArrow(run, "gram int, toxic long, clean long").groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic > 2").withColumn("share", share).where(F.col("share") > max(0.3, 2 * usual))
        .orderBy(F.desc("share"), "gram").limit(KEPT_GRAMS).select("gram", "share").collect()
    )
    top.sort()
    return np.array([r.gram for r in top], np.int32), np.array([r.share for r in top], float)


def _fitted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, calibrate: Column, most: int = LABELLED) -> ToxicityModel:
    """Learn from the labelled documents that the conditions ``learn`` and ``calibrate`` on ``labels`` name.

    At most ``most`` documents serve each purpose; the character model covers all
    of ``docs``. Without labelled toxic documents every score is 0.
    """
    model = ToxicityModel(character_model(docs), np.zeros(0, np.int32), np.zeros(0), np.array([-30.0, 0, 0]))
    model.sequences, model.shares = _learnt_sequences(_labelled(docs, labels, learn, most), model.characters)
    rows = _evidence(_labelled(docs, labels, calibrate, most), model, ["toxic"]).collect()
    y = np.array([r.toxic for r in rows], float)
    if len(model.sequences) and y.any():
        model.weights = _fitted(np.array([(1, r.strongest, r.mean_evidence) for r in rows]), y)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts have no evidence."""
    constant, strongest, mean = (float(w) for w in model.weights)
    rows = _evidence(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model, ["doc_id"])
    odds = F.lit(constant) + strongest * F.col("strongest") + mean * F.col("mean_evidence")
    return rows.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))
