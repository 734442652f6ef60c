"""Quality rules: does a document look like text in its language?

A document's histograms of character classes and of common words are compared
with references of its language by Jensen-Shannon distance. The references are
the mean histograms of all documents of that language, so they follow the corpus.
Fixed rules on length and repetition come first. Documents too short for a
meaningful histogram are left to those rules.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..session import run_folder, ship_package
from .batches import small

# Frequent function words by language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he this are or his from at which but have an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha",
}
# ASCII characters by class; lower-case and upper-case letters, digits and white
# space are classes of their own, and so are all characters beyond ASCII.
PUNCTUATION = b".,;:!?'\"()-"
COUNTED_SYMBOLS = b"#*$%&|<>"
CLASSES = 7

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Histograms of fewer words than this say little about a text.
MIN_COMPARED_WORDS = 50
# Most that the two distances of a text in its language add up to. Short texts
# stray further by chance, by about the inverse root of their number of words.
MAX_DISTANCE = 0.38
CHANCE_DISTANCE = 1.2

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
STATS_SCHEMA = f"doc_id long, lang string, {STATS}, classes array<double>, common array<double>"

_WORDS = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
# Spellings under which a common word is counted: also capitalised, and before a stop or comma.
_INDEX = {
    (form + end).encode(): i for i, w in enumerate(_WORDS) for form in (w, w.capitalize(), w.upper()) for end in ("", ",", ".")
}


def _class_of_byte() -> np.ndarray:
    """Matrix that turns counts of UTF-8 bytes into counts of characters by class."""
    kinds = np.full(256, 6)
    kinds[33:127] = 5
    kinds[list(PUNCTUATION)] = 4
    kinds[[32, *range(9, 14)]] = 3
    kinds[48:58], kinds[65:91], kinds[97:123] = 2, 1, 0
    matrix = np.zeros((256, CLASSES))
    matrix[np.arange(256), kinds] = 1
    matrix[128:192] = 0  # continuation bytes
    return matrix


_CLASS = _class_of_byte()
_SPACE = [32, *range(9, 14)]
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _byte_counts(text: bytes) -> np.ndarray:
    counts = np.zeros(256, np.int64)
    for at in range(0, len(text), 1 << 20):
        counts += np.bincount(np.frombuffer(text, np.uint8, min(1 << 20, len(text) - at), at), minlength=256)
    return counts


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found more than once."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (h[:-2] * _A + h[1:-1]) * _B + h[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    found = np.isin(windows, again)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(found)] |= found
    return int(covered.sum())


def text_statistics(text: bytes) -> tuple:
    """The counts of ``STATS``, then the character-class and common-word counts."""
    words, counts = text.split(), _byte_counts(text)
    spaces, characters = int(counts[_SPACE].sum()), int(counts.sum() - counts[128:192].sum())
    seen, repeats = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeats += bool(line.split())
        seen.add(line)
    hits = [i for i in map(_INDEX.get, words) if i is not None]
    common = np.append(np.bincount(np.array(hits, int), minlength=len(_WORDS)), len(words) - len(hits))
    return (
        len(words), characters - spaces, int(counts[list(COUNTED_SYMBOLS)].sum()), repeats, repeated_words(words),
        counts @ _CLASS, common.astype(float),
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """One row of ``STATS_SCHEMA`` per document; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in small(batches):
            columns = list(zip(*(text_statistics(t or b"") for t in batch.column("text").to_pylist()))) or [()] * 7
            numbers = [pa.array(c, pa.int64()) for c in columns[:5]]
            lists = [pa.array(list(c), pa.list_(pa.float64())) for c in columns[5:]]
            names = ["doc_id", "lang", *(s.split()[0] for s in STATS.split(", ")), "classes", "common"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *numbers, *lists], names)

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
        F.col("text").cast("binary").alias("text"),
    )
    return rows.mapInArrow(run, STATS_SCHEMA)


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(-1, keepdims=True), 1)


def language_references(stats: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Mean histograms of each language of ``COMMON_WORDS``, over all its documents of enough words.

    Only these few vectors reach the driver; tasks add up their own documents first.
    """

    def run(batches):
        for batch in small(batches):
            langs = np.array(batch.column("lang").to_pylist())
            rows = np.hstack([
                _shares(np.array(batch.column(c).to_pylist(), float).reshape(len(langs), -1)) for c in ("classes", "common")
            ]) if len(langs) else np.zeros((0, 1))
            sums = [(str(k), int((langs == k).sum()), rows[langs == k].sum(0)) for k in np.unique(langs)]
            k, n, s = zip(*sums) if sums else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(k, pa.string()), pa.array(n, pa.int64()), pa.array(list(s), pa.list_(pa.float64()))],
                ["lang", "n", "sums"],
            )

    used = stats.where(F.col("lang").isin(*COMMON_WORDS) & (F.col("n_words") >= MIN_COMPARED_WORDS))
    parts = used.select("lang", "classes", "common").mapInArrow(run, "lang string, n long, sums array<double>")
    total = parts.select("lang", "n", F.posexplode("sums")).groupBy("lang", "pos").agg((F.sum("col") / F.sum("n")).alias("mean"))
    found: dict[str, np.ndarray] = {}
    for r in total.collect():
        found.setdefault(r.lang, np.zeros(CLASSES + len(_WORDS) + 1))[r.pos] = r.mean
    return {lang: (mean[:CLASSES], mean[CLASSES:]) for lang, mean in sorted(found.items())}


def jensen_shannon_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance from 0 (equal) to 1 (nothing in common) between rows of shares."""
    middle = (p + q) / 2

    def divergence(x):
        ratio = np.divide(x, middle, out=np.ones(np.broadcast(x, middle).shape), where=(x > 0) & (middle > 0))
        return (x * np.log2(ratio)).sum(-1)

    return np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))


def distances(classes: np.ndarray, common: np.ndarray, langs: list, references: dict) -> np.ndarray:
    """Character-class and common-word distance of each document to the closest reference.

    Texts mix languages and labels can be wrong, so all references count. A
    language without a reference isn't judged (distance 0).
    """
    out = np.zeros((len(langs), 2))
    if references and len(langs):
        p, q = _shares(classes), _shares(common)
        both = np.stack([
            np.stack([jensen_shannon_distance(p, a), jensen_shannon_distance(q, b)], 1) for a, b in references.values()
        ])
        out = np.take_along_axis(both, both.sum(2).argmin(0)[None, :, None], 0)[0]
        out[[lang is not None and lang not in references for lang in langs]] = 0
    return out


def base_failed(n_words, n_repeat_words):
    """Too short, or mostly repeated phrases; works on numbers, arrays and columns."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def verdict(n_words, n_repeat_words, far: np.ndarray) -> np.ndarray:
    odd = far.sum(1) > MAX_DISTANCE + CHANCE_DISTANCE / np.sqrt(np.maximum(n_words, 1))
    return ~base_failed(n_words, n_repeat_words) & ~(odd & (n_words >= MIN_COMPARED_WORDS))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics, distances and verdict (``kept``) of every row of ``docs``.

    Null and empty texts have no words and fail the base rules. Repeated rows are
    judged one by one; ties don't arise. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "quality")
    document_statistics(docs).write.parquet(folder)
    stats = spark.read.schema(STATS_SCHEMA).parquet(folder)
    references = language_references(stats)

    def run(batches):
        for batch in small(batches):
            lists = [np.array(batch.column(c).to_pylist(), float).reshape(batch.num_rows, -1) for c in ("classes", "common")]
            far = distances(*lists, batch.column("lang").to_pylist(), references)
            numbers = [batch.column(c).to_numpy() for c in ("n_words", "n_repeat_words")]
            kept = [batch.column(c) for c in batch.schema.names if c not in ("lang", "classes", "common")]
            names = [c for c in batch.schema.names if c not in ("lang", "classes", "common")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(base_failed(*numbers)), pa.array(verdict(*numbers, far)), pa.array(far[:, 0]), pa.array(far[:, 1])],
                [*names, "base_failed", "kept", "class_distance", "word_distance"],
            )

    return stats.mapInArrow(
        run, f"doc_id long, {STATS}, base_failed boolean, kept boolean, class_distance double, word_distance double"
    )


def passes_quality(docs: DataFrame) -> Column:
    """A condition on ``docs`` that holds for the rows whose text and ``lang`` pass all rules.

    It reads the texts once for the references; filtering with it then keeps whole
    rows, whatever their other columns, and needs no shuffle.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "quality")
    document_statistics(docs).write.parquet(folder)
    references = language_references(spark.read.schema(STATS_SCHEMA).parquet(folder))

    @F.pandas_udf("boolean")
    def passes(text: pd.Series, lang: pd.Series) -> pd.Series:
        if not len(text):
            return pd.Series([], dtype=bool)
        n, _, _, _, repeated, classes, common = (np.array(c) for c in zip(*(text_statistics(t or b"") for t in text)))
        return pd.Series(verdict(n, repeated, distances(classes, common, list(lang), references)))

    return passes(F.col("text").cast("binary"), F.col("lang").cast("string"))
