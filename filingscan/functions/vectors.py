"""Vector expressions: the stand-in word-count embedding and cosine similarity.

The stand-in embedding of a text has ``HASH_BUCKETS`` counts: each white-space
separated word, lower-cased, adds one at index (first 8 hex digits of the MD5
of its UTF-8 bytes, read as an unsigned integer) mod ``HASH_BUCKETS``.

For chunk texts the vector is never built. A chunk keeps its bucket list and
the squared norm of its counts; the dot product with a query vector is the sum
of the query's counts at the chunk's buckets. Integer counts make all of this
exact in double precision, so it equals the dense formula.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ..config import HASH_BUCKETS, WS
from .text import let


def text_words(col: Column) -> Column:
    """Lower-cased white-space separated words of any text; empty pieces dropped."""
    return F.filter(F.split(F.lower(col), f"{WS}+"), lambda w: w != "")


def clean_words(lowered: Column) -> Column:
    """Words of already cleaned (single spaces, no ends) and lower-cased text; none for ''."""
    return F.when(lowered == "", F.array().cast("array<string>")).otherwise(F.split(lowered, " "))


def word_bucket(word: Column, buckets: int = HASH_BUCKETS) -> Column:
    """Bucket of a word: the first 8 hex digits of its MD5, as an unsigned integer, mod ``buckets``.

    For 64 buckets only the low six bits of that integer matter, and they lie in
    its last two hex digits (the 7th and 8th of the digest), so only those are read.
    """
    if buckets == 64:
        return (F.conv(F.substring(F.md5(word), 7, 2), 16, 10).cast("int") % 64).cast("int")
    return F.pmod(F.conv(F.substring(F.md5(word), 1, 8), 16, 10).cast("long"), F.lit(buckets)).cast("int")


def bucket_list(words_col: Column, buckets: int = HASH_BUCKETS) -> Column:
    """The bucket of every word, in word order."""
    return F.transform(words_col, lambda w: word_bucket(w, buckets))


def bucket_runs(buckets_col: Column) -> Column:
    """Counts of a bucket list as ``array<struct<b, n>>``, one entry per bucket present.

    The sorted list is joined to one text, in which a regular expression finds the runs
    of equal numbers. That way no lambda is called for each word, only for each run. At
    most ``HASH_BUCKETS`` entries remain, so dot products and norms over them are short.
    """
    listed = F.concat(F.array_join(F.sort_array(buckets_col).cast("array<string>"), " "), F.lit(" "))

    def run(found: Column) -> Column:
        bucket = F.substring_index(found, " ", 1)
        n = F.octet_length(found) / (F.octet_length(bucket) + 1)
        return F.struct(bucket.cast("int").alias("b"), n.cast("int").alias("n"))

    return F.transform(F.regexp_extract_all(listed, F.lit(r"(\d+ )\1*+"), F.lit(0)), run)


# 64 letters that follow each other, one for each bucket; every byte stands for its low six bits.
_FIRST_LETTER = ord("0")
_BYTES = "".join(map(chr, range(256)))
_LETTERS = "".join(chr(_FIRST_LETTER + byte % 64) for byte in range(256))


def text_runs(lowered: Column, buckets: int = HASH_BUCKETS) -> Column:
    """``bucket_runs`` of the words of a cleaned and lower-cased text.

    For 64 buckets a word is a single letter until it is counted. The hash is then the only
    step done word by word; turning hashes into buckets takes a few calls for each text.
    """
    found = clean_words(lowered)
    if buckets != 64:
        return bucket_runs(bucket_list(found, buckets))
    hashes = F.array_join(F.transform(found, lambda w: F.substring(F.md5(w), 7, 2)), "")
    letters = F.translate(F.decode(F.unhex(hashes), "ISO-8859-1"), _BYTES, _LETTERS)
    listed = F.array_join(F.sort_array(F.split(letters, "")), "")
    return F.transform(
        F.regexp_extract_all(listed, F.lit(r"(.)\1*+"), F.lit(0)),
        lambda run: F.struct((F.ascii(run) - _FIRST_LETTER).alias("b"), F.octet_length(run).alias("n")),
    )


def runs_norm2(runs: Column) -> Column:
    """Squared norm of the count vector given by ``bucket_runs``."""
    return F.aggregate(runs, F.lit(0).cast("long"), lambda acc, r: acc + (r["n"] * r["n"]).cast("long")).cast("double")


def runs_dot(runs: Column, dense: Column) -> Column:
    """Dot product of the count vector given by ``bucket_runs`` with a dense vector."""
    return F.aggregate(runs, F.lit(0.0), lambda acc, r: acc + r["n"] * F.element_at(dense, r["b"] + 1))


def count_vector(buckets_col: Column, buckets: int = HASH_BUCKETS) -> Column:
    """Dense count vector (``array<double>``) of a bucket list."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(buckets - 1)),
        lambda i: F.size(F.filter(buckets_col, lambda b: b == i)).cast("double"),
    )


def hashed_vector(text_col: Column, buckets: int = HASH_BUCKETS) -> Column:
    """Stand-in embedding of any text as a dense ``array<double>``."""
    return let(bucket_list(text_words(text_col), buckets), lambda found: count_vector(found, buckets))


def norm2(vec: Column) -> Column:
    """Squared norm of a vector, in double precision."""
    return F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two vectors of equal length, widened to double first."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def cosine(dot_col: Column, norm2_a: Column, norm2_b: Column) -> Column:
    """``dot / (|a| * |b|)``, and 0 when either norm is 0; never null or NaN."""
    return F.when((norm2_a == 0) | (norm2_b == 0), F.lit(0.0)).otherwise(
        dot_col / (F.sqrt(norm2_a) * F.sqrt(norm2_b))
    )
