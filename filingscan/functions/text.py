"""Column expressions for cleaning text and cutting it into word windows.

Everything here is a built-in Spark expression, so it runs in the JVM and
composes with the rest of a plan; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ..config import CHUNK_OVERLAP, CHUNK_SIZE, WS


def ws_trim(col: Column) -> Column:
    """Remove leading and trailing white space (the full Unicode set, not only spaces)."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+$", "")


# The white-space code points of ``WS`` without the space, as parts of a character class.
# Those below U+0100 stand one by one and the others behind a range that holds them all:
# that way, most characters of a text are told apart by two quick tests.
_OTHER_WS = (
    "".join(f"\\x{c:02X}" for c in [*range(0x09, 0x0E), *range(0x1C, 0x20), 0x85, 0xA0])
    + r"[\u1680-\u3000&&[\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]]"
)
# White space that is not a single space already.
_UNEVEN_WS = f" [ {_OTHER_WS}]++|[{_OTHER_WS}][ {_OTHER_WS}]*+"


def clean_text(col: Column) -> Column:
    """Collapse each run of white space to one space and trim; null becomes ''.

    Single spaces, the bulk of all white space, are left as they are.
    """
    return F.trim(F.regexp_replace(F.coalesce(col, F.lit("")), _UNEVEN_WS, " "))


def words(clean_col: Column) -> Column:
    """Words of cleaned text: the pieces between single spaces."""
    return F.split(clean_col, " ")


def word_count(clean_col: Column) -> Column:
    """Number of words of cleaned text; 0 for ''."""
    return F.when(clean_col == "", F.lit(0)).otherwise(F.size(words(clean_col)))


def check_chunking(size: int, overlap: int) -> None:
    if not (0 <= overlap < size):
        raise ValueError(f"chunking needs 0 <= overlap < size, got size={size}, overlap={overlap}")


def chunk_windows(clean_col: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """Word windows of cleaned text as ``array<struct<chunk_idx, text, n_words>>``.

    With ``n`` words and stride ``t = size - overlap``: text of at most ``size``
    words is one chunk, the text itself; longer text gets a window starting at
    every multiple of ``t`` below ``n``. The last window may lie inside the one
    before it (950 words give 500, 500 and 50).
    """
    check_chunking(size, overlap)
    bound = F.struct(clean_col.alias("text"), words(clean_col).alias("ws"))
    return let(bound, lambda b: chunk_windows_of(b["text"], b["ws"], size, overlap))


def chunk_counts(n_words: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """Number of windows ``chunk_windows`` gives for ``n_words`` words."""
    check_chunking(size, overlap)
    stride = size - overlap
    return F.when(n_words <= size, F.lit(1)).otherwise(F.ceil(n_words / F.lit(stride)))


def chunk_word_total(n_words: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """Sum of the window sizes for ``n_words`` words, overlapping words counted twice.

    Window ``i`` starts at ``i * t`` and holds ``min(size, n - i * t)`` words. The
    first ``f`` windows are full; the rest hold ``n - i * t`` words each, an
    arithmetic series summed in closed form.
    """
    check_chunking(size, overlap)
    stride = size - overlap
    n = n_words.cast("long")
    m = chunk_counts(n_words, size, overlap).cast("long")
    f = F.least(F.floor((n - size) / F.lit(stride)).cast("long") + 1, m)
    tail = m - f
    tail_words = tail * n - F.lit(stride) * (((f + m - 1) * tail) / 2).cast("long")
    return F.when(n <= size, n).otherwise(f * size + tail_words)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Expressions inside a higher-order function are evaluated once per element;
    binding a shared value first (for example a word array) keeps them from
    being recomputed for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def chunk_windows_of(text: Column, ws: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """``chunk_windows`` for a cleaned text whose word array ``ws`` is already bound."""
    check_chunking(size, overlap)
    stride = size - overlap
    n = F.size(ws)
    last_start = F.when(n <= size, F.lit(0)).otherwise(n - 1)
    starts = F.sequence(F.lit(0), last_start, F.lit(stride))
    return F.transform(
        starts,
        lambda start, i: F.struct(
            i.alias("chunk_idx"),
            F.when(n <= size, text).otherwise(F.array_join(F.slice(ws, start + 1, size), " ")).alias("text"),
            F.least(F.lit(size), n - start).alias("n_words"),
        ),
    )
