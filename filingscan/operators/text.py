"""Section and chunk operators: unpivot, clean, filter and cut into word windows.

Each corpus row is cut on its own, so the whole chain is a sequence of
projections and generators with no shuffle; it scales with the number of
input splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ..config import CHUNK_OVERLAP, CHUNK_SIZE, MIN_SECTION_CHARS, TARGET_SECTIONS
from ..functions.text import (
    check_chunking,
    chunk_counts,
    chunk_windows,
    chunk_windows_of,
    chunk_word_total,
    clean_text,
    let,
    word_count,
    words,
)

KEYS = ("source_pos",)


def section_array(df: DataFrame, targets: Sequence[str], clean: bool) -> Column:
    """Target sections of a row as ``array<struct<section, section_pos, text>>``."""
    present = set(df.columns)
    items = []
    for pos, name in enumerate(targets):
        raw = F.col(name) if name in present else F.lit(None).cast("string")
        text = clean_text(raw) if clean else raw
        items.append(
            F.struct(F.lit(name).alias("section"), F.lit(pos).alias("section_pos"), text.alias("text"))
        )
    return F.array(*items)


def unpivot_sections(
    corpus: DataFrame,
    targets: Sequence[str] = TARGET_SECTIONS,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """One row per corpus row and target section, in target order; a missing column is null."""
    return corpus.select(*keys, F.inline_outer(section_array(corpus, targets, clean=False)))


def clean_sections(sections: DataFrame) -> DataFrame:
    """Collapse white space runs to one space and trim; null becomes ''. Adds ``n_chars``."""
    text = clean_text(F.col("text"))
    return sections.withColumn("text", text).withColumn("n_chars", F.length("text"))


def drop_short_sections(sections: DataFrame, min_chars: int = MIN_SECTION_CHARS) -> DataFrame:
    """Keep cleaned sections with at least ``min_chars`` code points."""
    return sections.where(F.col("n_chars") >= F.lit(max(min_chars, 1)))


def chunk_words(
    sections: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
) -> DataFrame:
    """Cut each cleaned section into word windows: one row per window.

    Adds ``chunk_idx`` (from 0 per section) and ``n_words``; ``text`` becomes the
    window's text.
    """
    check_chunking(size, overlap)
    others = [c for c in sections.columns if c not in ("text", "n_chars")]
    windows = sections.select(*others, F.inline_outer(chunk_windows(F.col("text"), size, overlap)))
    return windows.where(F.col("chunk_idx").isNotNull())


def kept_sections(
    corpus: DataFrame,
    targets: Sequence[str] = TARGET_SECTIONS,
    min_chars: int = MIN_SECTION_CHARS,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Cleaned target sections long enough to chunk, with ``n_chars``."""
    # Cleaning inside the generator keeps the length filter from repeating it. The outer
    # form does too: Spark would test the array for being empty by building it once more.
    sections = corpus.select(*keys, F.inline_outer(section_array(corpus, targets, clean=True)))
    return drop_short_sections(sections.withColumn("n_chars", F.length("text")), min_chars)


def chunk_filings(
    corpus: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    min_chars: int = MIN_SECTION_CHARS,
    targets: Sequence[str] = TARGET_SECTIONS,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Chunk every corpus row and name each chunk ``<section>_<chunk_idx>``."""
    chunks = chunk_words(kept_sections(corpus, targets, min_chars, keys), size, overlap)
    return chunks.select(
        *keys,
        "section",
        "section_pos",
        "chunk_idx",
        F.concat_ws("_", "section", F.col("chunk_idx").cast("string")).alias("chunk_id"),
        "text",
    )


def filing_chunk_array(
    corpus: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    min_chars: int = MIN_SECTION_CHARS,
    targets: Sequence[str] = TARGET_SECTIONS,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """All chunks of each corpus row as one array, in section and chunk order.

    Columns: ``keys`` and ``chunks array<struct<section, section_pos, chunk_idx,
    chunk_id, text, n_words>>``; a row without a kept section has an empty
    array (consumers drop it after exploding, so the array is built once). Keeping a
    filing's chunks together lets per-filing retrieval run without a shuffle.
    """
    check_chunking(size, overlap)
    secs = F.filter(section_array(corpus, targets, clean=True), lambda s: F.length(s["text"]) >= max(min_chars, 1))

    def section_chunks(s: Column) -> Column:
        bound = F.struct(s.alias("s"), words(s["text"]).alias("ws"))
        return let(
            bound,
            lambda b: F.transform(
                chunk_windows_of(b["s"]["text"], b["ws"], size, overlap),
                lambda c: F.struct(
                    b["s"]["section"].alias("section"),
                    b["s"]["section_pos"].alias("section_pos"),
                    c["chunk_idx"].alias("chunk_idx"),
                    F.concat_ws("_", b["s"]["section"], c["chunk_idx"].cast("string")).alias("chunk_id"),
                    c["text"].alias("text"),
                    c["n_words"].alias("n_words"),
                ),
            ),
        )

    chunks = F.flatten(F.transform(secs, section_chunks))
    return corpus.select(*keys, chunks.alias("chunks"))


def chunk_documents(
    documents: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    min_chars: int = MIN_SECTION_CHARS,
) -> DataFrame:
    """Clean and chunk free documents with the rules used for filing sections."""
    text = clean_text(F.col("text"))
    kept = documents.select("doc_id", text.alias("text")).where(F.length("text") >= F.lit(max(min_chars, 1)))
    return chunk_words(kept, size, overlap).select("doc_id", "chunk_idx", "text", "n_words")


def chunk_stats(
    corpus: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    min_chars: int = MIN_SECTION_CHARS,
    targets: Sequence[str] = TARGET_SECTIONS,
) -> DataFrame:
    """Words and chunks of every kept section, without building the chunk texts."""
    kept = kept_sections(corpus, targets, min_chars)
    n = word_count(F.col("text"))
    return kept.select(
        "source_pos",
        "section",
        n.cast("long").alias("n_words"),
        chunk_counts(n, size, overlap).cast("long").alias("n_chunks"),
        chunk_word_total(n, size, overlap).cast("long").alias("chunk_words_total"),
    )


def chunk_coverage_audit(
    corpus: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    min_chars: int = MIN_SECTION_CHARS,
    targets: Sequence[str] = TARGET_SECTIONS,
) -> DataFrame:
    """Check that each kept section's chunks cover all its words, in order.

    Each chunk must equal the words of its own window (start ``chunk_idx * t``),
    windows must start at 0, leave no gap and reach the last word.
    """
    check_chunking(size, overlap)
    stride = size - overlap
    kept = kept_sections(corpus, targets, min_chars)
    bound = F.struct(F.col("text").alias("text"), words(F.col("text")).alias("ws"))

    def audit(b: Column) -> Column:
        ws = b["ws"]
        n = F.size(ws)
        # Bind the windows and their word lists once; lambdas re-evaluate shared
        # sub-expressions for every element otherwise.
        windows = F.transform(
            chunk_windows_of(b["text"], ws, size, overlap),
            lambda c: F.struct(c["chunk_idx"].alias("chunk_idx"), c["text"].alias("text"), F.split(c["text"], " ").alias("w")),
        )
        return let(F.struct(windows.alias("cs"), ws.alias("ws"), n.alias("n")), check)

    def check(a: Column) -> Column:
        cs, ws, n = a["cs"], a["ws"], a["n"]
        texts_ok = F.forall(
            cs,
            lambda c: F.array_join(F.slice(ws, c["chunk_idx"] * stride + 1, F.size(c["w"])), " ") == c["text"],
        )
        ends = F.transform(cs, lambda c: c["chunk_idx"] * stride + F.size(c["w"]))
        no_gap = F.forall(
            F.sequence(F.lit(1), F.greatest(F.size(cs) - 1, F.lit(1))),
            lambda i: (F.size(cs) == 1) | (i * stride <= F.element_at(ends, i)),
        )
        covered = texts_ok & no_gap & (F.array_max(ends) >= n)
        first_ok = F.element_at(F.element_at(cs, 1)["w"], 1) == F.element_at(ws, 1)
        max_words = F.array_max(F.transform(cs, lambda c: F.size(c["w"])))
        return F.struct(covered.alias("covered"), first_ok.alias("first_words_ok"), max_words.alias("max_chunk_words"))

    return kept.select("source_pos", "section", let(bound, audit).alias("a")).select(
        "source_pos", "section", "a.covered", "a.first_words_ok",
        F.col("a.max_chunk_words").cast("int").alias("max_chunk_words"),
    )


DEFAULT_GRID = ((250, 25), (500, 50), (1000, 100), (500, 0))


def chunking_sweep(
    corpus: DataFrame,
    grid: Sequence[tuple[int, int]] = DEFAULT_GRID,
    min_chars: int = MIN_SECTION_CHARS,
    targets: Sequence[str] = TARGET_SECTIONS,
) -> DataFrame:
    """Chunk counts and sizes for each (size, overlap) pair, in one pass over the corpus.

    Counts follow from each section's word count in closed form, so the texts
    are read once and no chunk is built.
    """
    for size, overlap in grid:
        check_chunking(size, overlap)
    kept = kept_sections(corpus, targets, min_chars)
    n = F.col("n_words")
    per_section = kept.select(word_count(F.col("text")).alias("n_words"))
    aggs = [F.count(F.lit(1)).alias("n_sections")]
    for i, (size, overlap) in enumerate(grid):
        aggs.append(F.sum(chunk_counts(n, size, overlap)).cast("long").alias(f"c{i}"))
        aggs.append(F.sum(chunk_word_total(n, size, overlap)).cast("long").alias(f"w{i}"))
    totals = per_section.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(size).alias("size"),
                F.lit(overlap).alias("overlap"),
                F.coalesce(F.col(f"c{i}"), F.lit(0).cast("long")).alias("n_chunks"),
                F.col("n_sections").alias("n_sections"),
                F.coalesce(F.col(f"w{i}"), F.lit(0).cast("long")).alias("chunk_words"),
            )
            for i, (size, overlap) in enumerate(grid)
        ]
    )
    return totals.select(F.inline(rows)).withColumn(
        "mean_words", F.expr("try_divide(cast(chunk_words as double), n_chunks)")
    )
