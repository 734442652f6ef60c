"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on all rows that the one before
it kept. ``run`` writes every stage's result and reads it again for the next, so a
lost executor never costs more than its share of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingscan.llm import mixing, packing, quality, repeats, simhash
from filingscan.session import run_folder


# Passages of this many words that occur more than once are cut. With its space a word
# has at least so many bytes, on average over a passage of that length.
PASSAGE_WORDS = 50
WORD_BYTES = 5
# Below 1, small sources get more than their share of the corpus.
MIX_TEMPERATURE = 0.7


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike text in their language.

    Null and empty texts have no words and go. Equal rows share their fate, very long
    texts are judged whole, and other columns stay as they are.
    """
    return docs.where(quality.passes_quality(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that of the smallest ``doc_id``.

    Null and empty texts are one group. Of rows that share an id one stays; rows without
    an id all do. Very long texts are compared whole; other columns stay as they are.
    """
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of ``PASSAGE_WORDS`` words or more that occur more than once out of the texts.

    All rows stay, also those left without text; a null text becomes empty. Equal rows
    repeat each other, and so do the parts of one text, however long it is.
    """
    return repeats.without_repeats(docs, length=PASSAGE_WORDS * WORD_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order the documents so that small sources weigh more than their size, in every stretch and so in every file.

    A source's weight is its share of the corpus to the power of ``MIX_TEMPERATURE``.
    Every row comes at least once; sources that run out start again, so the weights hold
    to the end. Rows without a source are a source of their own, rows without text count
    as empty.
    """
    return mixing.in_mixed_order(docs, temperature=MIX_TEMPERATURE, repeat=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' ids into sequences of at most 2048.

    A null or empty text is a single end id. Long texts are cut into pieces and equal
    rows are packed one by one; other columns are left out.
    """
    return packing.pack_documents(docs, "word_bpe_49k.json", end_id=1)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed pieces.

    An empty table gives no pieces; columns that no stage knows are carried up to the packing.
    """
    work = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
