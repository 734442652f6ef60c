"""Ready-to-run jobs of (spark, folder): each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import run_folder
from . import filter_audit, grid_join, languages, licenses, mixing, packing, quality, repeats, simhash, token_files, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to Parquet files and read their digest back."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, "byte_bpe_50k.json", end_id=2)
    return token_files.token_file_digest(spark, path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 ids; one row per piece."""
    pieces = packing.pack_documents(
        table(spark, folder, "documents"), "word_bpe_49k.json", end_id=1, with_ids=False
    )
    return pieces.drop("ids")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule all documents so that small sources weigh more than their size, repeating those that run out."""
    mix = mixing.mix_sources(table(spark, folder, "documents"), temperature=0.7, repeat=True)
    return mix.select("place", "pass", "row.doc_id", "row.source")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every byte covered by a 400-byte string that also starts elsewhere; one digest per document."""
    return repeats.remove_repeats(table(spark, folder, "documents"), length=400, with_text=False).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by length, repetition and its distance from text in its language."""
    return quality.judge_documents(table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link all vectors of equal labels with a cosine of at least 0.98."""
    return grid_join.near_duplicate_vectors(table(spark, folder, "embeddings"), least=0.98)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect licence mentions in every document."""
    return licenses.detect_licenses(table(spark, folder, "documents")).drop("spans")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; two thirds of the labelled ids teach the model, the rest is held out."""
    docs = table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"), learn=fold == 0, calibrate=fold == 2)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a fifth of the ids is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = languages.learn_languages(docs.where(~held_out))
    return languages.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, step by step in each of their 120 orders."""
    return filter_audit.audit_filters(
        filter_audit.count_failures(table(spark, folder, "documents"), table(spark, folder, "labels"))
    )
