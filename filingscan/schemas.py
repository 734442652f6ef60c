"""Declared schemas of every input and stored table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from .config import ALL_SECTIONS


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TICKER_DIRECTORY = _struct(
    ("entry_pos", LongType()),
    ("ticker", StringType()),
    ("cik_str", LongType()),
    ("title", StringType()),
)

ANNUAL_FILINGS = _struct(
    ("source_pos", LongType()),
    ("filename", StringType()),
    ("cik", StringType()),
    ("year", IntegerType()),
    *[(s, StringType()) for s in ALL_SECTIONS],
)

EXTRACTION_REQUESTS = _struct(
    ("request_id", LongType()),
    ("company", StringType()),
    ("year", IntegerType()),
    ("filing_type", StringType()),
    ("requested_at", TimestampType()),
)

VARIABLE_SPECS = _struct(
    ("variable", StringType()),
    ("query", StringType()),
    ("sections", ArrayType(StringType())),
    ("keywords", ArrayType(StringType())),
    ("kind", StringType()),
)

GROUND_TRUTH = _struct(
    ("company", StringType()),
    ("year", IntegerType()),
    ("variable", StringType()),
    ("value", StringType()),
)

MODEL_REPLIES = _struct(
    ("reply_id", LongType()),
    ("company", StringType()),
    ("year", IntegerType()),
    ("variable", StringType()),
    ("model", StringType()),
    ("raw_response", StringType()),
    ("error", StringType()),
    ("received_at", TimestampType()),
)

DOCUMENTS = _struct(
    ("doc_id", LongType()),
    ("text", StringType()),
)

EMBEDDINGS = _struct(
    ("vec_id", LongType()),
    ("embedding", ArrayType(FloatType())),
)

# Chunks of one filing, as stored by the chunk job.
CHUNKS = _struct(
    ("company", StringType()),
    ("year", IntegerType()),
    ("chunk_id", StringType()),
    ("source_pos", LongType()),
    ("section", StringType()),
    ("section_pos", IntegerType()),
    ("chunk_idx", IntegerType()),
    ("text", StringType()),
    ("n_chunks_of_filing", LongType()),
)

# Corpus-keyed chunks, as the streaming chunk job appends them.
CORPUS_CHUNKS = _struct(
    ("source_pos", LongType()),
    ("section", StringType()),
    ("section_pos", IntegerType()),
    ("chunk_idx", IntegerType()),
    ("chunk_id", StringType()),
    ("text", StringType()),
)

# The filing cache: one row per requested key and candidate corpus row.
FILING_CACHE = _struct(
    ("company", StringType()),
    ("year", IntegerType()),
    ("source_pos", LongType()),
    ("cik", StringType()),
    ("filename", StringType()),
    *[(s, StringType()) for s in ALL_SECTIONS],
)

# Vectors by text, as the vector store keeps them for each model.
VECTORS = _struct(("digest", BinaryType()), ("text", StringType()), ("vector", ArrayType(DoubleType())))

# Chunk arrays of one filing, as the whole job keeps them.
CHUNK_ARRAYS = StructType([
    *FILING_CACHE.fields[:3],
    StructField("chunks", ArrayType(_struct(
        ("section", StringType()), ("section_pos", IntegerType()), ("chunk_idx", IntegerType()),
        ("chunk_id", StringType()), ("text", StringType()), ("n_words", IntegerType()),
    ))),
])

# Replies that the whole job has received; ``settings`` tells how the variable was searched for.
ASKED_REPLIES = StructType([*MODEL_REPLIES.fields, StructField("settings", StringType())])

# Keys that the streamed job has been asked for, by run.
ASKED = _struct(("company", StringType()), ("year", IntegerType()), ("run", StringType()))

REJECTS = _struct(
    ("company", StringType()),
    ("year", IntegerType()),
    ("reason", StringType()),
    ("n_requests", LongType()),
)

RESULTS = _struct(
    ("company", StringType()),
    ("year", IntegerType()),
    ("variable", StringType()),
    ("ground_truth", StringType()),
    ("extracted_values", StringType()),
    ("match", BooleanType()),
)

PARSED_REPLY = _struct(
    ("values", ArrayType(StringType())),
    ("context", StringType()),
    ("error", StringType()),
    ("has_values_key", BooleanType()),
    ("used_fallback", BooleanType()),
)

# A figure found for a variable, and the sheet of them that people check.
LABEL_CANDIDATE = _struct(("variable", StringType()), ("value", StringType()), ("n_mentions", LongType()), ("quote", StringType()))
LABEL_SHEET = StructType([*GROUND_TRUTH.fields[:2], *LABEL_CANDIDATE.fields])

VECTOR = ArrayType(DoubleType())
