"""Defaults and fixed values shared by every job.

The values that decide results (section names, white space, unit words, the
prompt rules) are stated here once, in plain text, so that the operators and
their tests agree on them.
"""

from __future__ import annotations

# Section columns of an annual report, in corpus order.
ALL_SECTIONS = ("section_1", "section_1A", "section_2", "section_7", "section_7A", "section_8")

# Sections that are chunked and searched, in this order: business, management's
# discussion, market risk, financial statements.
TARGET_SECTIONS = ("section_1", "section_7", "section_7A", "section_8")

# White space, as Python's str.isspace() defines it: U+0009-U+000D, U+001C-U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Written as a Java regular-expression character class for Spark's regexp functions.
WS = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Chunking defaults: words per chunk, words shared by neighbouring chunks, and the
# least number of characters a cleaned section needs to be chunked at all.
CHUNK_SIZE = 500
CHUNK_OVERLAP = 50
MIN_SECTION_CHARS = 200

# Retrieval and extraction defaults.
TOP_K = 3
FILING_TYPE = "10-K"
EMBED_BATCH = 100
CONTEXT_SEPARATOR = "\n\n---\n\n"

# Stand-in embedding: word counts hashed into this many buckets.
HASH_BUCKETS = 64

# CIKs are written with this many digits when zero-padded.
CIK_WIDTH = 10

# Unit words that end a money value; they are dropped, not scaled.
UNIT_WORDS = ("million", "billion", "thousand", "mn", "bn")

# Label values that mean "no value" for the audit of hand labels.
BLANK_LABELS = ("", "na", "n/a", "none", "null")

# Default query for a variable that has no spec row.
DEFAULT_QUERY_TEMPLATE = "What is the {variable}?"

# Error text given to a reply that is not a JSON object.
INVALID_REPLY = "invalid_reply"
