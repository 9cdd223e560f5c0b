"""Column expressions for documents, and helpers that join per-document decisions back to the documents.

Operators compute decisions on narrow rows of keys, hashes and sizes, so the text is shuffled at most once, in that join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    when,
    xxhash64,
)

from tallyfolio.operators.joins import SIEVE_KEYS, lookup_join, split_by_bloom_filter

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the document ID cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def stratum() -> Column:
    """Wrap the document source in a struct so that joins and grouping on it are null-safe."""
    return struct(col("source").cast("string").alias("source")).alias("stratum")


def document_key(*extra_cols: Column) -> Column:
    """Build the join ``key``: the ID plus a hash of the text and ``extra_cols``, to distinguish duplicate or null IDs."""
    # Match the type of a materialized key so that joins need no cast, which would discard the existing partitioning.
    return (
        struct(doc_id(), xxhash64(text_or_empty(), *extra_cols))
        .cast("struct<doc_id: long, digest: long>")
        .alias("key")
    )


def words(text: Column) -> Column:
    """Split text into whitespace-delimited words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse whitespace to single spaces. Lone spaces, the common case, are not rewritten."""
    return btrim(regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " "), lit(" "))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which matches ``translate`` there and is much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Join ``decisions`` on ``key``, nesting the document columns in a ``row`` struct to avoid name collisions."""
    return lookup_join(
        docs.select(struct("*").alias("row"), key), decisions, ["key"], how
    )


def join_sparse_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Run ``join_decisions`` as a left or anti join, for materialized ``decisions`` that cover only some documents.

    If there are few enough decisions for a Bloom filter, the documents are scanned twice and only possible matches
    are shuffled. The result is the same either way.
    """
    if decisions.count() > SIEVE_KEYS:
        return join_decisions(docs, key, decisions, how)
    candidates, unmatched = split_by_bloom_filter(
        docs.select(struct("*").alias("row"), key), decisions, "key"
    )
    return lookup_join(candidates, decisions, ["key"], how).unionByName(
        unmatched, allowMissingColumns=True
    )
