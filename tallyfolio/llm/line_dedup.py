"""Deduplicate lines across documents, batch by batch, using the run store in ``line_runs``.

A line's key is the line trimmed of whitespace and ASCII-lowercased. Keys are compared by a 128-bit hash. The first
batch containing a key determines its owner, the only document that keeps the line when it is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
)

from tallyfolio.llm.documents import (
    WHITE_SPACE,
    document_key,
    lower_ascii,
    text_or_empty,
    join_sparse_decisions,
)
from tallyfolio.llm.line_runs import LineRunStore
from tallyfolio.operators.joins import lookup_join
from tallyfolio.session import get_shuffle_partitions
from tallyfolio.storage.scratch import materialize, create_scratch_folder

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 3,
) -> DataFrame:
    """Remove duplicate lines from ``docs``, and add ``n_lines`` (the count before removal) and ``n_dropped``.

    A line whose key has at least ``min_chars`` code points and occurs in ``min_documents`` or more documents is
    removed from all of them except the one with the largest ``doc_id``. The corpus is loaded into a new run store in
    ``batches`` ID ranges, in descending order; the number of batches does not affect the result.

    Null or empty text counts as one empty line and is left unchanged; text with all lines removed becomes empty. Long
    texts and lines are not truncated. Rows with the same ID, including null, count as one document, but lines are
    removed from each row based on its own text. Null IDs sort lowest. Empty input returns no rows. Extra columns pass
    through, except that existing ``n_lines`` and ``n_dropped`` columns are replaced.
    """
    spark = docs.sparkSession
    lines = _hash_lines(docs, min_chars)
    run_store = LineRunStore(
        spark, create_scratch_folder(spark, "line-runs"), get_shuffle_partitions(spark)
    )
    doc_id = col("key.doc_id")
    quantiles = [i / batches for i in range(batches)]
    bounds = set((lines.agg(percentile_approx(doc_id, quantiles)).first()[0] or [])[1:])
    batch_col = sum((when(doc_id > bound, 0).otherwise(1) for bound in bounds), lit(0))
    for batch_id in range(len(bounds) + 1):
        run_store.add(
            batch_id,
            _count_documents_per_line(lines.filter(batch_col == batch_id)),
            min_documents,
        )
    return _remove_duplicate_lines(docs, lines, run_store.read(), min_documents)


def dedup_batch(
    docs: DataFrame,
    run_store: LineRunStore,
    batch_id: int,
    min_chars: int = MIN_CHARS,
    min_documents: int = 2,
) -> DataFrame:
    """Add an incremental batch to a persistent ``run_store``, and return it deduplicated as in ``dedup_lines``.

    A line is kept in the document with the largest ID in the first batch that contained it. Document counts cover this
    and all earlier batches, so use the same ``min_documents`` for each. With the default of 2, the line is removed from
    every later document. Only the new batch is shuffled, and rerunning the latest batch is idempotent.
    """
    lines = _hash_lines(docs, min_chars)
    run_store.add(batch_id, _count_documents_per_line(lines), min_documents)
    return _remove_duplicate_lines(docs, lines, run_store.look_up(lines), min_documents)


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(document_key(), text_or_empty().alias("text"))
    lines = lines.select(
        "key", posexplode(_split_lines(col("text"))).alias("place", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        length("line") >= min_chars
    )
    line_hash = unhex(md5(lower_ascii(col("line")))).alias("line_hash")
    return materialize(lines.select("key", "place", line_hash), "lines")


def _count_documents_per_line(lines: DataFrame) -> DataFrame:
    line_doc_pairs = lines.select("line_hash", "key.doc_id").distinct()
    return line_doc_pairs.groupBy("line_hash").agg(
        F.max("doc_id").alias("owner"), count("*").alias("holders")
    )


def _remove_duplicate_lines(
    docs: DataFrame, lines: DataFrame, line_counts: DataFrame, min_documents: int
) -> DataFrame:
    duplicates = materialize(
        line_counts.filter(col("holders") >= min_documents).drop("holders"),
        "shared-lines",
    )
    dropped = lookup_join(
        lines,
        duplicates,
        ["line_hash"],
        "left_semi",
        ~col("key.doc_id").eqNullSafe(col("owner")),
    )
    dropped = materialize(
        dropped.groupBy("key").agg(collect_set("place").alias("dropped")),
        "dropped-lines",
    )

    rows = join_sparse_decisions(
        docs.drop("n_lines", "n_dropped"), document_key(), dropped, "left"
    )
    rows = rows.withColumn("lines", _split_lines(coalesce("row.text", lit(""))))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    rows = rows.select(
        col("row").withField("text", coalesce(deduped_text, "row.text")).alias("row"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )
    return rows.select("row.*", "n_lines", "n_dropped")


def _split_lines(text: Column) -> Column:
    return split(text, "\n")
