"""Queries that run each corpus operator on its full input table with the settings in ``recipe``.

The results are meant for auditing a run, so texts and token ids are summarized as counts and checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    expr,
    format_string,
    inline,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from tallyfolio.llm import quality, recipe
from tallyfolio.llm.documents import doc_id, normalize_whitespace, text_or_empty
from tallyfolio.llm.language_model import score_documents
from tallyfolio.llm.line_dedup import dedup_lines
from tallyfolio.llm.main_text import extract_main_text
from tallyfolio.llm.mixing import cyclic_weights, plan_mix
from tallyfolio.llm.neighbours import VectorIndex
from tallyfolio.llm.packing import pack_pieces
from tallyfolio.llm.periodic_runs import collapse_runs, most_repeated_run
from tallyfolio.llm.sharding import assign_shards
from tallyfolio.llm.simhash import near_duplicate_groups
from tallyfolio.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tallyfolio.llm.url_filter import classify_pages


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and whether it passes the current quality policy."""
    ledger = quality.apply_policy(
        quality.build_ledger(_table(spark, data_dir, "documents"))
    )
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs = _table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(recipe.TOKENIZER_FILENAME, tokenizer_dir),
        recipe.WINDOW,
        recipe.EOS_TOKEN_ID,
    )
    pieces = pieces.select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces, recipe.WINDOW, expected_pieces=docs.count())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = _table(spark, data_dir, "documents")
    return plan_mix(
        docs,
        cyclic_weights(docs, recipe.SOURCE_WEIGHTS),
        recipe.MIX_BUDGET,
        recipe.MAX_EPOCHS,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _table(spark, data_dir, "documents"),
        recipe.SHINGLE_WORDS,
        recipe.MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Shards are balanced by row count, so an id has no stable shard when they grow and ``grown_shard`` is null.
    """
    assignments = assign_shards(
        _table(spark, data_dir, "documents"),
        recipe.NUM_SHARDS,
        size=octet_length(text_or_empty()).cast("long") + 1,
        text_crc32=crc32(text_or_empty()),
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cosine nearest neighbours, excluding self, of vectors whose id is a multiple of ``QUERY_ID_STEP``."""
    index = VectorIndex.build(_table(spark, data_dir, "embeddings"))
    return index.search(
        index.vectors.filter(col("vec_id") % recipe.QUERY_ID_STEP == 0),
        recipe.NUM_NEIGHBOURS,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, either by a matching rule or through an alias."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in recipe.URL_RULES])
    rules = (
        spark.range(0, 1, 1, 1)
        .select(inline(rule_array))
        .toDF("action", "host", "path")
    )
    return classify_pages(_table(spark, data_dir, "pages"), rules).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained without the held-out fold."""
    held_out = (crc32(doc_id().cast("string")) % recipe.NUM_FOLDS).eqNullSafe(
        recipe.HELD_OUT_FOLD
    )
    scores = score_documents(
        _table(spark, data_dir, "documents"), ~held_out
    ).withColumn("held_out", ~col("training"))
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scores.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of lines dropped as cross-document duplicates and its remaining text's checksum."""
    deduped = dedup_lines(_table(spark, data_dir, "documents").select(doc_id(), "text"))
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as plain text, with its length."""
    articles = extract_main_text(
        _table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and checksums of its runs and collapsed text."""
    collapsed = collapse_runs(docs.select(doc_id(), "text")).withColumn(
        "strongest", most_repeated_run(col("runs"))
    )
    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return collapsed.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2(normalize_whitespace(text_or_empty()), 256).alias("collapsed_sha256"),
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
