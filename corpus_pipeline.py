"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. Every stage except the
last preserves the document columns, including extra columns of any name; the last stage ignores extra columns.
All stages accept nulls in any column, process long texts without truncation, and return no rows for empty input.
Duplicate rows are treated identically until near-duplicate removal reduces them to one.
"""

from __future__ import annotations

import argparse
import zlib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct, when

from tallyfolio.llm import quality, recipe
from tallyfolio.llm.line_dedup import MIN_CHARS, MIN_DOCUMENTS, dedup_lines
from tallyfolio.llm.mixing import cyclic_weights, mix_sources
from tallyfolio.llm.packing import assemble_sequences, pack_pieces
from tallyfolio.llm.simhash import drop_near_duplicates
from tallyfolio.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tallyfolio.session import build_session
from tallyfolio.storage.files import fingerprint, list_names, read_text, write_text
from tallyfolio.storage.scratch import create_scratch_folder


def filter_by_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger: DataFrame | None = None
) -> DataFrame:
    """Drop documents whose ``ledger`` metrics fail the current quality policy, including null and empty texts."""
    return quality.filter_by_ledger(
        docs, quality.build_ledger(docs) if ledger is None else ledger
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each shared line in the document with the largest id.

    All rows are retained, even if their text becomes empty, and ``n_chars`` is updated to match.
    """
    input_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("original")
    )
    updated_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        new_length = when(
            col("n_dropped") > 0, length("text").cast(docs.schema["n_chars"].dataType)
        )
        updated_row = updated_row.withField(
            "n_chars", new_length.otherwise(col("original.n_chars"))
        )
    return dedup_lines(input_df).select(updated_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per group of exact or near duplicates. Texts with no words form one group."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source, including null, reaches its target share.

    Repeated documents keep their id. Documents of equal size are sampled in a seeded order; null texts count as empty.
    """
    return mix_sources(
        docs,
        cyclic_weights(docs, recipe.SOURCE_WEIGHTS),
        recipe.MIX_BUDGET,
        recipe.MAX_EPOCHS,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates and null texts, and return the pieces with their ids and positions.

    Pieces are packed in a seeded order, with each copy of a repeated document ordered independently.
    """
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(recipe.TOKENIZER_FILENAME),
        recipe.WINDOW,
        recipe.EOS_TOKEN_ID,
    )
    pieces = pieces.withColumn("ids_crc32", crc32("token_ids"))
    return pack_pieces(pieces, recipe.WINDOW, expected_pieces=docs.count())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir`` and return the packed pieces.

    Each stage's output is checkpointed as Parquet in ``output/STAGE/attempt-N`` and read back. A rerun with the same
    ``output`` resumes after the last completed stage, unless the documents, recipe or tokenizer have changed.
    ``output/quality_ledger`` stores each document's metrics and failed rules so other policies can be evaluated.
    ``output`` defaults to a scratch directory. Empty input produces empty output at every stage.
    """
    *_, pieces = (
        _ResultTables(spark, sf_dir, output or create_scratch_folder(spark, "corpus"))
        .of_stages()
        .values()
    )
    return pieces


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn documents into padded training sequences, and print how many rows each stage left."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for all stages; an unchanged run resumes there",
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    result_tables = _ResultTables(spark, options.input, options.output)
    results = result_tables.of_stages()
    results["sequences"] = result_tables.once(
        "sequences", assemble_sequences, results["packing"], recipe.WINDOW
    )
    for name, df in results.items():
        print(f"{name}\t{df.count()}")


class _ResultTables:
    """Checkpointed tables in ``output``. Each records its lineage: the input, the settings and the upstream tables."""

    def __init__(self, spark: SparkSession, sf_dir: str, output: str) -> None:
        self.spark = spark
        self.sf_dir = sf_dir
        self.output = output
        self.documents = f"{sf_dir}/documents.parquet"
        settings = [value for name, value in vars(recipe).items() if name.isupper()]
        settings += [quality.RULES, quality.CURRENT_POLICY, MIN_CHARS, MIN_DOCUMENTS]
        tokenizer_checksum = zlib.crc32(
            Path(resolve_tokenizer_path(recipe.TOKENIZER_FILENAME)).read_bytes()
        )
        self._made_from = fingerprint(
            spark, [self.documents], tokenizer_checksum, *settings
        )

    def of_stages(self) -> dict[str, DataFrame]:
        """Run or resume every stage and return the input documents and each stage's output, keyed by name."""
        docs = self.spark.read.parquet(self.documents)
        results = {"documents": docs}
        ledger = self.once("quality_ledger", quality.build_ledger, docs)
        for name, stage in STAGES:
            extra_inputs = [ledger] if stage is filter_by_quality else []
            docs = results[name] = self.once(
                name, stage, self.spark, docs, self.sf_dir, *extra_inputs
            )
        return results

    def once(
        self, name: str, compute: Callable[..., DataFrame], *arguments: object
    ) -> DataFrame:
        """Reuse the table's latest attempt if it is complete and its lineage matches; otherwise write a new one."""
        table_dir = f"{self.output}/{name}"
        attempt = len(list_names(self.spark, table_dir))
        if (
            read_text(self.spark, f"{table_dir}/attempt-{attempt}/_MADE_FROM")
            != self._made_from
        ):
            attempt += 1
            compute(*arguments).write.parquet(f"{table_dir}/attempt-{attempt}")
            write_text(
                self.spark, f"{table_dir}/attempt-{attempt}/_MADE_FROM", self._made_from
            )
        self._made_from += f" {name}-{attempt}"
        return self.spark.read.parquet(f"{table_dir}/attempt-{attempt}")
