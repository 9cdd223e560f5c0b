"""Split a corpus into shards that preserve its source distribution, using proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, row_number, struct, xxhash64

from tallyfolio.llm.documents import document_key, stratum
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.scans import OrderedScan
from tallyfolio.storage.scratch import materialize


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, **extra_cols: Column
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``shard``, a zero-based ``slot`` and ``extra_cols`` for each row of ``docs``.

    Rows are ranked within each source in a seeded random order. Sorting all rows by fractional rank interleaves the
    sources evenly, and that ordering is split into ``n_shards`` ranges whose sizes differ by at most one row. Every
    shard, and every contiguous range of slots in it, therefore has the corpus's source distribution. Both rankings
    run on evenly sized blocks, so no single task processes a whole source or shard, and text is never shuffled.

    A null source is its own stratum, and ties in fractional rank are broken by source. Text only breaks ties between
    duplicate or null ids, so it may be null, empty or long. Duplicate rows each get their own slot. If there are fewer
    rows than shards, some shards are empty. Empty input returns no rows, and other input columns are ignored.
    """
    assigned = _interleave_sources(docs, n_shards, seed, extra_cols)
    return assigned.select(
        "key.doc_id",
        "stratum.source",
        "shard",
        "slot",
        *[f"details.{name}" for name in extra_cols],
    )


def with_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Return ``docs`` with the ``shard`` and ``slot`` columns computed by ``assign_shards``."""
    occurrence = (
        row_number().over(Window.partitionBy("key").orderBy("position")).alias("repeat")
    )
    assignments = _interleave_sources(docs, n_shards, seed, {}).select(
        "key", occurrence, "shard", "slot"
    )
    keyed_docs = docs.drop("shard", "slot").select(
        struct("*").alias("row"), document_key(stratum())
    )
    keyed_docs = keyed_docs.withColumn("position", lit(0)).select(
        "row", "key", occurrence
    )
    return keyed_docs.join(assignments, ["key", "repeat"]).select(
        "row.*", "shard", "slot"
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write ``shard=N`` partitions to a new ``path``. Reading a shard's files in name order gives slot order."""
    ordered = (
        with_shards(docs, n_shards, seed)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    ordered.write.partitionBy("shard").parquet(path)


def _interleave_sources(
    docs: DataFrame, n_shards: int, seed: int, extra_cols: dict[str, Column]
) -> DataFrame:
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    payload = (
        [
            struct(*[col.alias(name) for name, col in extra_cols.items()]).alias(
                "details"
            )
        ]
        if extra_cols
        else []
    )
    doc_keys = materialize(
        docs.select(stratum(), document_key(stratum()), *payload), "shard-keys"
    )
    n_rows = max(doc_keys.count(), 1)

    hashed = doc_keys.withColumn("draw", xxhash64(lit(seed), "key"))
    ranked = (
        OrderedScan.of(hashed, ["stratum"], ["draw", "key"])
        .running_totals(rank=lit(1))
        .rows
    )
    ranked = lookup_join(
        ranked,
        materialize(doc_keys.groupBy("stratum").count(), "strata"),
        ["stratum"],
        "inner",
    )
    fractional_rank = (F.col("rank") - 0.5) / F.col("count")
    interleaved = ranked.select(
        *doc_keys.columns, fractional_rank.alias("fraction"), lit(0).alias("all")
    )
    interleaved = (
        OrderedScan.of(interleaved, ["all"], ["fraction", "stratum"])
        .running_totals(place=lit(1))
        .rows
    )

    assigned = interleaved.withColumn("position", F.col("place") - 1)
    assigned = assigned.withColumn(
        "shard", expr(f"position * {n_shards:d} div {n_rows}").cast("int")
    )
    shard_start = expr(f"(shard * {n_rows}L + {n_shards - 1:d}) div {n_shards:d}")
    return assigned.withColumn("slot", F.col("position") - shard_start)
