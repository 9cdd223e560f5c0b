"""Skew-tolerant joins and Bloom filter helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bitmap_construct_agg,
    broadcast,
    ceil,
    col,
    conv,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    substr,
    when,
    xxhash64,
)

from tallyfolio.session import get_shuffle_partitions

# Approximate number of rows on each side of a block join tile.
JOIN_BLOCK_SIZE = 128

# A Bloom filter uses at most this many Spark bitmaps, 16 MB in total. Above SIEVE_KEYS keys, false positives exceed 20%.
_SIEVE_BITMAPS, _BITMAP_BITS = 4096, 32_768
SIEVE_KEYS = 30_000_000

# The same 16 MB stored as blocks of 64-bit words, so each row can probe the filter without copying a whole bitmap.
_MARK_BLOCKS, _BLOCK_WORDS = 131_072, 16


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to ``lookup`` on ``keys`` of matching types, and on an optional ``where`` condition.

    No join hint is used. Spark broadcasts the lookup table if it is small enough, and otherwise splits the skewed
    partitions. However, it skips skew handling if the lookup table was just grouped by the keys, or if the result
    is grouped by them next, because it prefers to reuse that partitioning. Adding a hash of the keys as an extra
    join key gives the join its own partitioning, which keeps skew handling enabled.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    key_conditions = [xxhash64(*keys) == xxhash64(*key_aliases.values())]
    key_conditions += [
        expr(f"`{key}` = `{alias}`") for key, alias in key_aliases.items()
    ]
    condition = key_conditions if where is None else [*key_conditions, where]
    return facts.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def split_by_bloom_filter(
    wide_rows: DataFrame, filter_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``wide_rows``, without shuffling them, into possible matches and definite non-matches on ``key``.

    ``filter_keys`` may be too large to broadcast, but a bitset of its key hashes has a bounded size. The false
    positive rate is about 1% per million keys, so the caller must still apply an exact filter.
    """
    bitmap_index = pmod(xxhash64(key), lit(_SIEVE_BITMAPS))
    bit_index = pmod(F.hash(key), lit(_BITMAP_BITS))
    bitmaps = filter_keys.groupBy(bitmap_index.alias("_bitmap")).agg(
        bitmap_construct_agg(bit_index).alias("_bits")
    )
    rows = wide_rows.withColumn("_bitmap", bitmap_index).join(
        broadcast(bitmaps), "_bitmap", "left"
    )
    byte = conv(
        F.hex(substr("_bits", shiftright(bit_index, 3) + 1, lit(1))), 16, 10
    ).cast("int")
    is_set = bit_get(byte, bit_index % 8).eqNullSafe(1)
    return rows.filter(is_set).drop("_bitmap", "_bits"), rows.filter(~is_set).drop(
        "_bitmap", "_bits"
    )


def with_bloom_filter_flag(
    rows: DataFrame, filter_keys: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true if a row's ``keys`` may be in ``filter_keys``. Key types must match.

    This is a variant of ``split_by_bloom_filter`` for large numbers of narrow rows.
    """
    block_index = pmod(xxhash64(*keys), lit(_MARK_BLOCKS)).alias("_block")
    bit_index = pmod(F.hash(*keys), lit(64 * _BLOCK_WORDS)).alias("_place")
    word_index = shiftright("_place", 6)
    bit_mask = expr("1L << (_place & 63)")
    words = array(
        *[bit_or(when(word_index == i, bit_mask)) for i in range(_BLOCK_WORDS)]
    )
    blocks = (
        filter_keys.select(block_index, bit_index)
        .groupBy("_block")
        .agg(words.alias("_words"))
    )
    joined = rows.select("*", block_index, bit_index).join(
        broadcast(blocks), "_block", "left"
    )
    is_set = get("_words", word_index).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return joined.withColumn(flag_column, is_set).drop("_block", "_place", "_words")


def apply_bloom_filter(
    rows: DataFrame, filter_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``keys`` may be in ``filter_keys``, without shuffling them.

    The result can include false positives, so the caller must still apply an exact filter.
    """
    return (
        with_bloom_filter_flag(rows, filter_keys, keys, "_passes")
        .filter(col("_passes"))
        .drop("_passes")
    )


def repartition_for_fanout(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition rows before a fan-out. Based on their current size, Spark would allocate too few tasks."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def block_join(
    left: DataFrame, right: DataFrame, key: str, tile_size: int = JOIN_BLOCK_SIZE
) -> DataFrame:
    """Inner join on a many-to-many ``key``, where ``left`` has no more rows per key than ``right``.

    Each key's rows are hashed into buckets of about ``tile_size``, and each pair of buckets (a tile) gets its own
    salted join key. This spreads a hot key across many tasks, while a rare key is joined without replication.
    """
    bucket_counts = right.groupBy(key).agg(ceil(count("*") / tile_size).alias("strips"))
    salted_keys = [key, "strip_1", "strip_2"]

    def salt_and_replicate(
        rows: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        salted = lookup_join(rows, bucket_counts, [key], "inner").withColumn(
            salt_column, pmod(xxhash64(*rows.columns), "strips")
        )
        salted = salted.withColumn(
            replica_column, explode(sequence(lit(0), col("strips") - 1))
        )
        return repartition_for_fanout(salted.drop("strips"), *salted_keys)

    return (
        salt_and_replicate(left, "strip_1", "strip_2")
        .join(salt_and_replicate(right, "strip_2", "strip_1"), salted_keys)
        .drop("strip_1", "strip_2")
    )


def pairs_in_tiles(
    rows: DataFrame, group: str, member: str, tile_size: int = JOIN_BLOCK_SIZE
) -> DataFrame:
    """Generate all pairs ``<member>_1 < <member>_2`` within each group, for jobs that output the pairs themselves."""
    left_column = f"{member}_1"
    right_column = f"{member}_2"
    left, right = (
        rows.select(group, col(member).alias(name))
        for name in (left_column, right_column)
    )
    return block_join(left, right, group, tile_size).filter(
        col(left_column) < col(right_column)
    )
