"""Portfolio overlap: co-held securities and accounts with similar holdings.

Pair generation is quadratic in group size, so large groups are always split into tiles and spread across tasks.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallyfolio.functions.numbers import ratio
from tallyfolio.functions.statistics import pearson
from tallyfolio.operators.joins import (
    JOIN_BLOCK_SIZE,
    block_join,
    lookup_join,
    pairs_in_tiles,
    repartition_for_fanout,
)
from tallyfolio.operators.positions import HOLDING_KEY
from tallyfolio.operators.quotes import compute_price_returns
from tallyfolio.operators.scans import OrderedScan
from tallyfolio.storage.scratch import materialize, materialize_concurrently

# The number of bits in a long, excluding the sign bit. This limit does not affect results.
MAX_BITMASK_ACCOUNTS = 63


def find_co_held_securities(
    holdings: DataFrame, daily_prices: DataFrame, min_accounts: int = 3
) -> DataFrame:
    """Find pairs of securities held together by at least ``min_accounts`` accounts, with their lift and correlation.

    Two optimizations reduce the work without changing the result. Securities with too few holders are pruned first.
    Pairs are also never enumerated for the widest portfolios, such as omnibus accounts that hold much of the market.
    Instead, each security has a bitmask of its wide holders, which is used to add them to any pair's count. The masks
    generate candidates of their own only when they share enough bits, and all of those pairs are in the result.
    """
    holdings, returns = materialize_concurrently(
        holdings=holdings.select(*HOLDING_KEY),
        returns=_collect_returns_by_date(daily_prices),
    )
    wide_accounts = (
        holdings.groupBy("account")
        .count()
        .orderBy(desc("count"), "account")
        .take(MAX_BITMASK_ACCOUNTS)
    )
    wide_position = array_position(
        lit([row["account"] for row in wide_accounts[::-1]]).cast("array<string>"),
        col("account"),
    )
    account_bit = when(wide_position > 0, _bit_mask(wide_position - 1)).otherwise(0)
    securities = holdings.groupBy("isin").agg(
        count("*").alias("holders"), bit_or(account_bit).alias("wide")
    )
    securities = materialize(
        securities.filter(col("holders") >= min_accounts), "securities"
    )
    narrow_pairs = pairs_in_tiles(
        lookup_join(
            holdings.filter(wide_position == 0), securities, ["isin"], "left_semi"
        ),
        "account",
        "isin",
    )
    pairs = narrow_pairs.unionByName(
        _held_by_wide_accounts(securities, min_accounts), allowMissingColumns=True
    )
    pairs = pairs.groupBy("isin_1", "isin_2").agg(count("account").alias("narrow"))
    pairs = _join_both_sides(pairs, securities, "isin")
    pairs = pairs.withColumn("accounts", expr("narrow + bit_count(wide_1 & wide_2)"))
    num_accounts = holdings.select(count_distinct("account")).scalar()
    lift = ratio("accounts", "holders_1") * ratio(num_accounts, "holders_2")
    pairs = pairs.filter(col("accounts") >= min_accounts).select(
        "isin_1", "isin_2", "accounts", lift.alias("lift")
    )
    num_buckets = max(1, math.ceil(securities.count() / JOIN_BLOCK_SIZE))
    return _with_price_correlation(materialize(pairs, "pairs"), returns, num_buckets)


def _held_by_wide_accounts(securities: DataFrame, min_accounts: int) -> DataFrame:
    """Find pairs of securities whose ``wide`` holder bitmasks share at least ``min_accounts`` bits.

    Masks are deduplicated, then self-joined on bit position. A pair is kept only at its lowest shared bit, so positions
    with too few set bits above them are pruned. The widest accounts have the highest bits, which are never join keys.
    """
    masks = materialize(
        securities.groupBy("wide").agg(count("*").alias("members")), "masks"
    )
    mask_bits = masks.select(
        "wide", explode(sequence(lit(0), lit(MAX_BITMASK_ACCOUNTS - 1))).alias("place")
    )
    mask_bits = mask_bits.filter(
        expr(
            f"bit_get(wide, place) = 1 AND bit_count(wide >> place) >= {min_accounts:d}"
        )
    )
    candidates = block_join(
        mask_bits.toDF("wide_1", "place"), mask_bits.toDF("wide_2", "place"), "place"
    )
    shared_bits = expr("wide_1 & wide_2")
    is_canonical_pair = (col("wide_1") <= col("wide_2")) & (
        shared_bits.bitwiseAND(-shared_bits) == _bit_mask(col("place"))
    )
    mask_pairs = candidates.filter(
        is_canonical_pair & (bit_count(shared_bits) >= min_accounts)
    )
    return _expand_to_member_pairs(
        mask_pairs, securities, masks, "wide", "isin"
    ).select("isin_1", "isin_2")


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place.cast("int"))


def _collect_returns_by_date(daily_prices: DataFrame) -> DataFrame:
    by_date = map_from_entries(collect_list(struct("date", "price_return")))
    return (
        compute_price_returns(daily_prices)
        .groupBy("isin")
        .agg(by_date.alias("returns"))
    )


def _with_price_correlation(
    pairs: DataFrame, returns: DataFrame, strips: int
) -> DataFrame:
    """Add each pair's return correlation. Returns are shuffled once per tile and matched to pairs within the task."""
    bucket_1, bucket_2 = (
        pmod(xxhash64(isin_col), lit(strips)) for isin_col in ("isin_1", "isin_2")
    )
    tiled_pairs = pairs.withColumn("tile", bucket_1 * strips + bucket_2)
    tile_returns = (
        tiled_pairs.select("tile", explode(array("isin_1", "isin_2")).alias("isin"))
        .distinct()
        .join(returns, "isin")
    )
    histories = map_from_entries(collect_list(struct("isin", "returns"))).alias(
        "histories"
    )
    tiles = (
        repartition_for_fanout(tiled_pairs, "tile")
        .groupBy("tile")
        .agg(collect_list(struct(*pairs.columns)).alias("pairs"))
    )
    tiles = tiles.join(
        repartition_for_fanout(tile_returns, "tile").groupBy("tile").agg(histories),
        "tile",
        "left",
    )
    return_cols = {
        f"returns_{side}": try_element_at("histories", f"isin_{side}")
        for side in (1, 2)
    }
    aligned_returns = map_zip_with(
        "returns_1",
        "returns_2",
        lambda _day, x, y: when(
            x.isNotNull() & y.isNotNull(), struct(x.alias("x"), y.alias("y"))
        ),
    )
    pair_returns = tiles.select(inline("pairs"), "histories").withColumns(return_cols)
    pair_returns = pair_returns.select(
        *pairs.columns, inline_outer(map_values(aligned_returns))
    )
    return pair_returns.groupBy(*pairs.columns).agg(
        count("x").cast("int").alias("days"),
        pearson("x", "y", tolerance=1e-12).alias("correlation"),
    )


def find_similar_portfolios(
    holdings: DataFrame, threshold: Fraction = Fraction(7, 10), min_securities: int = 4
) -> DataFrame:
    """Find all pairs of accounts whose sets of securities have a Jaccard index of at least ``threshold``.

    Identical portfolios are deduplicated first. Candidates come from a join on each portfolio's rarest securities,
    which has no false negatives, and are then verified exactly. No portfolio is ever collected into a single row.
    """
    holdings = materialize(holdings.select(*HOLDING_KEY), "holdings")
    # Summing the hashes gives a fingerprint of the set that is independent of row order.
    fingerprint = concat_ws(
        " ",
        *[F.sum(xxhash64(lit(seed), "isin").cast("decimal(20,0)")) for seed in (1, 2)],
    )
    accounts = holdings.groupBy("account").agg(
        fingerprint.alias("portfolio"), count("*").alias("size")
    )
    accounts = materialize(accounts.filter(col("size") >= min_securities), "portfolios")
    portfolios = accounts.groupBy("portfolio", "size").agg(
        F.min("account").alias("account"), count("*").alias("members")
    )
    portfolios = materialize(portfolios, "distinct-portfolios")

    items = _order_by_rarity(
        lookup_join(holdings, portfolios, ["account"], "inner").select(
            "portfolio", "size", "isin"
        )
    )
    overlap_counts = _count_intersection_and_union(
        _generate_candidate_pairs(items, threshold), items.select("portfolio", "isin")
    )
    similar_pairs = overlap_counts.filter(
        col("shared") >= _min_required_count(threshold, col("either"))
    )
    identical_pairs = portfolios.filter(col("members") > 1).select(
        "portfolio", "portfolio", "size", "size"
    )
    pairs = _expand_to_member_pairs(
        similar_pairs.union(identical_pairs),
        accounts,
        portfolios,
        "portfolio",
        "account",
    )
    return pairs.select(
        "account_1", "account_2", "shared", ratio("shared", "either").alias("jaccard")
    )


def _order_by_rarity(items: DataFrame) -> DataFrame:
    """Rank each portfolio's securities, rarest first. ``rest`` is the suffix length, including the current row."""
    items = lookup_join(
        items, items.groupBy("isin").agg(count("*").alias("holders")), ["isin"], "inner"
    )
    ranked = (
        OrderedScan.of(items, ["portfolio"], ["holders", "isin"])
        .running_totals(place=lit(1))
        .rows
    )
    suffix_length = col("size") - col("place") + 1
    return materialize(
        ranked.select("portfolio", "size", "isin", suffix_length.alias("rest")),
        "portfolio-items",
    )


def _generate_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs using prefix and positional filtering.

    From the first security that two similar sets share, both suffixes must be long enough to reach the required
    overlap. See Xiao et al., "Efficient similarity joins for near duplicate detection", 2008.
    """
    min_overlap_ratio = threshold / (1 + threshold)

    def select_prefixes(side: int, share: Fraction) -> DataFrame:
        prefix_items = items.filter(
            col("rest") >= _min_required_count(share, col("size"))
        )
        return prefix_items.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("portfolio", "size", "rest")}
        )

    size_1, size_2 = col("size_1"), col("size_2")
    is_canonical_pair = (size_1 < size_2) | (
        (size_1 == size_2) & (col("portfolio_1") < col("portfolio_2"))
    )
    can_reach_overlap = least("rest_1", "rest_2") >= _min_required_count(
        min_overlap_ratio, size_1 + size_2
    )
    # The overlap must cover a larger fraction of the smaller set, so its prefix is shorter.
    candidates = block_join(
        select_prefixes(1, 2 * min_overlap_ratio), select_prefixes(2, threshold), "isin"
    ).filter(is_canonical_pair & can_reach_overlap)
    return candidates.select(
        "portfolio_1", "portfolio_2", (size_1 + size_2).alias("sizes")
    ).distinct()


def _count_intersection_and_union(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Count the securities in each candidate pair's intersection (``shared``) and union (``either``)."""
    left_items = lookup_join(
        candidates, items.toDF("portfolio_1", "isin"), ["portfolio_1"], "inner"
    )
    shared_items = lookup_join(
        left_items,
        items.toDF("portfolio_2", "isin"),
        ["portfolio_2", "isin"],
        "left_semi",
    )
    counts = shared_items.groupBy(*candidates.columns).agg(count("*").alias("shared"))
    return counts.select(
        "portfolio_1",
        "portfolio_2",
        "shared",
        (col("sizes") - col("shared")).alias("either"),
    )


def _expand_to_member_pairs(
    pairs: DataFrame,
    members: DataFrame,
    groups: DataFrame,
    group_col: str,
    member_col: str,
) -> DataFrame:
    """Expand group pairs to member pairs. Tiles are repartitioned first, so the exploded rows need no shuffle.

    ``groups`` must have a ``members`` column with the size of each group.
    """
    bucket_counts = groups.select(
        group_col, ceil(col("members") / JOIN_BLOCK_SIZE).alias("strips")
    )
    member_buckets = lookup_join(members, bucket_counts, [group_col], "inner")
    member_buckets = member_buckets.groupBy(
        group_col, pmod(xxhash64(member_col), "strips")
    ).agg(collect_list(member_col))
    tiles = _join_both_sides(pairs, bucket_counts, group_col)
    for side in (1, 2):
        join_keys = [f"{group_col}_{side}", f"strip_{side}"]
        tiles = tiles.withColumn(
            f"strip_{side}", explode(sequence(lit(0), col(f"strips_{side}") - 1))
        )
        tiles = repartition_for_fanout(tiles, *join_keys).join(
            member_buckets.toDF(*join_keys, f"{member_col}s_{side}"), join_keys
        )
    tiles = repartition_for_fanout(
        tiles, f"{group_col}_1", f"{group_col}_2", "strip_1", "strip_2"
    )
    member_pairs = tiles.withColumn("one", explode(f"{member_col}s_1")).withColumn(
        "other", explode(f"{member_col}s_2")
    )
    member_pairs = member_pairs.filter(
        (col(f"{group_col}_1") != col(f"{group_col}_2")) | (col("one") < col("other"))
    )
    return member_pairs.withColumns(
        {
            f"{member_col}_1": least("one", "other"),
            f"{member_col}_2": greatest("one", "other"),
        }
    )


def _min_required_count(share: Fraction, size: Column) -> Column:
    """Return ``share * size``, rounded up to an integer."""
    return ceil(size * share.numerator / share.denominator)


def _join_both_sides(pairs: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join ``lookup`` on ``<key>_1`` and on ``<key>_2``, adding the same suffixes to its other columns."""
    for side in (1, 2):
        pairs = lookup_join(
            pairs,
            lookup.toDF(*[f"{name}_{side}" for name in lookup.columns]),
            [f"{key}_{side}"],
        )
    return pairs
