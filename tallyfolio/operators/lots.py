"""Standard cost basis methods: FIFO lots and average cost. The daily reports use net cash invested instead."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    signum,
    struct,
    when,
    year,
)

from tallyfolio.functions.numbers import as_quantity, ratio, total
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.positions import HOLDING_KEY
from tallyfolio.operators.quotes import get_latest_prices
from tallyfolio.operators.scans import OrderedScan
from tallyfolio.operators.trades import is_buy, is_sell
from tallyfolio.storage.scratch import materialize


def _scan_priced_trades(trades: DataFrame) -> OrderedScan:
    """Build a chronological scan, per account and security, of trades with a price and a non-zero quantity."""
    priced = trades.dropna(subset=["isin", "total_price"]).filter(col("count") != 0)
    priced = priced.select(
        *HOLDING_KEY, "id", "dt", "date", "operation_type", "count", "total_price"
    )
    return OrderedScan.of(priced, HOLDING_KEY, ["dt", "id"])


def _with_cumulative_totals(trades: DataFrame) -> DataFrame:
    """Return priced trades with ``units``, ``worth`` and the running totals ``bought``, ``sold`` and ``spent``."""
    units = F.abs("count")
    amount = F.abs("total_price")
    scan = _scan_priced_trades(trades).running_totals(
        bought=when(is_buy(), units),
        spent=when(is_buy(), amount),
        sold=when(is_sell(), units),
    )
    return scan.rows.withColumns({"units": units, "worth": amount})


def realized_profit_fifo(trades: DataFrame) -> DataFrame:
    """Compute each sale's FIFO profit, matching the nth unit sold to the nth unit bought, even if bought later.

    Buys are never joined to sells. Both are indexed by cumulative units, so the cost of the first n units
    bought is a piecewise linear function of n. A sale's cost is the difference in that function between the
    sale's start and end offsets, and a single ordered scan finds the lot that contains each offset.
    """
    cumulative = _with_cumulative_totals(trades)
    units, sold = col("units"), col("sold")
    lot_start = col("bought") - units
    lot = struct(
        lot_start.alias("start"),
        "units",
        "worth",
        (col("spent") - col("worth")).alias("spent"),
    )

    def make_bound(offset: Column, sign: int) -> Column:
        return struct(offset.alias("place"), lit(sign).alias("sign"))

    bounds = when(is_buy(), array(make_bound(lot_start, 0))).otherwise(
        array(make_bound(sold - units, -1), make_bound(sold, 1))
    )
    sale_cols = ["account", "id", "isin", "date", "units", "worth"]
    events = cumulative.select(
        *sale_cols,
        is_sell().alias("is_sale"),
        when(is_buy(), lot).alias("opened"),
        inline(bounds),
    )
    scan = OrderedScan.of(
        events, HOLDING_KEY, ["place", "is_sale", "sign"]
    ).running_latest(lot=col("opened"))

    sign = col("sign")
    consumed_units = least(col("place") - col("lot.start"), col("lot.units"))
    bounds_by_sale = scan.rows.filter("is_sale").groupBy(*sale_cols)
    sales = bounds_by_sale.agg(
        as_quantity(total(sign * (col("lot.start") + consumed_units))).alias("matched"),
        total(sign * col("lot.spent")).cast("double").alias("whole_lots"),
        total(sign * col("lot.worth") * ratio(consumed_units, "lot.units")).alias(
            "part_lots"
        ),
    )
    proceeds = col("worth") * ratio("matched", units)
    cost = col("whole_lots") + col("part_lots")
    return sales.select(
        "account",
        "id",
        "isin",
        "date",
        "matched",
        as_quantity(units - col("matched")).alias("unmatched"),
        proceeds.alias("proceeds"),
        cost.alias("cost"),
        (proceeds - cost).alias("realized_profit"),
    )


def compute_yearly_tax_base(sales: DataFrame) -> DataFrame:
    """Sum ``realized_profit_fifo`` per account and year with sales, and deduct losses carried forward.

    Losses never expire, so profit is taxable only to the extent that cumulative profit exceeds its previous
    high-water mark. The loss carried forward is the shortfall from that mark.
    """
    yearly = sales.groupBy("account", year("date").alias("year")).agg(
        F.count("*").alias("sales"), F.sum("realized_profit").alias("realized_profit")
    )
    account_window = Window.partitionBy("account").orderBy("year")
    prior_years_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    excess_profit = col("so_far") - greatest(
        F.max("so_far").over(prior_years_window), lit(0.0)
    )
    return yearly.withColumn(
        "so_far", F.sum("realized_profit").over(account_window)
    ).select(
        *yearly.columns,
        greatest(excess_profit, lit(0.0)).alias("taxable_profit"),
        greatest(lit(0.0), -excess_profit).alias("loss_carried"),
    )


def open_lots_fifo(
    trades: DataFrame, daily_prices: DataFrame, as_of: date
) -> DataFrame:
    """Return the open FIFO lots with their remaining quantity, age, cost and unrealized profit."""
    cumulative = materialize(_with_cumulative_totals(trades), "lined-up")
    sold_totals = cumulative.groupBy(*HOLDING_KEY).agg(F.max("sold").alias("all_sold"))
    remaining = least(col("units"), col("bought") - col("all_sold"))
    lots = lookup_join(
        cumulative.filter(is_buy()), sold_totals, HOLDING_KEY
    ).withColumn("remaining", as_quantity(remaining))
    cost = col("worth") * ratio("remaining", "units")
    return lookup_join(
        lots.filter(col("remaining") > 0), get_latest_prices(daily_prices), ["isin"]
    ).select(
        "account",
        "id",
        "isin",
        "date",
        "remaining",
        datediff(lit(as_of), "date").alias("age_days"),
        cost.alias("cost"),
        (col("remaining") * col("close_price") - cost).alias("unrealized_profit"),
    )


def moving_average_cost(trades: DataFrame) -> DataFrame:
    """Compute the cost basis after each trade using the moving average cost method.

    A buy adds the cost of its units, excluding any that cover a short position. A sale reduces the cost basis
    proportionally, leaving the average unchanged. The cost basis is zero when the position is closed or short.
    """
    count, held = col("count"), col("held")
    retained_fraction = (
        when(held <= 0, 0.0).when(count < 0, ratio(held, held - count)).otherwise(1.0)
    )
    added_cost = when(
        (held > 0) & (count > 0),
        F.abs("total_price") * ratio(least(count, held), count),
    ).otherwise(0.0)
    scan = (
        _scan_priced_trades(trades)
        .running_totals(held=count)
        .recurrence("cost_basis", retained_fraction, added_cost)
    )
    return scan.rows.select(
        "account",
        "id",
        "isin",
        "dt",
        as_quantity(held).alias("quantity"),
        "cost_basis",
        when(held > 0, ratio("cost_basis", held)).alias("avg_cost"),
    )


def compute_holding_periods(trades: DataFrame, as_of: date) -> DataFrame:
    """Return each continuous long or short period per account and security, based on end-of-day positions."""
    daily = (
        trades.filter(col("isin").isNotNull())
        .groupBy(*HOLDING_KEY, "date")
        .agg(total("count").alias("net"))
    )
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("date")
    held, side = col("held"), col("side")
    daily = (
        daily.withColumns(
            {
                "held": F.sum("net").over(holding_window),
                "next_date": lead("date").over(holding_window),
            }
        )
        .withColumn("side", when(held > 0, "long").when(held < 0, "short"))
        .withColumn("turns", signum(held) != signum(held - col("net")))
        .withColumn(
            "opened", F.max(when(col("turns"), col("date"))).over(holding_window)
        )
    )
    periods = daily.filter(side.isNotNull()).groupBy(*HOLDING_KEY, "opened", "side")
    periods = periods.agg(
        max_by("next_date", "date").alias("closed"), F.max(F.abs(held)).alias("peak")
    )
    return periods.select(
        *HOLDING_KEY,
        "opened",
        "closed",
        "side",
        datediff(coalesce("closed", lit(as_of)), "opened").alias("days"),
        as_quantity("peak").alias("peak_quantity"),
    )
