"""Portfolio risk operators: value at risk, expected shortfall and risk parity allocation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    covar_samp,
    date_sub,
    datediff,
    explode,
    forall,
    get,
    inline,
    lag,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from tallyfolio.functions.columns import with_expensive_columns
from tallyfolio.functions.dates import previous_day, month_start
from tallyfolio.functions.risk_weights import equal_risk_weights
from tallyfolio.operators.exposure import market_values
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.quotes import compute_price_returns
from tallyfolio.storage.scratch import materialize_concurrently

# The tail is the worst 1 / TAIL_DIVISOR of scenarios, giving a 95% confidence level.
TAIL_DIVISOR = 20

# An asset type has no measurable risk if the variance of its daily changes is at or below this threshold.
MIN_VARIANCE = 1e-12

_MAX_DAYS_IN_MONTH = 31


def compute_value_at_risk(
    final_valuation: DataFrame, daily_prices: DataFrame, as_of: date
) -> DataFrame:
    """Compute each account's one-day value at risk and expected shortfall by historical simulation over the past year.

    Every date with a return for any security is a scenario. Returns are collected into one array per security and
    losses into one array per account, each bounded by a year of entries. Scenarios with no returns for an account's
    securities are padded with zeros, which avoids a cross join of accounts and dates.
    """
    returns = compute_price_returns(daily_prices).filter(
        col("date") >= add_months(lit(as_of), -12)
    )
    returns = returns.groupBy("isin").agg(
        collect_list(struct("date", "price_return")).alias("moves")
    )
    returns, exposures = materialize_concurrently(
        moves=returns, exposures=market_values(final_valuation)
    )
    scenario_count = returns.select(explode("moves.date")).distinct().count()
    tail_size = max(1, -(-scenario_count // TAIL_DIVISOR))

    position_returns = lookup_join(
        exposures.withColumn("value", col("value").cast("double")),
        returns,
        ["isin"],
        "inner",
    )
    position_returns = position_returns.hint("rebalance", "account").select(
        "account", "value", inline("moves")
    )
    losses = position_returns.groupBy("account", "date").agg(
        F.sum(-col("value") * col("price_return")).alias("loss")
    )
    losses = losses.groupBy("account").agg(collect_list("loss").alias("losses"))

    accounts = exposures.groupBy("account").agg(
        F.sum("value").cast("double").alias("market_value")
    )
    scenario_losses = coalesce("losses", array().cast("array<double>"))
    padded_losses = concat(
        scenario_losses,
        array_repeat(lit(0.0), scenario_count - array_size(scenario_losses)),
    )
    tail_losses = F.slice(sort_array(padded_losses, asc=False), 1, tail_size)
    accounts = (
        accounts.filter(lit(scenario_count > 0))
        .join(losses, "account", "left")
        .withColumn("tail", tail_losses)
    )
    return accounts.select(
        "account",
        "market_value",
        lit(scenario_count).alias("scenarios"),
        array_min("tail").alias("var_95"),
        (aggregate("tail", lit(0.0), lambda acc, loss: acc + loss) / tail_size).alias(
            "expected_shortfall"
        ),
    )


def risk_parity_allocation(
    type_returns: DataFrame, as_of: date, min_days: int = 30, shrinkage: float = 0.9
) -> DataFrame:
    """Compute equal risk contribution weights for each account's currently held asset types.

    Risk is estimated from daily changes in returns, using only dates on which every type has a value.
    Off-diagonal covariances are multiplied by ``shrinkage`` to keep the matrix invertible.
    Spark aggregates the covariances; only each account's small matrix is passed to the solver. Returns are packed into
    monthly arrays before the shuffle and sort. If ``month`` is already present, packing uses the existing partitioning.
    """
    changes = _compute_aligned_return_changes(type_returns, previous_day(as_of))
    exploded_changes = changes.select(
        "account", "changes", inline("changes").alias("asset_type", "x")
    )
    cells = exploded_changes.select(
        "account", "asset_type", "x", inline("changes").alias("other_type", "y")
    )
    cells = cells.groupBy("account", "asset_type", "other_type").agg(
        count("*").cast("int").alias("days"), covar_samp("x", "y").alias("covariance")
    )
    is_diagonal = col("asset_type") == col("other_type")
    covariance = col("covariance")
    shrunk_covariance = (
        when(is_diagonal, covariance).otherwise(covariance * shrinkage).alias("cell")
    )
    account_matrices = cells.filter(col("days") >= min_days).groupBy("account", "days")
    account_matrices = account_matrices.agg(
        sort_array(collect_list(struct("asset_type", "other_type", shrunk_covariance)))[
            "cell"
        ].alias("matrix"),
        sort_array(
            collect_list(when(is_diagonal, struct("asset_type", covariance)))
        ).alias("types"),
        F.min(when(is_diagonal, covariance)).alias("least_variance"),
    ).filter(col("least_variance") > MIN_VARIANCE)
    account_weights = account_matrices.withColumn(
        "weights", equal_risk_weights(col("matrix"))
    )
    return account_weights.select(
        "account", "days", "weights", posexplode("types").alias("place", "type")
    ).select(
        "account",
        "type.asset_type",
        "days",
        sqrt("type.covariance").alias("volatility"),
        get("weights", col("place")).alias("weight"),
    )


def _collect_monthly_return_levels(type_returns: DataFrame) -> DataFrame:
    """Collect daily returns into a ``levels`` array per account, asset type and month, along with its ``last_date``.

    The array is indexed by day and contains null for days without a return.
    """
    if "month" not in type_returns.columns:
        type_returns = type_returns.withColumn("month", month_start("date"))
    levels = [
        F.max(when(col("day") == day, col("profit")))
        for day in range(_MAX_DAYS_IN_MONTH)
    ]
    monthly_groups = type_returns.withColumn("day", datediff("date", "month")).groupBy(
        "account", "month", "asset_type"
    )
    return monthly_groups.agg(
        array(*levels).alias("levels"), F.max("date").alias("last_date")
    )


def _compute_aligned_return_changes(
    type_returns: DataFrame, last_day: date
) -> DataFrame:
    """Compute daily return changes for the asset types held on ``last_day``, for accounts holding at least two.

    Only dates on which all of those types have a non-null change are kept.
    """
    history_window = Window.partitionBy("account", "asset_type").orderBy("month")
    unbounded_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_contiguous = lag("last_date").over(history_window) == date_sub("month", 1)
    closing_level = get("levels", datediff("last_date", "month"))
    # Each account has only one row per asset type and month, and all later steps reuse this partitioning.
    monthly_levels = _collect_monthly_return_levels(type_returns).repartition("account")
    monthly_levels = monthly_levels.withColumns(
        {
            "levels": concat(
                array(when(is_contiguous, lag(closing_level).over(history_window))),
                "levels",
            ),
            "is_held": F.max("last_date").over(unbounded_window) == last_day,
        }
    )
    account_months = monthly_levels.filter("is_held").groupBy("account", "month")
    account_months = account_months.agg(
        collect_list(struct("asset_type", "levels")).alias("held")
    )
    account_months = account_months.withColumn(
        "types", F.max(array_size("held")).over(Window.partitionBy("account"))
    )
    account_months = account_months.filter(
        (col("types") >= 2) & (array_size("held") == col("types"))
    )

    def compute_daily_change(held_type: Column) -> Column:
        previous_level, current_level = (
            get(held_type["levels"], col("day") + offset) for offset in (0, 1)
        )
        return struct(
            held_type["asset_type"].alias("asset_type"),
            (current_level - previous_level).alias("change"),
        )

    account_days = account_months.withColumn(
        "day", explode(lit(list(range(_MAX_DAYS_IN_MONTH))))
    )
    account_days = with_expensive_columns(
        account_days, {"changes": transform("held", compute_daily_change)}
    )
    return account_days.filter(
        forall("changes.change", lambda value: value.isNotNull())
    )
