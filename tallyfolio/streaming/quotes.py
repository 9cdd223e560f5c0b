"""Daily quotes and price drop alerts, incrementally updated as quotes arrive."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyfolio import schemas
from tallyfolio.functions.dates import month_number, month_start
from tallyfolio.operators.joins import lookup_join
from tallyfolio.operators.positions import split_spans_by_month, build_security_spans
from tallyfolio.operators.quotes import (
    get_closing_quotes,
    compute_price_returns,
    filter_valid_prices,
)
from tallyfolio.storage.files import store_table
from tallyfolio.storage.scratch import materialize
from tallyfolio.storage.versioned import VersionedTable
from tallyfolio.streaming.batches import start_foreach_batch

QUOTE_KEY = ("isin", "date")
MONTH_KEY = ("isin", "month")
PRICE_DROP_COLUMNS = (*QUOTE_KEY, "previous_date", "previous_price", "close_price")


class DailyQuoteStream:
    """Tracks the latest quote per security and day in Spark's state store, and upserts the rows that change."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        month = month_number("date")
        self.table = VersionedTable(
            spark, f"{path}/daily-quotes", schemas.CLOSING_QUOTES, QUOTE_KEY, month
        )

    def start(self, quotes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming quotes, resuming from the checkpoint if there is one."""
        return start_foreach_batch(
            get_closing_quotes(quotes), self.path, self.apply, interval
        )

    def read(self) -> DataFrame:
        """Return the current daily quotes."""
        return self.table.read()

    def apply(self, daily_quotes: DataFrame, batch_id: int) -> None:
        """Upsert the daily quotes changed by one micro-batch."""
        self.table.commit(
            batch_id, daily_quotes, replacing=daily_quotes.filter(col("received") > 1)
        )
        self.table.compact()


class PriceAlertStream:
    """Maintains an alert for each holder of a security that fell by at least ``drop_threshold`` from its prior close.

    A late quote can create, change or retract a drop, on its own day and on the next quoted day. Drops in the
    affected months are therefore computed before and after each batch, and only the differences are joined to the
    holders. From a security's other months, only the adjacent prices are needed. These come from ``edges``, which
    stores each month's first and last price.
    """

    def __init__(
        self, path: str, spans: DataFrame, drop_threshold: Decimal = Decimal("0.05")
    ):
        self.path = path
        self.fall = drop_threshold
        self.holders = materialize(
            split_spans_by_month(build_security_spans(spans)), "holders"
        )
        self.quotes = DailyQuoteStream(spans.sparkSession, path)
        self.edges = VersionedTable(
            spans.sparkSession,
            f"{path}/month-edges",
            schemas.MONTH_BOUNDARY_PRICES,
            MONTH_KEY,
        )
        self.table = VersionedTable(
            spans.sparkSession, f"{path}/alerts", schemas.PRICE_ALERTS, QUOTE_KEY
        )

    def start(self, quotes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming quotes, resuming from the checkpoint if there is one."""
        return start_foreach_batch(
            get_closing_quotes(quotes), self.path, self.apply, interval
        )

    def read(self) -> DataFrame:
        """Return the current alerts."""
        return self.table.read()

    def apply(self, daily_quotes: DataFrame, batch_id: int) -> None:
        """Upsert the daily quotes changed by one micro-batch, and update the alerts."""
        self.quotes.apply(daily_quotes, batch_id)
        affected_months = daily_quotes.select(
            "isin", month_start("date").alias("month")
        ).distinct()
        partitions = self.quotes.table.parts_of(daily_quotes)
        old_prices, new_prices = (
            self._prices(affected_months, partitions, version)
            for version in (batch_id - 1, batch_id)
        )
        dated_price = struct("date", "close_price")
        boundary_prices = new_prices.groupBy(*MONTH_KEY).agg(
            F.min(dated_price).alias("first"), F.max(dated_price).alias("last")
        )
        self.edges.commit(batch_id, boundary_prices, replacing=affected_months)
        self.edges.compact()
        adjacent_prices = self._nearest_prices(affected_months, batch_id)
        weighted_drops = self._drops(new_prices, adjacent_prices, weight=1).unionByName(
            self._drops(old_prices, adjacent_prices, weight=-1)
        )
        changed_drops = (
            weighted_drops.groupBy(*PRICE_DROP_COLUMNS)
            .agg(F.sum("weight").alias("weight"))
            .filter(col("weight") != 0)
        )
        changed_drops = store_table(changed_drops, f"{self.path}/batch-drops")

        new_drops = changed_drops.filter(col("weight") > 0).withColumn(
            "month", month_start("date")
        )
        is_held = col("date").between(col("first_day"), col("last_day"))
        alerts = lookup_join(self.holders, new_drops, MONTH_KEY, "inner", where=is_held)
        loss = (col("quantity") * (col("previous_price") - col("close_price"))).cast(
            "double"
        )
        self.table.commit(
            batch_id,
            alerts.withColumn("loss", loss),
            replacing=changed_drops.filter(col("weight") < 0),
        )
        self.table.compact()

    def _prices(
        self, affected_months: DataFrame, partitions: list[int], version: int
    ) -> DataFrame:
        prices = filter_valid_prices(
            self.quotes.table.read(version, partitions)
        ).withColumn("month", month_start("date"))
        return prices.join(affected_months, list(MONTH_KEY), "left_semi")

    def _nearest_prices(self, affected_months: DataFrame, version: int) -> DataFrame:
        """Return the prices immediately before and after each affected month, if they fall in unaffected months."""
        months = self.edges.read(version).join(
            affected_months.select("isin").distinct(), "isin", "left_semi"
        )
        months = months.join(
            affected_months.withColumn("touched", lit(True)), list(MONTH_KEY), "full"
        )
        month_window = Window.partitionBy("isin").orderBy("month")
        prev_affected = lag("touched").over(month_window)
        next_affected = lead("touched").over(month_window)
        adjacent_prices = array_compact(
            array(when(prev_affected, col("first")), when(next_affected, col("last")))
        )
        months = months.withColumn("nearest", array_distinct(adjacent_prices)).filter(
            col("touched").isNull()
        )
        return months.select("isin", inline("nearest"))

    def _drops(
        self, prices: DataFrame, adjacent_prices: DataFrame, weight: int
    ) -> DataFrame:
        price_returns = compute_price_returns(
            prices.drop("month").unionByName(adjacent_prices)
        )
        drops = price_returns.filter(
            col("close_price") <= col("previous_price") * (1 - self.fall)
        )
        return drops.select(*PRICE_DROP_COLUMNS, lit(weight).alias("weight"))
