"""Incremental nightly updates of the stored valuation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, greatest, lit, max_by

from tallyfolio import schemas
from tallyfolio.functions.columns import last_non_null
from tallyfolio.functions.dates import previous_day, date_literal
from tallyfolio.operators.joins import lookup_join, with_bloom_filter_flag
from tallyfolio.operators.positions import (
    HOLDING_KEY,
    INSTRUMENT_COLUMNS,
    net_daily_trades,
    filter_open_positions,
    build_state_spans,
    with_running_totals,
)
from tallyfolio.operators.quotes import QUOTE_FIELDS
from tallyfolio.operators.trades import is_trade
from tallyfolio.operators.valuation import price_spans, value_days, value_period_ends
from tallyfolio.plans.book import Book
from tallyfolio.sources.tables import NamedTables
from tallyfolio.storage.files import (
    read_table,
    read_text,
    rows_checksum,
    store_table,
    write_table,
    write_text,
)
from tallyfolio.storage.scratch import materialize, materialize_concurrently
from tallyfolio.storage.versioned import VersionedTable

_FULL_HISTORY = "whole history"


@dataclass(frozen=True)
class RollingValuation:
    """An append-only valuation table. Each run adds the dates since the previous run.

    Each run also stores a state snapshot: one row per account and instrument ever traded, with the last trade
    ``date``, running totals and last known quote values. Closed positions are retained in the state because
    they resume from their previous cost and quotes if reopened.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the valuation for all stored dates."""
        return self.read_by_run().drop("as_of")

    def read_by_run(self) -> DataFrame:
        """Read the valuation, including the ``as_of`` of the run that added each row."""
        return self._table.read()

    def reached(self) -> date:
        """Return the ``as_of`` of the last run, or ``date.min`` if there has been none."""
        return date.fromordinal(self._table.next_version() or 1)

    def follow(
        self,
        table: VersionedTable,
        market: NamedTables,
        as_of: date,
        to_ledger: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append all missing dates before ``as_of``, reading incrementally from a versioned ledger table.

        Commits to ``table`` since the last run identify the holdings affected by late, corrected or cancelled
        operations. Only those holdings, and holdings of securities whose historical ``market`` data (quotes, splits
        and instruments) has changed, are recomputed from their first trade. All others resume from the stored state
        using only the new days' trades. For a table of operations, pass a ``to_ledger`` function that converts it to a
        ledger row by row, using the ISINs of the instruments in ``market``.
        """
        since = self.reached()
        version = table.next_version() - 1
        if as_of <= since:
            return
        tracked_tables = {
            name: market[name] for name in ("quotes", "stock_splits", "instruments")
        }
        securities = self._changed_keys(tracked_tables, ["isin"], "dt", since, as_of)
        last_path, _, last_version = self._source(since).rpartition(" at version ")
        rows = table.read(version)
        if last_path == table.path:
            changed = to_ledger(table.changed_since(int(last_version))).filter(
                is_trade() & (col("dt") < since)
            )
            affected, securities = materialize_concurrently(
                touched=changed.select(*HOLDING_KEY), securities=securities
            )
            rows, quotes = _filter_incremental_inputs(
                rows, market, affected, securities, since
            )
            book = Book(
                to_ledger(rows),
                tracked_tables | {"quotes": quotes},
                as_of,
                stores_trades=True,
            )
            stale = affected.union(self._holdings_of(securities, book.trades, since))
        else:
            book = Book(to_ledger(rows), market, as_of)
            stale = None
        self._roll(
            book.trades,
            book.quotes,
            stale,
            since,
            as_of,
            f"{table.path} at version {version}",
        )

    def roll_to(self, trades: DataFrame, quotes: DataFrame, as_of: date) -> None:
        """Like ``follow``, for an unversioned source. ``trades`` and daily ``quotes`` must cover the full history.

        Changes to earlier dates since the last run are detected by comparing checksums per holding and security.
        """
        since = self.reached()
        if as_of <= since:
            return
        trades = materialize(
            trades.select(
                "account", *INSTRUMENT_COLUMNS, "date", "count", "total_price"
            ),
            "trades",
        )
        shared_quotes = quotes.withColumn("account", lit(None).cast("string"))
        changed = self._changed_keys(
            {"trades": trades, "quotes": shared_quotes},
            HOLDING_KEY,
            "date",
            since,
            as_of,
        )
        stale = None
        if self._source(since) == _FULL_HISTORY:
            stale = changed.union(
                self._holdings_of(
                    changed.filter(col("account").isNull()), trades, since
                )
            )
        self._roll(trades, quotes, stale, since, as_of, _FULL_HISTORY)

    def advance(self, trades: DataFrame, quotes: DataFrame, as_of: date) -> None:
        """Append the day before ``as_of`` unless it is already stored, reading only that day's trades and quotes.

        Unlike ``follow`` and ``roll_to``, this assumes that data for earlier dates has not changed.
        """
        day = previous_day(as_of)
        last_as_of = self.reached()
        if last_as_of < day:
            raise ValueError(
                f"The valuation in {self.path} doesn't reach {previous_day(day)}; run that day first."
            )
        if last_as_of == day:
            write_text(self.spark, f"{self.path}/sources/{as_of}", "")
            self._append(self._state(day), net_daily_trades(trades), quotes, day, as_of)

    @property
    def _table(self) -> VersionedTable:
        """The valuation table. Each commit's version is the ordinal of the last date it covers."""
        return VersionedTable(
            self.spark, f"{self.path}/valuation", schemas.ROLLING_VALUATION, key=()
        )

    def _state(self, as_of: date) -> DataFrame:
        return read_table(
            self.spark, schemas.POSITION_STATE, f"{self.path}/state/{as_of}"
        )

    def _append(
        self,
        state: DataFrame | None,
        net_trades: DataFrame,
        quotes: DataFrame,
        since: date,
        as_of: date,
    ) -> None:
        """Write the new state and valuation. The commit comes last, so later runs ignore any partial output."""
        priced, state = _advance_state(state, net_trades, quotes, since, as_of)
        write_table(state, f"{self.path}/state/{as_of}")
        self._table.commit(
            previous_day(as_of).toordinal(),
            value_days(priced).withColumn("as_of", lit(as_of)),
        )

    def _source(self, as_of: date) -> str:
        """Return the source of a run's checksums. Checksums from different sources are not comparable."""
        return read_text(self.spark, f"{self.path}/sources/{as_of}") or ""

    def _changed_keys(
        self,
        inputs: Mapping[str, DataFrame],
        keys: Sequence[str],
        time_col: str,
        since: date,
        as_of: date,
    ) -> DataFrame | None:
        """Return the keys whose rows before ``since`` have changed since the last run, or None on the first run.

        The same pass stores checksums up to ``as_of`` for the next run. Inputs without ``time_col`` are used in full.
        """

        def compute_checksums(name: str, rows: DataFrame) -> DataFrame:
            is_old, in_range = (
                col(time_col) < date_literal(day) for day in (since, as_of)
            )
            is_old, in_range = (
                (is_old, in_range)
                if time_col in rows.columns
                else (lit(True), lit(True))
            )
            grouped = rows.filter(in_range).groupBy(
                lit(name).alias("input"), *keys, is_old.alias("is_old")
            )
            return grouped.agg(rows_checksum(rows.columns).alias("checksum"))

        checksums = reduce(
            DataFrame.unionByName,
            [compute_checksums(name, rows) for name, rows in inputs.items()],
        )
        checksums = store_table(checksums, f"{self.path}/checksums/{as_of}")
        if not self._source(since):
            return None
        previous = read_table(
            self.spark, checksums.schema, f"{self.path}/checksums/{since}"
        )
        combined = checksums.filter("is_old").unionByName(
            previous.withColumn("checksum", -col("checksum"))
        )
        return (
            combined.groupBy("input", *keys)
            .agg(F.sum("checksum").alias("left"))
            .filter("left != 0")
            .select(*keys)
        )

    def _holdings_of(
        self, securities: DataFrame, trades: DataFrame, since: date
    ) -> DataFrame:
        """Return the holding keys for ``securities`` from both the previous state and the current trades."""
        holdings = (
            self._state(since).select(*HOLDING_KEY).union(trades.select(*HOLDING_KEY))
        )
        securities = materialize(securities.select("isin"), "changed-securities")
        return (
            holdings.limit(0)
            if securities.isEmpty()
            else lookup_join(holdings, securities, ["isin"], "left_semi")
        )

    def _roll(
        self,
        trades: DataFrame,
        quotes: DataFrame,
        stale: DataFrame | None,
        since: date,
        as_of: date,
        source: str,
    ) -> None:
        """Rebuild the state of the ``stale`` holdings (all holdings if None), then append the new dates."""
        if since == date.min:
            state = None
        elif stale is None:
            state = materialize(_rebuild_state(trades, quotes, since), "rebuilt-state")
        elif (
            stale := materialize(stale.dropna().distinct(), "stale-holdings")
        ).isEmpty():
            state = self._state(since)
        else:
            affected_trades = lookup_join(trades, stale, HOLDING_KEY, "left_semi")
            affected_quotes = quotes.join(stale, "isin", "left_semi")
            unchanged = self._state(since).join(stale, list(HOLDING_KEY), "left_anti")
            state = materialize(
                unchanged.unionByName(
                    _rebuild_state(affected_trades, affected_quotes, since)
                ),
                "corrected-state",
            )
        write_text(self.spark, f"{self.path}/sources/{as_of}", source)
        self._append(
            state,
            net_daily_trades(trades.filter(col("date") >= date_literal(since))),
            quotes,
            since,
            as_of,
        )


def _filter_incremental_inputs(
    rows: DataFrame,
    market: NamedTables,
    holdings: DataFrame,
    securities: DataFrame,
    since: date,
) -> tuple[DataFrame, DataFrame]:
    """Return operations and quotes from ``since`` onward, plus the full history of ``holdings`` and ``securities``.

    Bloom filters drop nearly all other rows at scan time, so a nightly run avoids joining or shuffling all history.
    """
    is_new = col("dt") >= date_literal(since)
    quotes = with_bloom_filter_flag(
        market["quotes"],
        holdings.select("isin").union(securities),
        ["isin"],
        "is_stale",
    )
    id_col = "isin" if "isin" in rows.columns else "figi"
    if id_col == "figi":
        figi_lookup = market["instruments"].select("isin", "figi")
        holdings, securities = (
            lookup_join(df, figi_lookup, ["isin"], "inner")
            for df in (holdings, securities)
        )
    flagged = with_bloom_filter_flag(rows, holdings, ["account", id_col], "of_holding")
    flagged = with_bloom_filter_flag(flagged, securities, [id_col], "of_security")
    return (
        flagged.filter(is_new | col("of_holding") | col("of_security")).select(
            *rows.columns
        ),
        quotes.filter(is_new | col("is_stale")).drop("is_stale"),
    )


def _rebuild_state(trades: DataFrame, quotes: DataFrame, as_of: date) -> DataFrame:
    return _advance_state(None, net_daily_trades(trades), quotes, date.min, as_of)[1]


def _advance_state(
    state: DataFrame | None,
    net_trades: DataFrame,
    quotes: DataFrame,
    since: date,
    as_of: date,
) -> tuple[DataFrame, DataFrame]:
    """Advance ``state`` from ``since`` up to ``as_of``, returning the priced spans and the updated state.

    The previous state is treated as one extra trading day per instrument that aggregates all earlier trades.
    """
    if state is None:
        state = net_trades.sparkSession.createDataFrame(
            [], schemas.POSITION_STATE
        ).limit(0)
    start = date_literal(since)
    holding_key = list(HOLDING_KEY)
    is_new = (col("date") >= start) & (col("date") < as_of)
    flows = net_trades.filter(is_new).select(
        "account", *INSTRUMENT_COLUMNS, "date", "net_count", "balance_change"
    )
    flows = with_running_totals(
        flows.union(state.select(*flows.columns[:-2], "quantity", -col("buy_price")))
    )
    flows = materialize(flows, "flows")
    spans = filter_open_positions(build_state_spans(flows, as_of)).filter(
        col("last_day") >= start
    )
    priced = price_spans(
        spans.withColumn("first_day", greatest("first_day", start)),
        quotes.filter(is_new),
    )

    prior_quotes = state.select(*holding_key, *QUOTE_FIELDS).distinct()
    opening_cols = {
        f"opening_{name}": coalesce(f"opening_{name}", name) for name in QUOTE_FIELDS
    }
    priced = materialize(
        priced.join(prior_quotes, holding_key, "left")
        .withColumns(opening_cols)
        .drop(*QUOTE_FIELDS),
        "priced-spans",
    )

    quote_history = (
        value_period_ends(priced)
        .select(*prior_quotes.columns, "date")
        .union(prior_quotes.select("*", date_sub(start, 1)))
    )
    latest_quotes = quote_history.groupBy(holding_key).agg(
        *[last_non_null(name, "date").alias(name) for name in QUOTE_FIELDS]
    )
    totals = flows.groupBy("account", *INSTRUMENT_COLUMNS).agg(
        F.max("date").alias("date"),
        *[max_by(name, "date").alias(name) for name in ("quantity", "buy_price")],
    )
    return priced, totals.join(latest_quotes, holding_key, "left").select(
        *schemas.POSITION_STATE.names
    )
