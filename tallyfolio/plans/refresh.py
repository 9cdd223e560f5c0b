"""Refresh stored price histories from newly collected charts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from tallyfolio import schemas
from tallyfolio.operators.joins import lookup_join
from tallyfolio.sources.catalogues import resolve_instruments, extract_search_hits
from tallyfolio.sources.charts import (
    get_chart_eligible_securities,
    get_latest_price_series,
    build_quotes_from_series,
)
from tallyfolio.sources.pages import parse_page_attributes
from tallyfolio.sources.tables import NamedTables, Tables
from tallyfolio.storage.csv_store import load_small_files, quote_store
from tallyfolio.storage.files import (
    exists,
    fingerprint,
    read_text,
    write_table,
    write_text,
)
from tallyfolio.storage.jobs import run_concurrently
from tallyfolio.storage.scratch import materialize
from tallyfolio.storage.versioned import VersionedTable

MARKET_LOG_TABLES = ("searches", "charts", "instrument_pages")


def resolve_securities(tables: NamedTables) -> DataFrame:
    """Return the catalogue entry for each searched ISIN that has an exact match."""
    return resolve_instruments(extract_search_hits(tables["searches"]))


def load_collected_quotes(tables: NamedTables, resolved: DataFrame) -> DataFrame:
    """Load quotes from the collected charts of the ``resolved`` securities, enriched with their page attributes."""
    securities, series = run_concurrently(
        resolved.sparkSession,
        lambda: materialize(
            get_chart_eligible_securities(
                resolved, parse_page_attributes(tables["instrument_pages"])
            ),
            "charted",
        ),
        lambda: get_latest_price_series(tables["charts"]),
    )
    return build_quotes_from_series(securities, series)


class MarketResponses(NamedTuple):
    """The quote site's latest responses per ISIN, parsed and materialized."""

    resolved: DataFrame
    attributes: DataFrame
    series: DataFrame

    @classmethod
    def decode(
        cls, tables: NamedTables, isins: DataFrame | None = None
    ) -> MarketResponses:
        """Parse all responses, or only those for ``isins``, since a few accounts need just a small subset."""
        logs = {name: tables[name] for name in MARKET_LOG_TABLES}
        if isins is not None:
            logs = {
                name: lookup_join(log, isins, ["isin"], "left_semi")
                for name, log in logs.items()
            }
        steps = (
            lambda: materialize(resolve_securities(logs), "resolved"),
            lambda: materialize(
                parse_page_attributes(logs["instrument_pages"]), "attributes"
            ),
            lambda: get_latest_price_series(logs["charts"]),
        )
        return cls(*run_concurrently(logs["charts"].sparkSession, *steps))


class PriceFiles:
    """The price ``store`` at ``output/quotes``, with one CSV folder per ISIN, and its lineage metadata.

    The store is initialized from a table whose fingerprint is recorded as the ``seed``. ``refreshes`` tracks each
    ``isin`` whose history has since been replaced from a chart, and the last ``run`` that replaced it.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.store = quote_store(spark, f"{output}/quotes")
        self.refreshes = VersionedTable(
            spark, f"{output}/quote_refreshes", schemas.QUOTE_REFRESHES, ["isin"]
        )
        self._seed_file = f"{self.store.path}/_SEED"

    def seed(self) -> str:
        """Return the seed fingerprint, or an empty string if the store is new or its initialization was interrupted."""
        return read_text(self.spark, self._seed_file) or ""

    def start(
        self, quotes: DataFrame, seed: str, refreshed: DataFrame | None = None
    ) -> None:
        """Overwrite the entire store with ``quotes``. ``refreshed`` lists any of their ISINs already refreshed."""
        is_new = not exists(self.spark, self.store.path)
        existing_isins = (
            None
            if is_new
            else materialize(self.store.read().select("isin").distinct(), "stored")
        )
        write_text(self.spark, self._seed_file, "")
        prior_refreshes = self.refreshes.read()
        run_concurrently(
            self.spark,
            lambda: self.store.replace(quotes, keys=existing_isins),
            lambda: self._record(
                prior_refreshes.limit(0) if refreshed is None else refreshed,
                prior_refreshes,
            ),
        )
        write_text(self.spark, self._seed_file, seed)

    def overwrite(self, new_quotes: DataFrame, refreshed: DataFrame) -> None:
        """Replace the ``refreshed`` ISINs' histories. They are recorded first, so a failure leaves none untracked."""
        self._record(refreshed, refreshed)
        self.store.replace(new_quotes)

    def restore(self, isins: DataFrame, seed_quotes: DataFrame) -> None:
        """Revert any of ``isins`` that an earlier run refreshed to their ``seed_quotes``."""
        to_restore = materialize(
            self.refreshes.read().join(isins, "isin", "left_semi"), "charted-earlier"
        )
        if not to_restore.isEmpty():
            self.store.replace(
                lookup_join(seed_quotes, to_restore, ["isin"], "left_semi"),
                keys=to_restore,
            )
            self._record(to_restore.limit(0), to_restore)

    def _record(self, refreshed: DataFrame, replacing: DataFrame) -> None:
        self.refreshes.commit(self.refreshes.next_version(), refreshed, replacing)
        self.refreshes.compact()


class QuoteRefresh:
    """A refresh that replaces the full price history of each of ``isins`` with its collected chart.

    Both ``write`` and ``overwrite`` list ISINs without a chart, and the reason, in ``output/skipped_securities``.
    """

    def __init__(self, answers: MarketResponses, isins: DataFrame, output: str):
        self.spark = isins.sparkSession
        self.output = output
        self.files = PriceFiles(self.spark, output)
        securities = isins.join(answers.resolved, "isin", "left")
        chart_quotes = build_quotes_from_series(
            get_chart_eligible_securities(securities, answers.attributes),
            answers.series,
        )
        self.fresh = materialize(chart_quotes.drop("kind"), "charted")
        # Materializing gives the list its own size statistics, so Spark can join it without shuffling price histories.
        self.refreshed = materialize(self.fresh.select("isin").distinct(), "refreshed")
        self.skipped = _with_skip_reason(
            securities.join(self.refreshed, "isin", "left_anti")
        )

    def applied_to(self, quotes: DataFrame) -> DataFrame:
        """Return ``quotes`` with the refresh applied, as they would be read back from the CSV store."""
        return self.files.store.as_read(
            lookup_join(quotes, self.refreshed, ["isin"], "left_anti").unionByName(
                self.fresh
            )
        )

    def overwrite(self, run_name: str = "") -> None:
        """Overwrite only the refreshed ISINs in an already initialized store."""
        run_concurrently(
            self.spark,
            lambda: self.files.overwrite(self.fresh, self._refreshed_by(run_name)),
            self._list_skipped,
        )

    def write(
        self,
        seed_quotes: DataFrame,
        seed_paths: Sequence[str],
        restore_skipped: bool = False,
    ) -> None:
        """Like ``overwrite``, but initialize the store from ``seed_quotes`` if its seed doesn't match ``seed_paths``.

        With ``restore_skipped``, the files of all requested ISINs end up matching ``applied_to(seed_quotes)``.
        """
        seed = fingerprint(self.spark, seed_paths)
        if self.files.seed() != seed:
            initialize_store = partial(
                self.files.start,
                self.applied_to(seed_quotes),
                seed,
                self._refreshed_by(""),
            )
            run_concurrently(self.spark, initialize_store, self._list_skipped)
            return
        self.overwrite()
        if restore_skipped:
            self.files.restore(self.skipped, seed_quotes)

    def _refreshed_by(self, run_name: str) -> DataFrame:
        return self.refreshed.withColumn("run", lit(run_name))

    def _list_skipped(self) -> None:
        write_table(self.skipped, f"{self.output}/skipped_securities")


def refresh_quote_histories(tables: Tables, isins: DataFrame, output: str) -> DataFrame:
    """Write a ``QuoteRefresh`` and return the store's contents, flagging whether each row's ISIN was ``refreshed``."""
    isins = materialize(isins, "wanted")
    refresh = QuoteRefresh(MarketResponses.decode(tables, isins), isins, output)
    refresh.write(tables["quotes"], [tables.path("quotes")])
    refresh_flags = refresh.refreshed.withColumn("refreshed", lit(True))
    stored_quotes = load_small_files(refresh.files.store.read(), "stored-quotes")
    return lookup_join(stored_quotes, refresh_flags, ["isin"]).fillna(
        {"refreshed": False}
    )


def _with_skip_reason(skipped: DataFrame) -> DataFrame:
    kind = col("kind")
    reason = (
        when(kind.isNull(), "unresolved")
        .when(kind == "bond", "bond")
        .when((kind == "stock") & get("venues", 0).isNull(), "no_eligible_venue")
        .otherwise("no_chart")
    )
    return skipped.select("isin", reason.alias("reason"))
