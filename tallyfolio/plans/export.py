"""Export per-account ledgers and cash balances from collected broker responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyfolio.operators.ledger import build_ledger, filter_accounts
from tallyfolio.sources import broker
from tallyfolio.sources.tables import Tables
from tallyfolio.storage.csv_store import balance_store, ledger_store
from tallyfolio.storage.files import write_table
from tallyfolio.storage.jobs import run_concurrently
from tallyfolio.storage.scratch import materialize

_PER_ACCOUNT_RESPONSE_TABLES = ("balance_payloads", "operation_payloads")
RESPONSE_TABLES = ("account_payloads", *_PER_ACCOUNT_RESPONSE_TABLES)
EXPORTED_ACCOUNTS = "exported_accounts"


class LedgerExport:
    """Ledger export for all listed accounts with a parseable history. ``exported`` has one row per such account.

    ``accounts`` and ``account_type`` are optional filters. ``ledger`` contains the same rows as the CSV output, so
    reports can use it without waiting for ``write``.
    """

    def __init__(
        self,
        tables: Tables,
        output: str,
        accounts: Sequence[str] | None = None,
        account_type: str | None = None,
    ):
        self.spark = tables.spark
        self.output = output
        self.accounts = accounts
        self.store = ledger_store(self.spark, f"{output}/operations")
        self._logs = {
            name: filter_accounts(tables[name], accounts)
            for name in _PER_ACCOUNT_RESPONSE_TABLES
        }
        self._logs["account_payloads"] = account_payloads = tables["account_payloads"]
        histories, listed_accounts = run_concurrently(
            self.spark,
            lambda: broker.get_latest_histories(self._logs["operation_payloads"]),
            lambda: materialize(
                broker.get_accounts_by_type(account_payloads, account_type).select(
                    "account"
                ),
                "listed",
            ),
        )
        self.exported = filter_accounts(
            broker.get_fetched_accounts(histories), listed_accounts
        )
        operations = broker.parse_history_operations(
            filter_accounts(histories, listed_accounts)
        )
        self.ledger = self.store.as_read(
            build_ledger(operations, tables["instruments"])
        )

    def write(self, materialized_ledger: DataFrame) -> None:
        """Write per-account CSV directories to ``output/operations`` and ``output/balances``, using a ``ledger`` copy.

        Exported accounts are overwritten even if they have no rows, and other accounts are unchanged. The exported
        accounts are listed in ``output/exported_accounts``, and invalid responses in ``output/unreadable_answers``.
        """

        def write_balances() -> None:
            balances = filter_accounts(
                broker.parse_cash_balances(self._logs["balance_payloads"]),
                self.exported,
            )
            store = balance_store(self.spark, f"{self.output}/balances")
            store.replace(materialize(balances, "balances"), keys=self.exported)

        run_concurrently(
            self.spark,
            lambda: self.store.replace(materialized_ledger, keys=self.exported),
            write_balances,
            lambda: write_table(self.exported, f"{self.output}/{EXPORTED_ACCOUNTS}"),
            lambda: write_table(
                broker.get_failed_broker_responses(self._logs),
                f"{self.output}/unreadable_answers",
            ),
        )

    def read_back(self) -> DataFrame:
        """Read the exported accounts' operations from the CSV files."""
        return filter_accounts(self.store.read(self.accounts), self.exported)


def export_ledgers(
    tables: Tables,
    output: str,
    accounts: Sequence[str] | None = None,
    account_type: str | None = None,
) -> DataFrame:
    """Write a ``LedgerExport`` and return its operations as stored."""
    export = LedgerExport(tables, output, accounts, account_type)
    export.write(materialize(export.ledger, "ledger"))
    return export.read_back()
