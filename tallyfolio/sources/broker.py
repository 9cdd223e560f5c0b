"""Parse the broker's JSON responses: accounts per owner, and cash balances and operation history per account."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, max_by, posexplode, when

from tallyfolio.functions.columns import with_expensive_columns
from tallyfolio.functions.dates import wall_clock
from tallyfolio.functions.json_text import has_json_array, parse_json
from tallyfolio.functions.numbers import MONEY, PRICE, parse_decimal, read_whole_number
from tallyfolio.functions.text import normalize_broker_enum
from tallyfolio.settings import HISTORY_START
from tallyfolio.sources.answers import (
    deal_entries,
    get_failed_responses,
    get_latest_valid_responses,
    parse_latest_valid_responses,
)
from tallyfolio.sources.tables import NamedTables

# Maps each payload list to its response log table and request key column.
RESPONSE_LOGS = {
    "accounts": ("account_payloads", "owner"),
    "currencies": ("balance_payloads", "account"),
    "operations": ("operation_payloads", "account"),
}

# Entry schema of each payload list. Numbers are declared as strings because they may be quoted or unquoted.
ENTRY_SCHEMAS = {
    "accounts": "struct<broker_account_type: string, broker_account_id: string>",
    "currencies": "struct<currency: string, balance: string>",
    "operations": """struct<
        id: string, status: string, operation_type: string, instrument_type: string, figi: string,
        date: string, currency: string, price: string, payment: string, quantity: string,
        quantity_executed: string, commission: struct<value: string>, is_margin_call: string>""",
}


def parse_payload_list(name: str) -> Column:
    """Parse the array at ``payload.<name>`` in the response body, or return null if the response is invalid."""
    return parse_json(
        "body", f"struct<payload: struct<{name}: array<{ENTRY_SCHEMAS[name]}>>>"
    )["payload"][name]


def has_payload_list(name: str) -> Column:
    """Check whether the response body has an array at ``payload.<name>``, without parsing its entries."""
    return has_json_array("body", ["payload", name])


def parse_broker_accounts(account_payloads: DataFrame) -> DataFrame:
    """Return one account per owner and account type, keeping the last complete entry if a response repeats a type."""
    responses = get_latest_valid_responses(
        account_payloads, ["owner"], parse_payload_list("accounts")
    )
    entries = responses.select("owner", posexplode("content").alias("place", "entry"))
    return (
        entries.select("owner", "place", "entry.*")
        .dropna(subset=["broker_account_type", "broker_account_id"])
        .groupBy("owner", "broker_account_type")
        .agg(max_by("broker_account_id", "place").alias("account"))
    )


def get_accounts_by_type(
    account_payloads: DataFrame, account_type: str | None
) -> DataFrame:
    """Return ``owner`` and ``account`` for the given account type, or for all types if it is ``None``."""
    accounts = parse_broker_accounts(account_payloads)
    if account_type is not None:
        accounts = accounts.filter(col("broker_account_type") == account_type)
    return accounts.select("owner", "account")


def get_latest_balance_responses(balance_payloads: DataFrame) -> DataFrame:
    """Return the latest valid balance response for each account, even if it lists no balances."""
    return get_latest_valid_responses(
        balance_payloads, ["account"], parse_payload_list("currencies")
    )


def parse_cash_balances(balance_payloads: DataFrame) -> DataFrame:
    """Explode each account's latest valid balance response into rows, numbered in the broker's order."""
    responses = get_latest_balance_responses(balance_payloads)
    return responses.select(
        "account", "fetched_at", posexplode("content").alias("place", "entry")
    ).select(
        "account",
        (col("place") + 1).alias("position"),
        lower("entry.currency").alias("currency"),
        parse_decimal("entry.balance", MONEY).alias("balance"),
        "fetched_at",
    )


def get_latest_histories(operation_payloads: DataFrame) -> DataFrame:
    """Materialize each account's latest valid history with one row per ``entry``, or one null entry if it is empty.

    Superseded responses are not parsed, and long histories are distributed across tasks.
    """
    parse_responses = partial(
        deal_entries,
        path=["payload", "operations"],
        entry_schema=ENTRY_SCHEMAS["operations"],
    )
    return parse_latest_valid_responses(operation_payloads, "account", parse_responses)


def get_fetched_accounts(histories: DataFrame) -> DataFrame:
    """Return the distinct ``account`` values in the output of ``get_latest_histories``."""
    return histories.filter(col("position").isNull() | (col("position") == 1)).select(
        "account"
    )


def extract_history_entries(
    histories: DataFrame, date_from: date = HISTORY_START
) -> DataFrame:
    """Extract operations from ``get_latest_histories`` between ``date_from`` and the fetch time, as raw strings."""
    entries = with_expensive_columns(
        histories.select("account", "position", "fetched_at", "entry.*"),
        {"dt": wall_clock("date")},
    )
    return entries.filter(col("dt").between(lit(date_from), col("fetched_at")))


def parse_history_operations(
    histories: DataFrame, date_from: date = HISTORY_START
) -> DataFrame:
    """Convert ``extract_history_entries`` rows to the ledger's types and enum values. Invalid numbers become null."""
    margin_call = col("is_margin_call")
    return extract_history_entries(histories, date_from).select(
        "account",
        "position",
        "id",
        "dt",
        normalize_broker_enum("status").alias("status"),
        normalize_broker_enum("operation_type").alias("operation_type"),
        normalize_broker_enum("instrument_type").alias("instrument_type"),
        "figi",
        normalize_broker_enum("currency").alias("currency"),
        parse_decimal("price", PRICE).alias("price"),
        parse_decimal("payment", MONEY).alias("payment"),
        read_whole_number("quantity").alias("quantity"),
        read_whole_number("quantity_executed").alias("quantity_executed"),
        parse_decimal("commission.value", MONEY).alias("commission"),
        when(margin_call.isin("true", "false"), margin_call == "true").alias(
            "is_margin_call"
        ),
    )


def get_failed_broker_responses(logs: NamedTables) -> DataFrame:
    """Return all failed responses in ``RESPONSE_LOGS``, even superseded ones. ``answer`` names the requested list."""
    failed_responses = [
        get_failed_responses(logs[table], key, has_payload_list(name)).select(
            lit(name).alias("answer"), "*"
        )
        for name, (table, key) in RESPONSE_LOGS.items()
    ]
    return reduce(DataFrame.unionByName, failed_responses)
