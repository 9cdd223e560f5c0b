"""Identify the requests the collector must still complete before reports can cover every account and security."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    when,
)

from tallyfolio.operators.instruments import get_ledger_securities
from tallyfolio.plans.refresh import resolve_securities
from tallyfolio.sources import broker, catalogues, charts
from tallyfolio.sources.tables import Tables


def build_collection_backlog(tables: Tables, ledger: DataFrame) -> DataFrame:
    """Return the requests required by the listed accounts and ``ledger`` that have no valid response yet.

    ``attempts`` and ``last_attempt`` distinguish requests that were never made from those that keep failing.
    """
    required_requests = _get_required_requests(tables, ledger).withColumn(
        "is_needed", lit(True)
    )
    requests = required_requests.unionByName(
        _get_attempted_requests(tables), allowMissingColumns=True
    ).groupBy("request", "request_key")
    requests = requests.agg(
        count("fetched_at").alias("attempts"),
        F.max("fetched_at").alias("last_attempt"),
        (bool_or("is_needed") & (count_if("is_answered") == 0)).alias("is_open"),
    )
    return requests.filter("is_open").drop("is_open")


def _get_required_requests(tables: Tables, ledger: DataFrame) -> DataFrame:
    """Return all required requests. A catalogue search is required unless a higher-priority catalogue has matched."""
    kind = col("kind")
    searches = [
        when(
            kind.isNull() | (catalogues.catalogue_priority(kind) > rank),
            f"{name}_search",
        )
        for rank, name in enumerate(catalogues.CATALOGUES, start=1)
    ]
    security_requests = [
        *searches,
        when(charts.has_chart(), "chart"),
        when(kind.isin("etf", "fund"), "page"),
    ]
    securities = get_ledger_securities(ledger).join(
        resolve_securities(tables), "isin", "left"
    )
    listed_accounts = broker.parse_broker_accounts(tables["account_payloads"])

    def build_requests(df: DataFrame, key: str, *requests: Column) -> DataFrame:
        return df.select(
            explode(array(*requests)).alias("request"), col(key).alias("request_key")
        ).dropna()

    request_dfs = [
        build_requests(tables["account_payloads"], "owner", lit("accounts")),
        build_requests(
            listed_accounts, "account", lit("currencies"), lit("operations")
        ),
        build_requests(ledger, "figi", lit("instrument")),
        build_requests(securities, "isin", *security_requests),
    ]
    return reduce(DataFrame.unionByName, request_dfs)


def _get_attempted_requests(tables: Tables) -> DataFrame:
    def select_attempts(
        log_df: DataFrame, key: str, request: Column, is_valid: Column
    ) -> DataFrame:
        has_valid_response = is_valid.alias("is_answered")
        return log_df.select(
            request.alias("request"),
            col(key).alias("request_key"),
            "fetched_at",
            has_valid_response,
        )

    instruments = tables["instruments"].withColumn("fetched_at", lit(None))
    attempt_dfs = [
        select_attempts(
            tables["account_payloads"],
            "owner",
            lit("accounts"),
            broker.has_payload_list("accounts"),
        ),
        select_attempts(
            tables["balance_payloads"],
            "account",
            lit("currencies"),
            broker.has_payload_list("currencies"),
        ),
        select_attempts(
            tables["operation_payloads"],
            "account",
            lit("operations"),
            broker.has_payload_list("operations"),
        ),
        select_attempts(
            instruments, "figi", lit("instrument"), col("figi").isNotNull()
        ),
        select_attempts(
            tables["searches"],
            "isin",
            concat("kind", lit("_search")),
            catalogues.parse_search_result().isNotNull(),
        ),
        select_attempts(
            tables["charts"],
            "isin",
            lit("chart"),
            charts.parse_price_points().isNotNull(),
        ),
        select_attempts(
            tables["instrument_pages"], "isin", lit("page"), col("html").isNotNull()
        ),
    ]
    return reduce(DataFrame.unionByName, attempt_dfs)
