"""Instruments referenced by the ledger: distinct identifiers, unresolved securities and shared identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tallyfolio.operators.graphs import connected_components
from tallyfolio.operators.joins import lookup_join
from tallyfolio.storage.scratch import materialize


def get_ledger_securities(ledger: DataFrame) -> DataFrame:
    """Return the ledger's distinct ISINs, which are the securities that need prices."""
    return ledger.select("isin").dropna().distinct()


def get_distinct_instruments(ledger: DataFrame) -> DataFrame:
    """Return each distinct FIGI and ISIN in the ledger with its operation count."""
    identifiers = ledger.unpivot([], ["figi", "isin"], "code_type", "code").dropna()
    return identifiers.groupBy("code_type", "code").agg(count("*").alias("operations"))


def find_unresolved_instruments(
    ledger: DataFrame, resolved: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return the ledger's securities with no catalogue match, with usage counts and a ``searched`` flag."""
    operation_counts = (
        ledger.filter(col("isin").isNotNull())
        .groupBy("isin", "figi", "account")
        .count()
    )
    securities = operation_counts.groupBy("isin").agg(
        F.sum("count").alias("operations"),
        count_distinct("account").alias("accounts"),
        count_distinct("figi").alias("figis"),
    )
    searched_isins = (
        searches.select("isin").distinct().withColumn("searched", lit(True))
    )
    return (
        securities.join(resolved, "isin", "left_anti")
        .join(searched_isins, "isin", "left")
        .fillna({"searched": False})
    )


def group_linked_instruments(instruments: DataFrame) -> DataFrame:
    """Group FIGIs that are transitively linked by shared ISINs or tickers, and count each group's identifiers.

    FIGIs that share an identifier are linked only to the smallest of them, so the edge count is linear in the row count.
    """
    identifiers = instruments.unpivot(
        "figi", ["isin", "ticker"], "code_type", "code"
    ).dropna()
    representatives = identifiers.groupBy("code_type", "code").agg(
        F.min("figi").alias("other"), count("*").alias("sharing")
    )
    edges = lookup_join(
        identifiers,
        representatives.filter(col("sharing") > 1),
        ["code_type", "code"],
        "inner",
    )
    components = connected_components(edges.select(col("figi").alias("node"), "other"))

    members = instruments.join(
        components.withColumnRenamed("node", "figi"), "figi", "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "figi")), "members"
    )
    groups = members.groupBy("component").agg(
        F.min("figi").alias("group_figi"),
        count("*").alias("figis"),
        count_distinct("isin").alias("isins"),
        count_distinct("ticker").alias("tickers"),
    )
    return lookup_join(members, groups, ["component"], "inner").select(
        "figi", "group_figi", "figis", "isins", "tickers"
    )
