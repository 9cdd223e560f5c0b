"""Check the uniqueness and not-null constraints that the jobs rely on. Other input values may be null or malformed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, to_json, xxhash64

from tallyfolio.sources.tables import NamedTables


class Expectation(NamedTuple):
    """Requires a unique, non-null ``key`` and non-null ``filled`` columns. ``copies`` allows exact duplicate rows."""

    key: Sequence[str] = ()
    filled: Sequence[str] = ()
    copies: bool = False


EXPECTATIONS = {
    "raw_operations": Expectation(key=["account", "id", "received_at"], copies=True),
    "instruments": Expectation(key=["figi"]),
    "quotes": Expectation(filled=["isin", "dt"]),
    "account_payloads": Expectation(key=["fetch_id"], filled=["owner", "fetched_at"]),
    "balance_payloads": Expectation(key=["fetch_id"], filled=["account", "fetched_at"]),
    "operation_payloads": Expectation(
        key=["fetch_id"], filled=["account", "fetched_at"]
    ),
    "searches": Expectation(key=["fetch_id"], filled=["isin", "kind", "fetched_at"]),
    "charts": Expectation(key=["fetch_id"], filled=["isin", "fetched_at"]),
    "instrument_pages": Expectation(key=["fetch_id"], filled=["isin", "fetched_at"]),
    "quote_files": Expectation(key=["file_name"], filled=["content"]),
    "ledger_files": Expectation(key=["file_path"], filled=["content"]),
}


def check_inputs(tables: NamedTables) -> DataFrame:
    """Run ``check_table`` on every table in ``EXPECTATIONS`` and union the results."""
    return reduce(
        DataFrame.unionByName,
        [check_table(name, tables[name]) for name in EXPECTATIONS],
    )


def check_table(name: str, df: DataFrame) -> DataFrame:
    """Count total rows, incomplete rows and ambiguous keys. Return one summary row, or none for an empty table."""
    key_columns, required_columns, allow_duplicates = EXPECTATIONS[name]
    is_incomplete = reduce(
        or_, [col(column).isNull() for column in (*key_columns, *required_columns)]
    )
    if allow_duplicates:
        # Hashing the columns directly skips nulls, so it would miss a value that has moved to another column.
        row_hash = xxhash64(to_json(struct("*")))
        is_ambiguous = F.min(row_hash) != F.max(row_hash)
    else:
        is_ambiguous = count("*") > 1 if key_columns else lit(False)
    key_stats = df.groupBy(lit(name).alias("table_name"), *key_columns).agg(
        count("*").alias("size"),
        count_if(is_incomplete).alias("incomplete"),
        is_ambiguous.alias("is_ambiguous"),
    )
    return key_stats.groupBy("table_name").agg(
        F.sum("size").alias("row_count"),
        F.sum("incomplete").alias("incomplete_rows"),
        count_if("is_ambiguous").alias("ambiguous_keys"),
    )
