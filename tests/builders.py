"""Builders for test input data. All accounts, securities and prices in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyfolio import schemas
from tallyfolio.plans.book import Book

_serial = count(1)


def to_arrow(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table, coercing dates, timestamps and decimals. Missing fields are null."""

    def coerce_value(value, data_type):
        if value is None:
            return None
        if isinstance(data_type, StructType):
            return {
                field.name: coerce_value(value.get(field.name), field.dataType)
                for field in data_type
            }
        if isinstance(data_type, DecimalType):
            return round(Decimal(str(value)), data_type.scale)
        if isinstance(value, str) and isinstance(data_type, DateType):
            return date.fromisoformat(value)
        if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
            return datetime.fromisoformat(value)
        return value

    return pa.Table.from_pylist(
        [coerce_value(row, schema) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a StructType or the name of an input table."""
    schema = schemas.INPUT_TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def write_parquet(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(rows, schemas.INPUT_TABLES[table_name]), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls last."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_delivery(operation_id: str, received_at: str, **fields) -> dict:
    """Build a feed row for a completed purchase of 10 units at 100 RUB. ``fields`` override the defaults."""
    defaults = dict(
        account="a",
        status="Done",
        operation_type="Buy",
        instrument_type="Stock",
        figi="F",
        currency="RUB",
    )
    amounts = dict(price=100, payment=-1000, quantity=10, quantity_executed=10)
    return {
        **defaults,
        **amounts,
        "date": "2024-06-03T10:00:00+03:00",
        "id": operation_id,
        "received_at": received_at,
        **fields,
    }


def answer(body, fetched_at: str = "2024-07-02", **fields) -> dict:
    """Build a response log row. The body is serialized as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "fetch_id": next(_serial),
        "fetched_at": fetched_at,
        "body": text,
        "html": text,
        **fields,
    }


def trade(day: int, isin: str | None, units, price, **fields) -> dict:
    """Build a March 2021 ledger row, a sale if ``units`` is negative. FIGI and ticker default to the ISIN."""
    identifiers = dict(
        account="a",
        id=f"{next(_serial):06d}",
        instrument_type="stock",
        figi=isin,
        ticker=isin,
        isin=isin,
    )
    amounts = dict(count=abs(units), unit_price=price, total_price=-units * price)
    return {
        **identifiers,
        **amounts,
        "dt": f"2021-03-{day:02d} 12:00",
        "operation_type": "sell" if units < 0 else "buy",
        **fields,
    }


def quote(
    day: int, isin: str, price, asset_type: str | None = "Акции", **fields
) -> dict:
    """Build a March 2021 quote row."""
    return {
        "isin": isin,
        "dt": f"2021-03-{day:02d}",
        "close_price": price,
        "asset_type": asset_type,
        **fields,
    }


def march_date(day: int) -> date:
    return date(2021, 3, day)


def make_book(
    spark: SparkSession, trades, quotes=(), splits=(), as_of: date = march_date(9)
) -> Book:
    """Build a ``Book`` from ledger rows, quotes and (isin, day, ratio) splits."""
    split_rows = [
        dict(isin=isin, date=march_date(day), ratio=float(ratio))
        for isin, day, ratio in splits
    ]
    market_tables = {
        "stock_splits": make_df(spark, "stock_splits", split_rows),
        "quotes": make_df(spark, "quotes", quotes),
    }
    return Book(make_df(spark, schemas.LEDGER, trades), market_tables, as_of)
