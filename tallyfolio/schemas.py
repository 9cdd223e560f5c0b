"""Schema definitions for the input and output tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(24, 6)
PRICE = DecimalType(18, 6)
QUANTITY = DecimalType(18, 6)


def schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Raw broker feed, with one row per received operation state.
RAW_OPERATIONS = schema(
    account=STRING,
    id=STRING,
    status=STRING,
    operation_type=STRING,
    instrument_type=STRING,
    figi=STRING,
    date=STRING,
    currency=STRING,
    price=PRICE,
    payment=MONEY,
    quantity=LONG,
    quantity_executed=LONG,
    commission=schema(value=MONEY),
    is_margin_call=BOOLEAN,
    trades=STRING,
    received_at=TIMESTAMP,
)

# The broker identifies instruments by FIGI; the ISIN identifies the underlying security.
INSTRUMENTS = schema(figi=STRING, ticker=STRING, isin=STRING)

# ``date`` is the last trading day before the split; ``ratio`` is the number of new units per old unit.
STOCK_SPLITS = schema(isin=STRING, date=DATE, ratio=DOUBLE)

# Price history, already adjusted for splits.
QUOTES = schema(
    isin=STRING,
    dt=TIMESTAMP,
    close_price=PRICE,
    asset_type=STRING,
    geography=STRING,
    currency=STRING,
)

INPUT_TABLES = {
    "raw_operations": RAW_OPERATIONS,
    "instruments": INSTRUMENTS,
    "stock_splits": STOCK_SPLITS,
    "quotes": QUOTES,
    "account_payloads": schema(
        fetch_id=LONG, owner=STRING, fetched_at=TIMESTAMP, body=STRING
    ),
    "balance_payloads": schema(
        fetch_id=LONG, account=STRING, fetched_at=TIMESTAMP, body=STRING
    ),
    "operation_payloads": schema(
        fetch_id=LONG, account=STRING, fetched_at=TIMESTAMP, body=STRING
    ),
    "searches": schema(
        fetch_id=LONG, isin=STRING, kind=STRING, fetched_at=TIMESTAMP, body=STRING
    ),
    "charts": schema(fetch_id=LONG, isin=STRING, fetched_at=TIMESTAMP, body=STRING),
    "instrument_pages": schema(
        fetch_id=LONG, isin=STRING, fetched_at=TIMESTAMP, html=STRING
    ),
    "quote_files": schema(file_name=STRING, content=STRING),
    "ledger_files": schema(file_path=STRING, content=STRING),
    "income_announcements": schema(
        announcement_id=LONG,
        isin=STRING,
        income_type=STRING,
        record_date=DATE,
        pay_date=DATE,
        amount_per_unit=PRICE,
        currency=STRING,
        announced_at=TIMESTAMP,
    ),
}

# The latest state of each operation, regardless of status.
OPERATIONS = schema(
    account=STRING,
    id=STRING,
    dt=TIMESTAMP,
    status=STRING,
    operation_type=STRING,
    instrument_type=STRING,
    figi=STRING,
    currency=STRING,
    price=PRICE,
    payment=MONEY,
    quantity_executed=LONG,
    commission=MONEY,
    received_at=TIMESTAMP,
    first_received_at=TIMESTAMP,
)

# Settled operations on instruments. ``total_price`` is the cash flow, negative for a purchase.
LEDGER = schema(
    account=STRING,
    id=STRING,
    dt=TIMESTAMP,
    operation_type=STRING,
    instrument_type=STRING,
    figi=STRING,
    ticker=STRING,
    isin=STRING,
    count=QUANTITY,
    unit_price=PRICE,
    total_price=MONEY,
    commission=MONEY,
)

BALANCES = schema(
    account=STRING,
    position=IntegerType(),
    currency=STRING,
    balance=MONEY,
    fetched_at=TIMESTAMP,
)

_POSITION_FIELDS = dict(
    account=STRING,
    date=DATE,
    isin=STRING,
    figi=STRING,
    ticker=STRING,
    instrument_type=STRING,
    quantity=QUANTITY,
    buy_price=MONEY,
)
_QUOTE_FIELDS = dict(
    close_price=PRICE, asset_type=STRING, geography=STRING, currency=STRING
)

# One row per open position and day. ``buy_price`` is the net cash invested to date.
VALUATION = schema(
    **_POSITION_FIELDS,
    avg_price=DOUBLE,
    **_QUOTE_FIELDS,
    profit_money=MONEY,
    profit_percent=DOUBLE,
)

# Securities whose stored prices were loaded from a chart, with the run that wrote them.
QUOTE_REFRESHES = schema(isin=STRING, run=STRING)

# The incremental valuation appended by nightly runs, and the state persisted between runs.
ROLLING_VALUATION = StructType(
    [*VALUATION[:2], StructField("as_of", DATE), *VALUATION[2:]]
)
POSITION_STATE = schema(**_POSITION_FIELDS, **_QUOTE_FIELDS)

# Tables maintained by the streaming jobs.
CLOSING_QUOTES = schema(
    isin=STRING, date=DATE, dt=TIMESTAMP, **_QUOTE_FIELDS, received=LONG
)
MONTH_BOUNDARY_PRICES = schema(
    isin=STRING,
    month=DATE,
    first=schema(date=DATE, close_price=PRICE),
    last=schema(date=DATE, close_price=PRICE),
)
LATEST_PRICES = schema(isin=STRING, quote_dt=TIMESTAMP, close_price=PRICE)
LIVE_POSITIONS = schema(
    account=STRING,
    isin=STRING,
    quantity=QUANTITY,
    buy_price=MONEY,
    close_price=PRICE,
    quote_dt=TIMESTAMP,
    profit_money=MONEY,
)
CANDLES = schema(
    isin=STRING,
    date=DATE,
    open_price=PRICE,
    high_price=PRICE,
    low_price=PRICE,
    close_price=PRICE,
    trades=LONG,
    volume=MONEY,
    vwap=DOUBLE,
)
ORDER_MESSAGES = schema(account=STRING, id=STRING, figi=STRING, received_at=TIMESTAMP)
SESSIONS = schema(
    account=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    deliveries=LONG,
    orders=LONG,
    figis=LONG,
)
PRICE_ALERTS = schema(
    account=STRING,
    isin=STRING,
    date=DATE,
    previous_date=DATE,
    previous_price=PRICE,
    close_price=PRICE,
    quantity=QUANTITY,
    loss=DOUBLE,
)
