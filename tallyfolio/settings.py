"""Defaults and constants shared by the jobs. No job depends on the system clock."""

from datetime import date, datetime

# Default report date for the built-in queries. Reports end on the previous day.
AS_OF = date(2024, 7, 1)

# Subsequent runs on a shared store treat quote site searches and charts fetched before this time as stale.
COLLECTED_SINCE = datetime(2024, 7, 8, 2)

# Models forecast the last quarter before the report date so that they can be evaluated against actuals.
FORECAST_FROM = date(2024, 4, 1)

# Operations and prices before this date are outside the retained history.
HISTORY_START = date(2015, 1, 1)

LEDGER_CURRENCY = "rub"
QUOTE_SITE = "https://quotes.example"

# Broker operation types, grouped by their effect on a portfolio.
BUY_TYPES = ("buy", "buy_card")
TRADE_TYPES = ("buy", "buy_card", "sell")
INCOME_TYPES = ("dividend", "coupon")
TAX_TYPES = ("tax_dividend", "tax_coupon")
COMMISSION_TYPE = "broker_commission"
CASH_TYPES = ("pay_in", "pay_out", "service_commission")

# Known values of the broker's enum columns. Unknown values are preserved too.
BROKER_ENUMS = {
    "status": ("done", "progress", "decline"),
    "operation_type": (
        *TRADE_TYPES,
        COMMISSION_TYPE,
        *INCOME_TYPES,
        *TAX_TYPES,
        *CASH_TYPES,
    ),
    "instrument_type": ("stock", "etf", "bond", "currency"),
    "currency": ("rub", "usd", "eur"),
}

# Maps the ticker of each rouble FX pair to its foreign currency.
CURRENCY_TICKERS = {"USDRUB": "usd", "EURRUB": "eur"}
CURRENCIES = (LEDGER_CURRENCY, *CURRENCY_TICKERS.values())

# Maps report column names to the quote site's asset type labels.
ASSET_TYPES = {
    "equities": "Акции",
    "bonds": "Облигации",
    "gold": "Золото",
    "money_market": "Денежный рынок",
    "mixed": "Смешанный",
}
