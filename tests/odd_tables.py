"""Small input tables with a high rate of edge cases. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from tallyfolio import schemas
from tallyfolio.settings import ASSET_TYPES
from tallyfolio.sources.catalogues import CATALOGUES
from tallyfolio.sources.folders import QUOTE_HEADERS
from tallyfolio.sources.pages import PAGE_LABELS
from tests.builders import answer

ACCOUNTS = ["007", "7", "a b", "a/b=c%", "счёт", *[f"acc{i}" for i in range(9)]]
ISINS = [*[f"I{i}" for i in range(8)], "i0", "Я 1"]
TYPES = [*ASSET_TYPES.values(), "Акции ", "unknown"]
FAILED_RESPONSES = [
    None,
    "",
    "<html>Try later<br>",
    '{"payload": {"accounts": [{',
    '{"status": "Error", "payload": {}}',
    "[]",
]
FIRST_DAY = datetime(2023, 11, 20)
NUM_DAYS = 228

# Covers one ISIN with three FIGIs, one ticker shared by two ISINs, null identifiers and the two currency pairs.
INSTRUMENTS = [
    *[(f"F{isin}", f"T{isin}", isin) for isin in ISINS],
    ("FI0x", "TI0", "I0"),
    ("EI0", "TI1", "I0"),
    ("Fnoticker", None, "I2"),
    ("Fnoisin", "TI3", None),
    ("Fusd", "USDRUB", None),
    ("Feur", "EURRUB", None),
]

BOUNDARY_VALUES = {
    schemas.STRING: ["", " ", "\0", "\U0001f600"],
    schemas.LONG: [2**63 - 1, -(2**63), 10**12 - 1],
    schemas.PRICE: ["999999999999.999999", "-999999999999.999999", "0.000001"],
    schemas.MONEY: [
        "999999999999999999.999999",
        "-999999999999999999.999999",
        "0.000001",
    ],
    schemas.DATE: [date.min, date.max],
    schemas.TIMESTAMP: [datetime.min, datetime.max],
}
EXTREME_SPLITS = [
    ("I6", 1e308),
    ("I6", 1e308),
    ("I7", 1e-308),
    ("I7", 1e-308),
    ("I4", 1e10),
]
UNIQUE_COLUMNS = dict(
    raw_operations="id",
    instruments="figi",
    quote_files="file_name",
    ledger_files="file_path",
)
UNIQUE_COLUMNS |= dict(income_announcements="announcement_id")


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = Random(seed)
    feed = _make_feed(rng)
    return {
        "raw_operations": feed,
        "instruments": [
            dict(figi=figi, ticker=ticker, isin=isin)
            for figi, ticker, isin in INSTRUMENTS
        ],
        "stock_splits": _make_splits(),
        "quotes": _make_quotes(rng),
        "account_payloads": _make_account_responses(rng),
        "balance_payloads": _make_balance_responses(rng),
        "operation_payloads": _make_operation_responses(rng, feed),
        "searches": _make_searches(rng),
        "charts": _make_charts(rng),
        "instrument_pages": _make_pages(rng),
        "quote_files": _make_quote_files(rng),
        "ledger_files": _make_ledger_files(rng),
        "income_announcements": _make_announcements(rng),
    }


def make_boundary_value_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate the edge-case tables plus rows with a random column set to a boundary value for its type."""
    rng = Random(seed)
    tables = make_edge_case_tables(seed)
    for table_name, rows in tables.items():
        key_column = UNIQUE_COLUMNS.get(table_name, "fetch_id")
        fields = [
            field
            for field in schemas.INPUT_TABLES[table_name]
            if field.name != key_column
        ]
        for i, row in enumerate(rng.sample(rows, 3 + len(rows) // 8)):
            field = rng.choice(fields)
            boundary_value = rng.choice(BOUNDARY_VALUES.get(field.dataType, [None]))
            rows.append(
                row
                | {
                    field.name: boundary_value,
                    key_column: -i if key_column.endswith("_id") else f"x{i}",
                }
            )
    tables["stock_splits"] += [
        dict(isin=isin, date=date.max, ratio=ratio) for isin, ratio in EXTREME_SPLITS
    ]
    return tables


def _maybe_edge_case(rng: Random, default, *edge_cases, share: float = 0.06):
    return rng.choice(edge_cases or [None]) if rng.random() < share else default


def _random_timestamp(rng: Random) -> datetime:
    """Draw a timestamp from a small set, so that ties and gaps of exactly 30 minutes are frequent."""
    day = _maybe_edge_case(
        rng,
        rng.randrange(0, NUM_DAYS, 3),
        220,
        221,
        222,
        223,
        224,
        41,
        42,
        193,
        194,
        share=0.25,
    )
    return FIRST_DAY + timedelta(
        days=day, minutes=rng.choice([0, 600, 630, 661, 690, 1439])
    )


def _make_operation(rng: Random, timestamp: datetime) -> dict:
    operation_type = _maybe_edge_case(
        rng, rng.choice(["Buy", "Buy", "Sell", "BuyCard", "SELL"]), "BUY_CARD", None
    )
    operation_type = _maybe_edge_case(
        rng,
        operation_type,
        "BrokerCommission",
        "PayIn",
        "PayOut",
        "Dividend",
        "Coupon",
        "TaxCoupon",
        share=0.2,
    )
    quantity = rng.choice([5, 5, 5, 10, 3])
    price = rng.choice([100, 100, 101.25, 97.123457, 200, 300])
    fills = [
        {"price": price, "quantity": quantity - 1},
        {"price": _maybe_edge_case(rng, price, None, price + 0.01), "quantity": 1},
    ]
    iso_timestamp = timestamp.isoformat() + rng.choice(["", "Z", ".5+03:00", "-04:00"])
    invalid_dates = (
        None,
        "",
        "2024-02-30T10:00:00",
        "2014-12-31T23:59:59",
        "2024-03-01 10:00:00",
        "2024-03-01T24:00:00",
    )
    return {
        "status": _maybe_edge_case(
            rng, "Done", "DONE", "Decline", "Progress", " Done", None, share=0.15
        ),
        "operation_type": operation_type,
        "instrument_type": _maybe_edge_case(
            rng, "Stock", "Etf", "Bond", "Currency", None, share=0.15
        ),
        "figi": _maybe_edge_case(
            rng, rng.choice(INSTRUMENTS)[0], "FI0", "FI0x", "unlisted", None, share=0.2
        ),
        "date": _maybe_edge_case(rng, iso_timestamp, *invalid_dates),
        "currency": _maybe_edge_case(rng, "RUB", "rub", "USD", "EUR", None, share=0.15),
        "price": _maybe_edge_case(rng, price, None, 0, -1),
        "payment": _maybe_edge_case(
            rng,
            round(
                quantity * price * (1 if operation_type in ("Sell", "SELL") else -1), 6
            ),
            None,
            0,
            7,
        ),
        "quantity": quantity,
        "quantity_executed": _maybe_edge_case(rng, quantity, None, 0, -2),
        "commission": rng.choice([None, {"value": None}, {"value": -1.5}]),
        "is_margin_call": _maybe_edge_case(rng, False, True, None),
        "trades": _maybe_edge_case(
            rng, json.dumps(fills), None, "[]", "{}", '[{"price": 1', "[null, {}]"
        ),
    }


def _make_feed(rng: Random) -> list[dict]:
    rows = []
    for account in ACCOUNTS:
        for operation_id in range(
            700 if account == "007" else rng.choice([3, 90, 120, 150])
        ):
            timestamp = _random_timestamp(rng)
            record = {
                **_make_operation(rng, timestamp),
                "account": account,
                "id": str(operation_id),
                "received_at": timestamp,
            }
            rows += [record] * _maybe_edge_case(rng, 1, 2, 3)
            while rng.random() < 0.2:
                new_values = _make_operation(rng, _random_timestamp(rng))
                corrections = {
                    name: new_values[name] for name in rng.sample(sorted(new_values), 4)
                }
                received_at = record["received_at"] + rng.choice(
                    [timedelta(minutes=30), timedelta(days=50)]
                )
                record = {**record, **corrections, "received_at": received_at}
                rows.append(record)
    rng.shuffle(rows)
    return rows


def _make_splits() -> list[dict]:
    valid = [
        ("I0", "2023-12-20", 2),
        ("I0", "2024-03-01", 1 / 3),
        ("I1", "2024-09-01", 1.5),
        ("I2", "2024-01-01", 0.1),
    ]
    duplicates = [("I3", "2024-02-03", 2)] * 2
    invalid = [
        ("I4", "2024-01-05", ratio)
        for ratio in (0, -2, float("nan"), float("inf"), None)
    ]
    splits = [*valid, *duplicates, *invalid, (None, "2024-01-05", 2), ("I5", None, 2)]
    return [
        dict(isin=isin, date=split_date, ratio=ratio)
        for isin, split_date, ratio in splits
    ]


def _make_quotes(rng: Random) -> list[dict]:
    rows = []
    for i, isin in enumerate(ISINS[:-2] + ISINS[-1:]):
        price = 100.0
        for day in range(i * 2, NUM_DAYS):
            if day % 7 > 4 or rng.random() < 0.1 or 60 < day - 9 * i < 75:
                continue
            price = price if isin == "I5" else round(price * rng.uniform(0.94, 1.06), 6)
            for _ in range(_maybe_edge_case(rng, 1, 2, 3, share=0.15)):
                row = {
                    "isin": isin,
                    "dt": FIRST_DAY
                    + timedelta(days=day, hours=rng.choice([0, 0, 23.9999])),
                    "close_price": _maybe_edge_case(
                        rng, price, None, None, 0, -1, price * 10
                    ),
                    "asset_type": _maybe_edge_case(
                        rng, None if isin == "I7" else TYPES[i % 6], None, None, *TYPES
                    ),
                    "geography": _maybe_edge_case(
                        rng, None, "Север, Восток", ' "Юг"\r\n', "", "all"
                    ),
                    "currency": _maybe_edge_case(rng, None, "RUB", "USD"),
                }
                rows.append(row)
    rng.shuffle(rows)
    return rows


def _make_response_log(rng: Random, body, stale_body, **key_fields) -> list[dict]:
    """Return a stale response, the current response (same timestamp, higher ID) and a later failed response."""
    return [
        answer(stale_body, **key_fields),
        answer(body, **key_fields),
        answer(rng.choice(FAILED_RESPONSES), "2024-07-03", **key_fields),
    ]


def _make_account_responses(rng: Random) -> list[dict]:
    def make_payload(*entries) -> dict:
        accounts = [
            dict(broker_account_type=account_type, broker_account_id=account)
            for account_type, account in entries
        ]
        return {"payload": {"accounts": accounts}}

    rows = [answer(failure, owner="unlucky") for failure in FAILED_RESPONSES]
    rows += _make_response_log(
        rng, make_payload(), make_payload(("Main", "007")), owner="left"
    )
    rows += _make_response_log(
        rng,
        make_payload(("Savings", 7), ("savings", "007"), (None, "acc8")),
        make_payload(),
        owner="bare",
    )
    for i, account in enumerate(ACCOUNTS[:-2]):
        account_type = "Savings" if i % 2 else "Main"
        rows += _make_response_log(
            rng,
            make_payload(
                (account_type, "replaced"),
                (account_type, account),
                (account_type, None),
            ),
            make_payload(),
            owner=f"o{i}",
        )
    return rows


def _make_balance_responses(rng: Random) -> list[dict]:
    def make_payload() -> dict:
        balances = [
            {
                "currency": rng.choice(["RUB", "rub", "Usd", " RUB", None]),
                "balance": rng.choice([10.5, "-3.25", 7, None, "n/a", "1e3", True]),
            }
            for _ in range(rng.randrange(4))
        ]
        return {"payload": {"currencies": balances}}

    return [
        row
        for account in [*ACCOUNTS[1:], "idle"]
        for row in _make_response_log(
            rng, make_payload(), make_payload(), account=account
        )
    ]


def _make_operation_responses(rng: Random, feed: list[dict]) -> list[dict]:
    def make_entry(row: dict) -> dict:
        fields = {
            name: value
            for name, value in row.items()
            if name not in ("account", "received_at", "trades")
        }
        overrides = (
            {"id": None},
            {"id": "new" + row["id"]},
            {"payment": "-12.5"},
            {"price": "-"},
            {"id": ' a,"b"\n'},
        )
        return fields | _maybe_edge_case(
            rng,
            {},
            *overrides,
            {"quantity_executed": "4"},
            {"quantity": 2.5},
            {"figi": ""},
            share=0.2,
        )

    def make_payload(account: str) -> dict:
        operations = [
            make_entry(row)
            for row in feed
            if row["account"] == account and rng.random() < 0.9
        ]
        return {"payload": {"operations": operations}}

    rows = _make_response_log(
        rng, make_payload("nobody"), make_payload("acc1"), account="acc1"
    ) + [answer(None, account="acc2")]
    for account in [*ACCOUNTS[:6], ACCOUNTS[-1]]:
        rows += _make_response_log(
            rng, make_payload(account), make_payload("acc3"), account=account
        )
    return rows


def _make_searches(rng: Random) -> list[dict]:
    def make_result(total, *exchanges) -> dict:
        field_names = {
            field for fields in CATALOGUES.values() for field in fields.values()
        }
        hit = {
            name: rng.choice([f"//{name}/я/", name, rng.randrange(99), None])
            for name in sorted(field_names)
        }
        venues = [
            {"name": name, "id": f"v{i}", "id.numeric": i}
            for i, name in enumerate(exchanges)
        ]
        return {"total": total, "currentResults": [hit | {"trading_grounds": venues}]}

    exchange_names = (
        "Другая биржа",
        None,
        "МОСКОВСКАЯ БИРЖА",
        "московская биржа ",
        "Санкт-Петербургская биржа",
    )
    responses = [
        *[
            (isin, "stock", make_result(1, *exchange_names))
            for isin in ("I0", "I1", "Я 1", "untraded")
        ],
        *[(isin, "fund", make_result(1)) for isin in ("I0", "I3", "I4")],
        ("I0", "etf", make_result(2, *exchange_names)),
        ("I1", "etf", make_result(1, *exchange_names)),
        ("I2", "etf", make_result(1)),
        ("I3", "bond", make_result(1)),
        ("I5", "stock", make_result(1, "Другая биржа")),
        ("I6", "stock", {"total": 1, "currentResults": []}),
        ("I6", "Etf", make_result(1)),
    ]
    return [
        row
        for isin, kind, body in responses
        for row in _make_response_log(rng, body, make_result(1), isin=isin, kind=kind)
    ]


def _make_charts(rng: Random) -> list[dict]:
    def make_chart(num_points: int) -> list:
        start_ms = (FIRST_DAY.date() - date(1970, 1, 1)).days * 86_400_000
        timestamps = [
            start_ms + rng.randrange(NUM_DAYS) * 86_400_000 + rng.choice([0, 999])
            for _ in range(num_points)
        ]
        points = [
            [timestamp, _maybe_edge_case(rng, 90 + i / 7, None, "-")]
            for i, timestamp in enumerate(timestamps)
        ]
        edge_cases = (
            [[None, 1], [1420070399999, 2], [1420070400000, 3], [start_ms], []]
            if num_points
            else []
        )
        return [{"data": points + edge_cases}, {"data": [[start_ms, 5000]]}]

    point_counts = {isin: 0 if isin == "Я 1" else 150 for isin in [*ISINS, "untraded"]}
    return [
        row
        for isin, num_points in point_counts.items()
        for row in _make_response_log(
            rng, make_chart(num_points), make_chart(3), isin=isin
        )
    ]


def _make_pages(rng: Random) -> list[dict]:
    def make_page(*texts: str) -> str:
        labelled_texts = zip(PAGE_LABELS.values(), texts)
        items = [
            f'<li><span>{label}</span><div class="value">{text}</div>'
            for label, text in labelled_texts
        ]
        rng.shuffle(items)
        return f"<html><br><UL class='wide param_list'>{''.join(items)}</UL>"

    return [
        answer(make_page("Золото"), "2024-01-01", isin="I1"),
        answer(make_page("\n Облигации ", "Север, &amp; Юг", "<b>!</b>RUB"), isin="I1"),
        answer(None, "2024-07-05", isin="I1"),
        answer(f"<!-- {make_page('Акции')} -->{make_page('Золото', '')}", isin="I2"),
        answer(make_page("Акции", "Юг", "USD<br>note"), isin="I4"),
        answer("", isin="I5"),
    ]


def _make_csv(rng: Random, rows: list[dict]) -> str:
    """Serialize rows to CSV with a random column order and line terminator, occasionally dropping one column."""
    columns = rng.sample(
        sorted(rows[0]), len(rows[0]) - _maybe_edge_case(rng, 0, 1, share=0.2)
    )
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer,
        columns,
        extrasaction="ignore",
        lineterminator=rng.choice(["\n", "\r\n"]),
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def _make_quote_files(rng: Random) -> list[dict]:
    def make_row() -> dict:
        timestamp = _random_timestamp(rng)
        dt = _maybe_edge_case(
            rng,
            rng.choice([timestamp, timestamp.date()]),
            "n/a",
            "",
            "2024-1-5",
            timestamp.isoformat(),
            share=0.2,
        )
        price = rng.choice([10, 12.5, "", "-", "nan", "inf", "1e2"])
        return dict(
            zip(
                QUOTE_HEADERS.values(), [dt, price, rng.choice(TYPES), 'a,"b"\n c ', ""]
            )
        )

    files = {
        name: _make_csv(rng, [make_row() for _ in range(40)])
        for name in ("I0.csv", "I1.csv", "a.b.csv", "I2.CSV", "I3.txt")
    }
    files |= {
        "empty.csv": "",
        "header.csv": "dt,close_price\n",
        "unended.csv": "close_price,dt\n\n1,2024-01-01",
    }
    return [dict(file_name=name, content=content) for name, content in files.items()]


def _make_ledger_files(rng: Random) -> list[dict]:
    def make_row() -> dict:
        timestamp = _random_timestamp(rng)
        attributes = dict(
            figi="F",
            instrument_type="stock",
            operation_type="buy",
            ticker=' T,"1" ',
            isin=_maybe_edge_case(rng, "I0", ""),
        )
        amounts = dict(
            commission="",
            total_price=rng.choice([-10.5, "-"]),
            unit_price=1.05,
            count="10.0",
        )
        dt = _maybe_edge_case(rng, timestamp, "", timestamp.date(), share=0.2)
        return {"id": f"0{rng.randrange(9)}", "dt": dt, **attributes, **amounts}

    paths = (
        "007/operations.csv",
        "a b/operations.csv",
        "7/operations.csv",
        "x/y/operations.csv",
        "/operations.csv",
    )
    files = {path: _make_csv(rng, [make_row() for _ in range(20)]) for path in paths}
    files |= {
        "007/currencies.csv": "balance,currency\r\n1.5,rub\r\n-,usd\r\n",
        "empty/operations.csv": "",
    }
    return [dict(file_path=path, content=content) for path, content in files.items()]


def _make_announcements(rng: Random) -> list[dict]:
    def make_row(announcement_id: int) -> dict:
        pay_date = _random_timestamp(rng).date()
        return {
            "announcement_id": announcement_id,
            "isin": _maybe_edge_case(rng, rng.choice(ISINS)),
            "record_date": _maybe_edge_case(
                rng, pay_date - timedelta(days=rng.choice([0, 3]))
            ),
            "pay_date": _maybe_edge_case(rng, pay_date),
            "income_type": ["Dividend", "Coupon", None][announcement_id % 3],
            "amount_per_unit": _maybe_edge_case(rng, 1.4, 0, None, -1, share=0.2),
            "currency": _maybe_edge_case(rng, "RUB", "rub", "USD", None, share=0.2),
            "announced_at": FIRST_DAY + timedelta(days=rng.randrange(2)),
        }

    return [make_row(announcement_id) for announcement_id in range(1, 400)]
