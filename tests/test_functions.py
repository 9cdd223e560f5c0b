"""Edge case tests for the column expressions. All malformed JSON, CSV and HTML inputs are synthetic."""

from __future__ import annotations

import csv
import io
import re
from datetime import date, datetime
from decimal import Decimal
from itertools import chain, product
from random import Random

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, transform

from tallyfolio.functions import dates, numbers, series, text
from tallyfolio.functions.csv_text import csv_fields, split_csv_records
from tallyfolio.functions.html_text import parse_parameters
from tallyfolio.functions.json_text import (
    has_json_array,
    is_json,
    may_have_list,
    parse_first_entry,
    parse_json,
)
from tallyfolio.settings import BROKER_ENUMS

CASE_CONVERTERS = (
    str.lower,
    str.upper,
    str.title,
    lambda word: word.title().replace("_", ""),
)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", column_fn(col("value"))).collect()) == cases
        )

    return assert_cases


def test_snake_case(check):
    cases = {
        "BuyCard": "buy_card",
        "BUY_CARD": "buy_card",
        " aBcD": " a_bc_d",
        "яЯ": "яя",
        None: None,
    }
    check(text.snake_case, cases)


def test_build_site_url(check):
    check(
        lambda link: text.build_site_url(link, "https://s/"),
        {"//a/b//": "https://s/a/b", "": "https://s/", None: None},
    )


def test_wall_clock_ignores_offsets_and_session_timezone(check):
    invalid = [
        "2021-02-29T00:00:00",
        "2021-03-01 01:30:00",
        "2021-3-1T1:30:00+03:00",
        "2021-03-01",
        "",
        None,
    ]
    valid = {
        "2021-03-01T01:30:00.5+03:00": datetime(2021, 3, 1, 1, 30),
        "2023-09-03T00:30:00Z": datetime(2023, 9, 3, 0, 30),
    }
    check(dates.wall_clock, valid | dict.fromkeys(invalid))


def test_epoch_millis_are_floored(check):
    cases = {
        1614556800999: datetime(2021, 3, 1),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        2**62: None,
        None: None,
    }
    check(dates.from_epoch_millis, cases, "long")
    moscow_cases = {1614556800000: datetime(2021, 3, 1, 3)}
    check(
        lambda millis: dates.from_epoch_millis(millis, "Europe/Moscow"),
        moscow_cases,
        "long",
    )


def test_explode_days_and_months_skip_reversed_ranges(spark):
    ranges_df = spark.createDataFrame(
        [(date(2023, 12, 31), date(2024, 1, 1)), (date(2024, 3, 1), date(2024, 1, 5))],
        "a date, b date",
    )
    assert [
        row[0].day for row in ranges_df.select(dates.explode_days("a", "b")).collect()
    ] == [31, 1]
    assert [
        row[0] for row in ranges_df.select(dates.explode_months("a", "b")).collect()
    ] == [date(2023, 12, 1), date(2024, 1, 1)]


def test_percentages_round_half_to_even(check):
    check(
        numbers.round_percent,
        {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, -0.125: -0.12, None: None},
        "double",
    )


def test_parses_decimals_and_integers(check):
    invalid = dict.fromkeys(
        ["-", "", "NaN", "inf", "1,5", "true", "1e99", "1e-999999999", None]
    )
    decimals = {
        "10.0": 10,
        "-.5": Decimal("-0.5"),
        "1e2": 100,
        "0.0000005": Decimal("0.000001"),
    }
    check(lambda value: numbers.parse_decimal(value, numbers.PRICE), decimals | invalid)
    check(
        numbers.read_whole_number,
        {"10.0": 10, str(2**63 - 1): 2**63 - 1, str(2**63): None, "2.5": None}
        | invalid,
    )


def test_json_parsing_requires_fully_valid_document(check):
    invalid = [
        '{"a": [1]} x',
        '{"a": [1]}]',
        '{"a": [1]}{}',
        '{"a": [1]},1',
        '{"a": [1], "b": [',
        "{'a': [1]}",
    ]
    invalid += [
        '{"a": [01]}',
        '{"a": [1.]}',
        '{"a": [-]}',
        '{1: 2, "a": []}',
        '{"a": ["1]}',
        '{"a": ["\\',
    ]
    unexpected = [
        '{"a": [NaN]}',
        '{"a": [1,]}',
        '{"a": "[1]"}',
        '{"A": [1]}',
        '[{"a": [1]}]',
        "null",
        "",
        None,
    ]
    valid = {
        ' {"a": [123456789012.123456, "7", null]}\n': [
            "123456789012.123456",
            "7",
            None,
        ],
        '{"a": []}': [],
        '{"b": 1, "b": 2, "a": [123456789012345.123456, -1.50E+2]}': [
            "123456789012345.123456",
            "-1.50E+2",
        ],
        r'{"\u0061": ["\"1\\", "$1 _", "", true, [1], {}]}': [
            '"1\\',
            "$1 _",
            "",
            "true",
            None,
            None,
        ],
    }
    check(
        lambda body: parse_json(body, "struct<a: array<string>>")["a"],
        valid | dict.fromkeys(invalid + unexpected),
    )
    check(
        lambda body: has_json_array(body, ["a"]),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid + unexpected, False),
    )
    check(may_have_list, dict.fromkeys(valid, True))


def test_suffix_check_rejects_truncated_responses_without_false_negatives(check):
    complete = [
        "[]",
        "[{}]",
        '{"a": []}' + " " * 100,
        *[f'{{"a": ["{"я" * 50}"]}}{" " * padding}' for padding in (0, 1)],
    ]
    false_positives = ['{"a": [{"b": []}', '{"a": ["' + "я" * 50 + '", {"b": []}\r\n']
    rejected = [
        '{"a": [[1]',
        '{"a": [{"b": []}, ',
        '{"a": [{"b": []}' + " " * 100,
        '{"status": "Error"}',
        "",
        None,
    ]
    cases = dict.fromkeys(complete + false_positives, True) | dict.fromkeys(
        rejected, False
    )
    check(lambda body: may_have_list(body).eqNullSafe(True), cases)


def test_is_json_accepts_valid_documents_and_rejects_malformed_or_trailing_content(
    check,
):
    valid = [
        '{"x":1,"x":2}',
        "null",
        ' "text" ',
        "1e999",
        "9" * 5000,
        "[" * 3000 + "]" * 3000,
    ]
    invalid = [
        '1,"k":2',
        "1,2",
        '1],"k":[2',
        '1,"end":0}',
        '1],"end":0}',
        '"a\nb"',
        '"\\x"',
        "nul",
        " ",
        "",
        None,
    ]
    check(is_json, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


def test_parse_first_entry_requires_valid_array(check):
    invalid = [
        '[{"a": [1]}, {"a": [',
        '[{"a": [1]}] x',
        '{"a": [1]}',
        '[7, {"a": [1]}]',
        "[null]",
        "[]",
        "",
        None,
    ]
    valid = {'[{"a": [1.10]}, {"a": [2]}, 3]': ["1.10"], '[{"a": []}]': []}
    check(
        lambda body: parse_first_entry(body, "struct<a: array<string>>")["a"],
        valid | dict.fromkeys(invalid),
    )


def test_csv_splitting_round_trips_python_csv_writer_output(check):
    rng, cases = Random(1), {}
    for _ in range(200):
        rows = [
            ["".join(rng.choices('aя ,"\n\r', k=rng.randrange(4))) for _ in range(3)]
            for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows(rows)
        cases[buffer.getvalue()] = rows
    cases |= {
        "": [],
        '\ufeffa,5" disk\n\nb,c': [["a", '5" disk'], ["b", "c"]],
        '"' + 'x""' * 50_000 + '"': [['x"' * 50_000]],
    }
    check(lambda content: transform(split_csv_records(content), csv_fields), cases)


@pytest.mark.parametrize(
    ("items", "value"),
    [
        ("<li><span>L</span><div class=value> a&amp;b&nbsp;</div></li>", " a&b\xa0"),
        ("<LI><DIV CLASS='big value_cell'>a<br>b</DIV><SPAN>L</SPAN></LI>", "a"),
        (
            "<li><span>L</span><div class=hint>no</div><div class=value><b>no</b>a</div></li>",
            "a",
        ),
        ("<li><span>L</span><div class=value><div>no</div>a</div></li>", "a"),
        (
            "<li><span>L</span><div class=value></div><li><span>L</span><div class=value>a",
            "a",
        ),
        ("<li><span>L</span><div class=value>1 < 2<!-- note -->b</div></li>", "1 < 2"),
        ("<li><span>L</span><ul><li>no</ul><div class=value>a</div></li>", "a"),
        ("<li><span>L</span></b><p>note<div class=value>a</div></li>", "a"),
        ("<li><span>L</span><div class=value>a</di", "a"),
        ("<li><span>L</span><li><div class=value>no</div></li>", None),
        ("<li><span>L:</span><div class=value>no</div></li>", None),
        ("<li><b><span>L</span></b><div class=value>no</div></li>", None),
        ("<li><span>L</span><div><div class=value>no</div></div></li>", None),
        ("<li><ul><li><span>L</span><div class=value>no</div></li></ul></li>", None),
        ("</ul><ul class=menu><li><span>L</span><div class=value>no</div></li>", None),
        ("<!-- <li><span>L</span><div class=value>no</div></li> -->", None),
        ("<script>'<li><span>L</span><div class=value>no</div></li>'</script>", None),
        ("<![foo]><li><span>L</span><![ ]><div class=value>a</div></li>", "a"),
        (
            "&#"
            + "9" * 5000
            + ";<li><span>L</span><div class=value>&#0000000000097;</div></li>",
            "a",
        ),
        ("<![broken <li &#" + "9" * 5000 + ";", None),
    ],
    ids=lambda case: str(case)[:60],
)
def test_parse_parameters_from_html(items, value):
    assert parse_parameters(
        f'<html><br><ul class="wide param_list">{items}', ["L", "other"]
    ) == [value, None]


def test_snake_case_with_enum_lookup_matches_regex_conversion(check):
    words = [
        "".join(letters)
        for length in range(6)
        for letters in product("aA_яЯ", repeat=length)
    ]
    words += [
        convert(word)
        for enum_values in BROKER_ENUMS.values()
        for word in enum_values
        for convert in CASE_CONVERTERS
    ]
    cases = {word: re.sub("(?<=[a-z])(?=[A-Z])", "_", word).lower() for word in words}
    check(
        lambda value: text.snake_case(
            value, ["aa", "aa_aa", *chain(*BROKER_ENUMS.values())]
        ),
        cases,
    )


@pytest.mark.parametrize(("first", "last"), [(0, 30), (1, 29), (5, 6), (30, 30)])
def test_sliced_series_forward_fills_only_values_within_range(spark, first, last):
    prices = {30: 13, 0: 10, 4: 12, 5: None, 3: 11}
    month_df = spark.createDataFrame(prices.items(), "day int, price int")
    series_df = month_df.agg(series.collect_series("price", "day").alias("all"))
    series_df = series_df.select(
        series.slice_series("all", str(first), str(last)).alias("cut")
    )
    days_df = series_df.withColumn("day", explode(sequence(lit(-1), lit(last - first))))
    actual_rows = days_df.select(
        series.value_as_of("cut", "day"), series.last_value("cut")
    ).collect()

    expected_prices = [None]
    for day in range(first, last + 1):
        expected_prices.append(prices.get(day) or expected_prices[-1])
    assert actual_rows == [(price, expected_prices[-1]) for price in expected_prices]


def test_series_deduplicates_consecutive_values_without_losing_them_in_slices(spark):
    month_df = spark.createDataFrame(
        [(0, "x"), (1, "x"), (4, "x"), (5, "y"), (6, "y"), (8, "x")],
        "day int, kind string",
    )
    series_df = month_df.agg(series.collect_series("kind", "day").alias("all"))
    expected_slices = {
        (0, 30): (["x", "y", "x"], 0b100100001),
        (2, 6): (["x", "y"], 0b1100),
        (6, 7): (["y"], 1),
        (2, 3): ([], 0),
    }
    actual_slices = series_df.select(
        *[
            series.slice_series("all", str(first), str(last))
            for first, last in expected_slices
        ]
    ).first()
    assert [tuple(series_slice) for series_slice in actual_slices] == list(
        expected_slices.values()
    )
