"""Tests for parsing numbers, flags and dates. The malformed inputs are synthetic."""

from datetime import date
from itertools import product
from math import inf

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from rentlens.functions import parsing
from tests.market import create_df

CASES = {
    parsing.parse_money: {
        "$1,250.50": 1250.5,
        "$$5": 5,
        "$-5.00": -5,
        "$ 85 ": 85,
        "$1,0,50.5": 1050.5,
        "1e2": 100,
        **dict.fromkeys(
            [" $85", "nan", "Infinity", "1e999", "12d", "0x1p3", "5\n", "$", "", None]
        ),
    },
    parsing.parse_percent: {
        "95%": 95,
        "90 %": 90,
        "%1%0": 10,
        "%": None,
        "unrated": None,
    },
    parsing.parse_integer: {
        "9223372036854775807": 2**63 - 1,
        " -7 ": -7,
        **{"3.0": 3, "1e3": 1000, "+003": 3, "-2.50E1 ": -25, "-0.0e99": 0, "30e-1": 3},
        "9223372036854775807.0": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "1.5", "removed", "", "1e19", "1e-999999999"]
        ),
        **dict.fromkeys(["9223372036854775808.0", f"3.{'0' * 30}1"]),
    },
    parsing.parse_flag: {"t": 1, "f": 0, "T": None, " t": None, None: None},
    parsing.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2023-7-4", "2023-07-04 ", "2023-07-04T00", "0000-01-01"]
        ),
    },
}


def apply_parser(spark, parser, texts):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.select(parser(col("text"))).collect()]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parser_returns_value_or_null(spark, function):
    assert apply_parser(spark, function, CASES[function]) == list(
        CASES[function].values()
    )


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-(10**12), 10**12), min_size=1))
def test_formatted_money_round_trips(spark, cents):
    amounts = [value / 100 for value in cents]
    assert (
        apply_parser(
            spark, parsing.parse_money, [f"${amount:,.2f}" for amount in amounts]
        )
        == amounts
    )


def test_parse_money_matches_python_for_all_character_combinations(spark):
    def reference_parse(text):
        try:
            return float(text.lstrip("$").replace(",", ""))
        except ValueError:
            return None

    texts = [
        "$" + "".join(chars)
        for length in range(6)
        for chars in product("07.,-e $", repeat=length)
    ]
    expected = [
        None if value in (inf, -inf) else value for value in map(reference_parse, texts)
    ]
    assert apply_parser(spark, parsing.parse_money, texts) == expected


def test_month_and_weekday_labels_are_null_for_invalid_dates(spark):
    def build_labels(text):
        day = parsing.parse_date(text)
        return array(
            parsing.month_label(day), parsing.weekday_name(parsing.weekday_number(day))
        )

    assert apply_parser(spark, build_labels, ["2022-06-19", "soon"]) == [
        ["06/2022", "Sunday"],
        [None, None],
    ]
