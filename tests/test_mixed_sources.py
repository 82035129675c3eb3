"""Tests for sources with differing date, number and postal code formats. The malformed records are synthetic."""

from datetime import date

import pytest
from starloom.functions.dates import parse_date
from starloom.streaming.feed import FEED_SCHEMA
from tests.exports import LINES
from tests.support import collect_sorted_rows, table

NONSTANDARD_LINES = [
    LINES[4].replace("02-29-2012", "2/29/12").replace("50.0,1,", " 50.0,1.0,"),
    LINES[5].replace("12-31-2013,01-02-2014", "12/31/13,1/2/14"),
]


def test_two_digit_years_map_to_1969_through_2068(spark):
    short_year_df = table(
        spark, "text string", [("12/31/68",), ("1/1/69",), ("2/29/72",), ("2/29/00",)]
    )
    expected = [
        date(1969, 1, 1),
        date(1972, 2, 29),
        date(2000, 2, 29),
        date(2068, 12, 31),
    ]
    assert collect_sorted_rows(
        short_year_df.select(parse_date("text", "M/d/yy"))
    ) == list(zip(expected))
    full_year_df = table(spark, "text string", [("1/1/2069",)])
    assert collect_sorted_rows(full_year_df.select(parse_date("text", "M/d/yyyy"))) == [
        (date(2069, 1, 1),)
    ]
