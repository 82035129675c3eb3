"""Edge-case tests for column functions."""

import csv
import io
import itertools
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.dates import CALENDAR_PARTS, first_fitting_style, parse_date
from starloom.functions.fields import (
    ends_inside_quotes,
    parse_number,
    parse_whole_number,
    split_record,
)
from starloom.functions.hashing import key_hash
from starloom.functions.money import cents, sum_quantity
from starloom.functions.text import code_through_number, fold_spelling, repair_encoding
from tests.support import table


def apply(spark, func, values, dtype="string"):
    rows = (
        table(spark, f"value {dtype}", [(value,) for value in values])
        .select(func(F.col("value")))
        .collect()
    )
    return dict(zip(values, (row[0] for row in rows)))


def test_parse_date_requires_valid_date_in_given_format(either_session):
    valid = {
        "3-4-2022": date(2022, 3, 4),
        "03-04-2022": date(2022, 3, 4),
        "2-29-2020": date(2020, 2, 29),
    }
    valid |= {"10-10-1582": date(1582, 10, 10), "12-31-9999": date(9999, 12, 31)}
    invalid = [
        None,
        "",
        "2-29-2021",
        "13-1-2022",
        "0-1-2022",
        "3/4/2022",
        "3-4-22",
        "3-4-20220",
        "003-4-2022",
        "1-1-0000",
    ]
    invalid += [
        " 3-4-2022",
        "3-4-2022 ",
        "3-4-2022\n",
        "3-4-2022 10:00:00",
        "2022-03-04",
        "٣-4-2022",
        "pending",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        apply(either_session, lambda text: parse_date(text, "m-d-y"), expected)
        == expected
    )


def test_date_format_detection_prefers_month_first(spark):
    expected = {
        "2014-3-4": "y-m-d",
        "2014/03/04 17:00:00": "y/m/d",
        "03-04-2014": "m-d-y",
        "3/4/2014": "m/d/y",
        "31-07-2012": "d-m-y",
        "13/1/2012": "d/m/y",
        "3-4/2014": None,
        "31-02-2012": None,
        "3-4-2014 25:00:00": None,
    }
    assert apply(spark, first_fitting_style, expected) == expected


def test_calendar_parts_at_year_boundary(either_session):
    df = table(either_session, "day date", [(date(2021, 1, 3),)])
    parts = (
        df.select(
            *(extract("day").alias(name) for name, extract in CALENDAR_PARTS.items())
        )
        .first()
        .asDict()
    )
    assert list(parts.values()) == [2021, 1, 1, 3, "January", 2020, 53, 7]


def test_cents_rounds_decimal_representation_half_up(spark):
    expected = {
        1.005: "1.01",
        -1.005: "-1.01",
        2.675: "2.68",
        0.004: "0.00",
        1e15: "1000000000000000.00",
    }
    assert apply(spark, cents, expected, "double") == {
        value: Decimal(text) for value, text in expected.items()
    }


def test_sum_quantity_avoids_long_overflow(either_session):
    df = table(either_session, "quantity long", zip([2**63 - 1, 2**63 - 1, None]))
    assert df.agg(sum_quantity("quantity")).first()[0] == 2**64 - 2


def test_number_parsing_is_strict(either_session):
    integers = {
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
        " 1": None,
        "": None,
    }
    floats = {
        "1.": 1.0,
        ".5": 0.5,
        "-1e3": -1000.0,
        "1d": None,
        "inf": None,
        "NaN": None,
        "1,5": None,
        "1\n": None,
    }
    assert apply(either_session, parse_whole_number, integers) == integers
    assert apply(either_session, parse_number, floats) == floats


def test_record_splitting_matches_stdlib_csv(spark):
    texts = [
        "".join(chars)
        for size in range(1, 7)
        for chars in itertools.product('é,"', repeat=size)
    ]
    has_open_quote = {
        text: len(list(csv.reader(io.StringIO(f"{text}\nx")))) == 1 for text in texts
    }
    assert (
        apply(spark, lambda line: ends_inside_quotes(line, False), texts)
        == has_open_quote
    )
    continuations = {
        text[1:]: is_open
        for text, is_open in has_open_quote.items()
        if text.startswith('"')
    }
    assert (
        apply(spark, lambda line: ends_inside_quotes(line, True), continuations)
        == continuations
    )
    fields = {
        text.encode("latin-1"): next(csv.reader([text]))
        for text in texts
        if not has_open_quote[text]
    }
    assert apply(spark, split_record, fields, "binary") == fields


def test_repair_encoding_only_repairs_mojibake(either_session):
    # The mis-encoded strings are synthetic test data.
    expected = {
        "JosÃ©": "José",
        "ÃƒÂ©": None,
        "Ã\x83Â©": "Ã©",
        "José": None,
        "plain": None,
        "Ã©€": None,
        None: None,
    }
    expected |= {
        "\xed\xa0\x80": None,
        "\xc0\x80": None,
        "\xf0\x9f\x98\x80": "\U0001f600",
    }
    assert apply(either_session, repair_encoding, expected) == expected


def test_text_normalization_preserves_accents(spark):
    expected = {" São\xa0\t PAULO\r\n": "são paulo", "\N{EM SPACE}A": "\N{EM SPACE}a"}
    assert apply(spark, fold_spelling, expected) == expected


def test_numeric_codes_are_formatted_as_float_strings(spark):
    expected = {
        "05408": "5408.0",
        "000": "0.0",
        "12345678": "12345678.0",
        None: "nan",
        "1" * 16: "1" * 16,
        "N/A": "N/A",
    }
    assert apply(spark, code_through_number, expected) == expected


def test_key_hash_depends_on_null_position(spark):
    keys_df = table(
        spark, "a string, b string", [("x", None), (None, "x"), (None, None), ("", "x")]
    )
    assert keys_df.select(key_hash("a", "b")).distinct().count() == 4
