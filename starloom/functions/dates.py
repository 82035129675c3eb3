"""Date parsing and calendar attributes.

Nothing here depends on the session's time zone, locale or ANSI mode.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# In order of precedence: ambiguous values are parsed as month-first.
DATE_STYLES = ("y-m-d", "y/m/d", "m-d-y", "m/d/y", "d-m-y", "d/m/y")

# Three numeric parts, excluding year 0. The cast then requires four digits for the year and at most two for the rest.
_DATE_PATTERN = r"(?!0000)\d{1,4}+[-/]\d\d?+[-/](?!0000)\d{1,4}+"
_OPTIONAL_TIME = r"(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
# Upper bound for two-digit years, as in POSIX.
_MAX_TWO_DIGIT_YEAR = 2068


def parse_date(
    text: Column | str, style: Column | str, allow_time: bool = False
) -> Column:
    """Parse ``text`` as a date in the format ``style``; return null for invalid dates and non-matching text.

    ``style`` is one of `DATE_STYLES`, or a column holding one per row. There is no fallback to other formats. It may
    also be a Spark datetime pattern such as ``d-MMM-yyyy`` or ``M/d/yy HH:mm``, where ``yy`` covers 1969 to 2068.
    """
    if isinstance(style, str) and style not in DATE_STYLES:
        return _parse_by_pattern(text, style)
    style = F.lit(style)
    separator = F.substring(style, 2, 1)

    def take_parts(value: Column | str, count: int) -> Column:
        return F.call_function("substring_index", value, separator, F.lit(count))

    date_text = F.substring_index(text, " ", 1) if allow_time else text
    first = take_parts(date_text, 1)
    middle = take_parts(take_parts(date_text, 2), -1)
    last = take_parts(date_text, -1)
    year_month_day = (
        F.when(style.startswith("y"), F.concat_ws("-", first, middle, last))
        .when(style.startswith("m"), F.concat_ws("-", last, first, middle))
        .when(style.startswith("d"), F.concat_ws("-", last, middle, first))
    )
    pattern = _DATE_PATTERN + (_OPTIONAL_TIME if allow_time else "")
    return F.when(
        F.regexp_like(text, F.lit(rf"\A{pattern}\z")), year_month_day.try_cast("date")
    )


def _parse_by_pattern(text: Column | str, pattern: str) -> Column:
    parsed_date = F.try_to_date(text, pattern)
    if "yy" not in re.findall(r"'[^']*'|y+", pattern):
        return parsed_date
    # Spark parses two-digit years as 2000 to 2099.
    return F.when(
        F.year(parsed_date) > _MAX_TWO_DIGIT_YEAR, F.add_months(parsed_date, -1200)
    ).otherwise(parsed_date)


def require_date(text: Column | str, style: str) -> Column:
    """Like `parse_date`, but fail the job on unparseable text. Nulls are preserved."""
    parse_error = F.raise_error(
        F.concat(F.lit(f"Not a date in the style {style}: "), text)
    )
    return F.when(F.isnotnull(text), F.coalesce(parse_date(text, style), parse_error))


def first_fitting_style(text: Column | str) -> Column:
    """Return the first format in `DATE_STYLES` that parses ``text`` as a valid date, with an optional time of day."""
    matches = F.filter(
        F.lit(list(DATE_STYLES)),
        lambda style: parse_date(text, style, allow_time=True).isNotNull(),
    )
    return F.get(matches, 0)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


# The attributes that a calendar dimension can declare.
CALENDAR_PARTS: dict[str, Callable[[Column | str], Column]] = {
    "year": lambda date_col: F.year(date_col).cast("long"),
    "quarter": lambda date_col: F.quarter(date_col).cast("long"),
    "month": lambda date_col: F.month(date_col).cast("long"),
    "day": lambda date_col: F.dayofmonth(date_col).cast("long"),
    "month_name": lambda date_col: F.date_format(F.to_timestamp_ntz(date_col), "MMMM"),
    "iso_year": lambda date_col: F.extract(F.lit("YEAROFWEEK"), date_col).cast("long"),
    "iso_week": lambda date_col: F.weekofyear(date_col).cast("long"),
    "iso_weekday": lambda date_col: (F.weekday(date_col) + 1).cast("long"),
}
