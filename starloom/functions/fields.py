"""CSV field parsing: record splitting, null markers and numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import LATIN_1

# Values treated as null: the empty string and common spreadsheet and DataFrame markers.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A quote is special only at the start of a field. Possessive quantifiers keep matching linear in the field's length.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_INTEGER = r"\A[+-]?\d++\z"
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_record(raw: Column | str) -> Column:
    """Split a Latin-1 CSV record into an array of unquoted, untrimmed fields.

    ``from_csv`` would need the field count in advance, and cannot distinguish an empty field from a missing one.
    """
    text = F.decode(raw, LATIN_1)
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(rf"\G({_FIELD}|(?s:.*)),"), 1
    )
    return F.when(
        F.contains(raw, F.lit(b'"')), F.transform(raw_fields, _unquote)
    ).otherwise(F.split(text, ","))


def _unquote(field: Column) -> Column:
    # A quoted field is a sequence of "..." segments; each boundary between adjacent segments is one escaped quote.
    unquoted = F.regexp_replace(field, r'\G"([^"]*+)"?(?=("?))', "$1$2")
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def ends_inside_quotes(line: Column | str, starts_in_quotes: bool) -> Column:
    """Check whether a physical line ends inside a quoted field, meaning the record continues on the next line."""
    first_field = rf'{_QUOTED_CONTENT}"[^,]*+' if starts_in_quotes else _FIELD
    quotes_closed = F.regexp_like(line, F.lit(rf"\A{first_field}(?:,{_FIELD})*+\z"))
    return F.when(F.contains(line, F.lit('"')), ~quotes_closed).otherwise(
        starts_in_quotes
    )


def null_if_marker(field: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Return the field, or null if it exactly matches one of the markers."""
    return F.when(~field.isin(*markers), field)


def parse_whole_number(text: Column, lenient: bool = False) -> Column:
    """Parse an optionally signed 64-bit integer as a long, or null if invalid. ``lenient`` also accepts ' 2.0'."""
    if lenient:
        text = F.regexp_replace(F.trim(text), r"\.0*+\z", "")
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_number(text: Column, lenient: bool = False) -> Column:
    """Parse a decimal with an optional exponent as a double, or null if invalid. ``lenient`` also accepts ' 1'."""
    if lenient:
        text = F.trim(text)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))
