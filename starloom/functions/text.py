"""Text normalization: case, whitespace, encodings and code formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN_1 = "ISO-8859-1"
_NON_LATIN_1 = r"[^\x00-\xFF]"


def fold_spelling(text: Column | str) -> Column:
    """Lowercase and trim the text, and collapse whitespace to single spaces. Accents are preserved."""
    return F.lower(F.trim(F.regexp_replace(text, r"[ \t\r\n\xA0]+", " ")))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens in the text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def to_latin_1(text: Column | str) -> Column:
    """Replace each code point outside Latin-1 with a question mark."""
    return F.regexp_replace(text, _NON_LATIN_1, "?")


def repair_encoding(text: Column | str) -> Column:
    """Repair mojibake caused by decoding UTF-8 bytes as Latin-1; return null if the text is not affected."""
    # This mojibake always contains a code point from U+0080 to U+00BF. Only those start with the byte C2 in UTF-8,
    # which is cheap to search for and rare in correctly decoded text.
    is_candidate = F.contains(F.encode(text, "UTF-8"), F.lit(b"\xc2")) & ~F.regexp_like(
        text, F.lit(_NON_LATIN_1)
    )
    return F.when(
        is_candidate, F.try_validate_utf8(F.encode(text, LATIN_1).cast("string"))
    )


def code_through_number(code: Column | str) -> Column:
    """Format a code as if cast to float and back to string: 05408 becomes 5408.0, and null becomes nan."""
    float_text = F.concat(F.regexp_replace(code, r"\A0+(?=\d)", ""), F.lit(".0"))
    return F.coalesce(
        F.when(F.regexp_like(code, F.lit(r"\A\d{1,15}\z")), float_text),
        code,
        F.lit("nan"),
    )
