"""Column expressions for the text layouts the jobs read and write.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Term separators: space, tab, line feed, carriage return and form feed.
# Vertical tab, no-break space and all other characters belong to terms.
TERM_PATTERN = r"[^ \t\n\r\f]+"

# A finite decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# A whole number with an optional leading minus, the only quantity form that is summed.
INTEGER_PATTERN = r"^-?[0-9]+$"


def strip_final_cr(c: Column) -> Column:
    """Remove one carriage return at the very end (the rest of a CRLF terminator)."""
    return F.regexp_replace(c, r"\r\z", "")


def file_name(path: Column) -> Column:
    """The text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def label_of(path: Column) -> Column:
    """A document's label: its file name minus the last two dot-suffixes.

    Names with fewer than two dots stay whole ('x.txt', 'NOTES').
    """
    return F.regexp_replace(file_name(path), r"\.[^.]*\.[^.]*\z", "")


def terms_of(text: Column) -> Column:
    """The terms of a line, in order, as an array of strings."""
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def trailing_fields_dropped(line: Column) -> Column:
    """Split on every single space, keeping inner empty fields but not trailing ones."""
    return F.split(F.regexp_replace(line, r" +\z", ""), " ", -1)


def two_decimals_half_up(total_col: str, count_col: str) -> Column:
    """``total / count`` written with two decimals, rounding half up, exactly.

    Works on the integers: hundredths = (200 * total + count) div (2 * count),
    so 9/8 gives '1.13' with no floating point rounding involved.
    """
    hundredths = F.expr(f"(200 * `{total_col}` + `{count_col}`) div (2 * `{count_col}`)")
    return F.concat(
        (hundredths / 100).cast("bigint").cast("string"),
        F.lit("."),
        F.lpad((hundredths % 100).cast("string"), 2, "0"),
    )


def double_text(c: Column) -> Column:
    """A double as text that reads back as the same double."""
    return c.cast("string")


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN)
