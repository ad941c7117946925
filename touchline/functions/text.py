"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace() defines it: tab, newline, vertical tab,
# form feed, carriage return, the four separators U+001C-U+001F, space, U+0085, NBSP,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WS_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

_EDGE_WS = f"^{WS_CLASS}+|{WS_CLASS}+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL.

    ``trim`` only removes spaces, so NBSP, tabs and newlines need a regex.
    """
    return F.regexp_replace(col, _EDGE_WS, "")


def blank_to_null(col: Column) -> Column:
    """NULL for NULL or empty text, else the text."""
    return F.when(col != "", col)


def is_missing(col: Column) -> Column:
    """True for NULL or the empty string."""
    return col.isNull() | (col == "")


def fill_missing(col: Column, value: str = "empty string") -> Column:
    """Replace NULL or empty text with a placeholder (before any stripping)."""
    return F.when(is_missing(col), F.lit(value)).otherwise(col)
