"""Date parsing expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.text import strip_ws

# English month-name dates such as 'Aug 17, 1993'.
DATE_FORMATS = ("MMM d, yyyy",)


def parse_date(col: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """The first format that parses the stripped text, else NULL."""
    s = strip_ws(col)
    return F.coalesce(*[F.try_to_date(s, fmt) for fmt in formats])


def birth_date(col: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Birth cell ``'Aug 17, 1993 (29)'``: the text before ``(`` parsed as a date."""
    return parse_date(F.substring_index(col, "(", 1), formats)
