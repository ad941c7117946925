"""Column expressions shared by the operators and jobs."""

from touchline.functions.text import strip_ws, blank_to_null, is_missing, fill_missing
from touchline.functions.numbers import (
    plain_number, money, market_value, truncate_int, count_or_zero, strict_int,
    float_or_zero, minutes, height_cm,
)
from touchline.functions.dates import parse_date, birth_date

__all__ = [
    "strip_ws", "blank_to_null", "is_missing", "fill_missing",
    "plain_number", "money", "market_value", "truncate_int", "count_or_zero", "strict_int",
    "float_or_zero", "minutes", "height_cm", "parse_date", "birth_date",
]
