"""Number and money parsing expressions.

All of them return NULL (never raise) on text they cannot read, so they are
safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.text import strip_ws

# A plain decimal numeral: optional sign, digits, optional point and digits.
NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"

_DECIMAL = "decimal(28,8)"


def plain_number(col: Column) -> Column:
    """The stripped text as a double when it is a plain numeral, else NULL.

    ``'25.9'`` -> 25.9; ``'1,234'``, ``'-'``, ``''`` -> NULL.  The guard keeps
    out what a bare cast would accept (``'5d'``, ``'NaN'``, ``'Infinity'``).
    """
    s = strip_ws(col)
    return F.when(s.rlike(NUMERAL), s.try_cast("double"))


def money(col: Column) -> Column:
    """Site money text as a double.

    With a euro sign: the sign is removed and the rest scaled by 1e9 when it
    holds ``bn``, else 1e6 for ``m``, else 1e3 for ``k`` (that marker removed).
    Scaling happens in decimal so ``'€8.20m'`` is exactly 8200000.  Text
    without a euro sign is read as a plain numeral.  Anything else is NULL.
    """
    s = strip_ws(col)
    rest = F.replace(s, F.lit("€"), F.lit(""))
    scaled = (F.when(rest.contains("bn"), F.struct(F.replace(rest, F.lit("bn"), F.lit("")).alias("n"),
                                                   F.lit(1_000_000_000).alias("f")))
              .when(rest.contains("m"), F.struct(F.replace(rest, F.lit("m"), F.lit("")).alias("n"),
                                                 F.lit(1_000_000).alias("f")))
              .when(rest.contains("k"), F.struct(F.replace(rest, F.lit("k"), F.lit("")).alias("n"),
                                                 F.lit(1_000).alias("f")))
              .otherwise(F.struct(rest.alias("n"), F.lit(1).alias("f"))))
    digits = strip_ws(scaled["n"])
    value = F.try_multiply(digits.try_cast(_DECIMAL), scaled["f"].cast("decimal(10,0)"))
    euro = F.when(digits.rlike(NUMERAL), value.cast("double"))
    return F.when(s.contains("€"), euro).otherwise(plain_number(s))


def market_value(col: Column) -> Column:
    """Player market value: money text; NULL or text without a digit gives 0."""
    return F.when(col.isNull() | ~col.rlike("[0-9]"), F.lit(0.0)).otherwise(money(col))


def truncate_int(col: Column) -> Column:
    """A double truncated toward zero to an int (25.9 -> 25); NULL and numbers beyond the int range give NULL."""
    return F.when(col.isNotNull(), col.try_cast("bigint")).try_cast("int")


def count_or_zero(col: Column) -> Column:
    """Integer when the cell holds a digit and reads as one, 0 for cells without a digit."""
    s = strip_ws(col)
    return F.when(s.rlike("[0-9]"), s.try_cast("int")).otherwise(F.lit(0))


def strict_int(col: Column) -> Column:
    """The stripped text as an int when it is all digits (optionally signed), else NULL."""
    s = strip_ws(col)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def float_or_zero(col: Column) -> Column:
    """A plain decimal numeral with '.' as point, else 0 (so '2,35' is 0)."""
    return F.coalesce(plain_number(col), F.lit(0.0))


def minutes(col: Column) -> Column:
    """Minutes text: ``'`` and the ``.`` thousands mark removed, read as an int.

    ``'-'`` gives 0; other text without a digit gives NULL.
    """
    s = strip_ws(col)
    cleaned = F.translate(s, "'.", "")
    return (F.when(s == "-", F.lit(0))
            .when(s.rlike("[0-9]"), strict_int(cleaned)))


def height_cm(col: Column) -> Column:
    """Height text such as ``'1,88m'`` as centimetres; text without a digit gives 0."""
    s = strip_ws(col)
    cleaned = F.translate(s, "m,", "")
    return F.when(s.rlike("[0-9]"), strict_int(cleaned)).otherwise(F.lit(0))
