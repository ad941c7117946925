"""Unnesting and nesting documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten(docs: DataFrame, child: str, meta: Sequence[str], position: str = "position") -> DataFrame:
    """One row per element of the array column ``child``, with ``meta`` repeated.

    ``position`` is the 0-based list index.  Empty or NULL lists give no rows.
    A child field overrides a parent field of the same name.
    """
    child_fields = docs.schema[child].dataType.elementType.fieldNames()
    keep = [m for m in meta if m not in child_fields]
    exploded = docs.select(*keep, F.posexplode(child).alias(position, "_child"))
    return exploded.select(*keep, position, *[F.col("_child")[f].alias(f) for f in child_fields])


def nest(rows: DataFrame, keys: Sequence[str], child: str, fields: Sequence[str],
         order_by: Sequence[str]) -> DataFrame:
    """Group rows into one document per ``keys`` with an ordered ``child`` list.

    The list holds ``fields`` sorted by ``order_by``; the sort keys travel
    inside each element so ``array_sort`` orders by them, then are dropped.
    """
    elem = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                    F.struct(*fields).alias("_v"))
    grouped = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(elem)).alias("_items"))
    return grouped.select(*keys, F.transform("_items", lambda e: e["_v"]).alias(child))


def unstride(df: DataFrame, cells: str, width: int, offsets: dict[str, int]) -> DataFrame:
    """Split a flat cell list into field arrays: ``field = cells[offset::width]``."""
    return df.withColumns({name: F.filter(F.col(cells), lambda _x, i: i % width == off)
                           for name, off in offsets.items()})


def zip_records(df: DataFrame, anchor: str, arrays: Sequence[str], keep: Sequence[str] = (),
                position: str = "position") -> DataFrame:
    """Align arrays into rows by position: one row per element of ``anchor``.

    Shorter arrays give NULL at the missing positions and longer ones are
    cut, so the anchor alone decides the row count (``arrays_zip`` would pad
    to the longest array and add rows).
    """
    exploded = df.select(*keep, *arrays, F.posexplode(anchor).alias(position, anchor))
    return exploded.select(*keep, position, anchor, *[F.get(F.col(a), F.col(position)).alias(a) for a in arrays])
