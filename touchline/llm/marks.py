"""Telling before a shuffle which rows of a wide table a join can concern.

Keys are marked in a bit table of fixed size, which every task gets.  A row
whose bit is not set has no partner, so its text need not be moved.  A few
rows without a partner share a bit with a marked key; the join that follows
tells them apart, so results are exact for any number of keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import free_name

# Words of 64 bits, about 30 million marks in all.
WORDS = 1 << 19


def _place(key: str) -> tuple[Column, Column]:
    """The word and the bit that stand for a key."""
    digest = F.xxhash64(F.lit("mark"), key)
    return F.pmod(F.shiftright(digest, 6), F.lit(WORDS)).cast("int"), F.pmod(digest, F.lit(64)).cast("int")


def with_mark(rows: DataFrame, key: str, keys: DataFrame, mark: str) -> DataFrame:
    """``rows`` with the column ``mark``: false only where ``key`` is null or not in the column ``key`` of ``keys``."""
    word, bit = _place(key)
    at, bits = free_name(rows, "_word"), free_name(rows, "_bits")
    table = (keys.where(F.col(key).isNotNull()).groupBy(word.alias(at))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(bits)))
    found = F.call_function("shiftright", F.col(bits), bit).bitwiseAND(F.lit(1)) == 1
    joined = rows.withColumn(at, word).join(F.broadcast(table), at, "left")
    return joined.select(*rows.columns, (F.col(key).isNotNull() & F.coalesce(found, F.lit(False))).alias(mark))
