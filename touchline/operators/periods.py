"""Periods in which the values of a key stayed the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_neighbours(rows: DataFrame, keys: Sequence[str], at: str, values: Sequence[str], count: str) -> DataFrame:
    """One row per run of neighbours (by ``at``, within ``keys``) with the same values.

    It has the first ``at`` and the summed ``count``.  NULL equals NULL.
    """
    order, state = Window.partitionBy(*keys).orderBy(at), F.struct(*values)
    marked = rows.withColumn("_new", (~state.eqNullSafe(F.lag(state).over(order))).cast("int"))
    numbered = marked.withColumn("_run", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_run", *values).agg(F.min(at).alias(at), F.sum(count).alias(count)).drop("_run")


def value_periods(rows: DataFrame, keys: Sequence[str], at: str, values: Sequence[str], count: str = "rows") -> DataFrame:
    """The history of ``values`` per ``keys``: ``valid_from``, ``valid_to`` (NULL for the last period) and ``count``.

    ``at`` is a timestamp, unique within the keys.  Rows are first merged
    within each day and then from day to day, so a key observed very often is
    shared out by day, and one task sees only its changes and its days.
    """
    daily = rows.select(*keys, F.to_date(at).alias("_day"), at, *values, F.lit(1).cast("bigint").alias(count))
    daily = merge_neighbours(daily, [*keys, "_day"], at, values, count).drop("_day")
    periods = merge_neighbours(daily, keys, at, values, count).withColumnRenamed(at, "valid_from")
    order = Window.partitionBy(*keys).orderBy("valid_from")
    return periods.withColumn("valid_to", F.lead("valid_from").over(order))
