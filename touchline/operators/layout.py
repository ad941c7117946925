"""Partition layout helpers for work that multiplies per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


#: Session setting: the number of tasks that parse pages.
PARSE_TASKS = "spark.touchline.parseTasks"


def spread(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` into as many tasks as the session setting ``PARSE_TASKS`` names.

    Without it, rows are parsed where they are read.  The setting helps with
    page files that cannot be split, at the price of shuffling their HTML.
    """
    tasks = df.sparkSession.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks), *key_cols) if tasks else df


def fan_out_layout(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Hash-partition a narrow input over all cores before a row x grid or row x replicate product.

    The rows are small (keys and a few numbers), so the shuffle is cheap,
    and the product is then computed and partially aggregated in every task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *key_cols)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                   broadcast_right: bool = False) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (groups such as "all leagues" have NULL keys)."""
    from pyspark.sql import functions as F
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
