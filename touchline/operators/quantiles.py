"""Exact quantiles and modes without holding a group in one task.

Spark's ``percentile`` and ``mode`` aggregates keep every distinct value of a
group in one buffer, and a profile keyed only by measure name sends all rows
of a measure to one final task.  Here equal values are counted first, with
map-side combining, so a value that fills a third of the rows becomes one row.
The counts are sorted by (group, value) into ranges.  The sizes of a group's
ranges tell which of them holds a wanted rank, and only there values are looked up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.layout import join_null_safe
from touchline.session import ensure_checkpoint_dir


def value_ranges(long: DataFrame, keys: Sequence[str], value: str = "value",
                 partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Counted values in sorted ranges, and where each range lies within its group.

    Returns ``(*keys, value, _range, _upto, _count)``, with the rows of the
    range up to and including the value, and ``(*keys, _range, _before,
    _size)``, with the group's rows in earlier ranges.  NULL values are left out.
    """
    spark = long.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = long.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
    # Range bounds come from a sample, so they are fixed before two queries use them.
    counts = (counts.repartitionByRange(n, *keys, value).withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    inside = Window.partitionBy("_range", *keys).orderBy(value)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("_range", *keys).agg(F.sum("_count").alias("_size"))
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    return counts.withColumn("_upto", F.sum("_count").over(inside)), ranges


def exact_quantiles(long: DataFrame, keys: Sequence[str], probabilities: Sequence[float],
                    value: str = "value") -> DataFrame:
    """Interpolated quantiles per group: ``(*keys, p, quantile)``.

    For sorted values v0..v(n-1) the p quantile lies at position (n-1)p,
    linearly between its neighbours (the rule of pandas and DuckDB's
    ``quantile_cont``).
    """
    spark = long.sparkSession
    counts, ranges = value_ranges(long, keys, value)
    sizes = ranges.groupBy(*keys).agg(F.sum("_size").alias("_n"))
    probs = spark.createDataFrame([(float(p),) for p in probabilities], "p double")
    pos = (F.col("_n") - 1) * F.col("p")
    targets = sizes.crossJoin(F.broadcast(probs)).select(
        *keys, "p", pos.alias("_pos"), F.floor(pos).cast("bigint").alias("_lo"), F.ceil(pos).cast("bigint").alias("_hi"))
    wanted = targets.select(*keys, "p", "_pos", "_lo", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_rank"))
    place = F.col("_rank") - F.col("_before")
    placed = join_null_safe(wanted, ranges, keys).filter((place >= 0) & (place < F.col("_size")))
    hits = join_null_safe(placed, counts, [*keys, "_range"]).filter(
        (place < F.col("_upto")) & (place >= F.col("_upto") - F.col("_count")))
    picked = hits.groupBy(*keys, "p").agg(
        F.first("_pos").alias("_pos"), F.first("_lo").alias("_lo"),
        F.max(F.when(F.col("_rank") == F.col("_lo"), F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_rank") != F.col("_lo"), F.col(value))).alias("_vhi"))
    vhi = F.coalesce(F.col("_vhi"), F.col("_vlo"))
    return picked.select(*keys, "p", (F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (vhi - F.col("_vlo")))
                         .alias("quantile"))


def quantile_columns(long: DataFrame, keys: Sequence[str], named: dict[str, float], value: str = "value") -> DataFrame:
    """Exact quantiles as columns: ``{"q1": 0.25, "median": 0.5}`` -> ``(*keys, q1, median)``."""
    q = exact_quantiles(long, keys, sorted(set(named.values())), value)
    return q.groupBy(*keys).agg(*[F.max(F.when(F.col("p") == float(p), F.col("quantile"))).alias(name)
                                  for name, p in named.items()])


def modes(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Most frequent value per group, the smallest on a tie: ``(*keys, mode)``.

    Per-value counts and the arg-max are both ordinary aggregates with
    map-side combining.
    """
    counts = long.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    best = F.max(F.struct(F.col("_c"), F.negative(F.col(value)).alias("_neg")))
    return counts.groupBy(*keys).agg(best.alias("_b")).select(*keys, F.negative(F.col("_b._neg")).alias("mode"))
