"""Hypothesis tests: one-way ANOVA, Pearson and Spearman correlation tests.

Sufficient statistics are aggregated in Spark; the p-values come from the
regularised incomplete beta function evaluated in a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.special import f_upper_tail, t_two_sided_from_r
from touchline.operators.quantiles import value_ranges


def anova(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """One-way ANOVA of ``col`` across groups ``by`` (rows with a NULL in either are left out).

    One row: groups, n, df_between, df_within, f, p.  f and p are NULL when
    there are fewer than 2 groups, n <= groups, or no within-group spread.
    """
    rows = df.filter(F.col(col).isNotNull())
    for b in by:
        rows = rows.filter(F.col(b).isNotNull())
    g = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("m"), F.var_pop(col).alias("v"))
    tot = g.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"),
                (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("grand"),
                F.sum(F.col("n") * F.col("v")).alias("ssw"))
    ssb = g.crossJoin(F.broadcast(tot.select("grand"))).agg(
        F.sum(F.col("n") * (F.col("m") - F.col("grand")) * (F.col("m") - F.col("grand"))).alias("ssb"))
    out = tot.crossJoin(ssb)
    d1 = F.col("groups") - 1
    d2 = F.col("n") - F.col("groups")
    ok = (F.col("groups") >= 2) & (F.col("n") > F.col("groups")) & (F.col("ssw") > 0)
    f = F.when(ok, (F.col("ssb") / d1) / (F.col("ssw") / d2))
    return out.select(F.coalesce(F.col("groups"), F.lit(0)).cast("bigint").alias("groups"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      d1.cast("bigint").alias("df_between"), d2.cast("bigint").alias("df_within"),
                      f.alias("f"), F.when(ok, f_upper_tail(f, d1, d2)).alias("p"))


def _corr(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"), F.covar_samp(x, y).alias("c"),
                  F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"))


def _test_row(stats: DataFrame, name: str) -> DataFrame:
    ok = (F.col("n") >= 3) & (F.col("sx") > 0) & (F.col("sy") > 0)
    r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("c") / (F.col("sx") * F.col("sy")))))
    return stats.select(F.col("n").cast("bigint").alias("n"), r.alias(name)).select(
        "n", name, F.when(F.col(name).isNotNull(), t_two_sided_from_r(F.col(name), F.col("n"))).alias("p"))


def pearson_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r of x and y over rows with both values, with its two-sided p-value."""
    both = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return _test_row(_corr(both, x, y), "r")


def average_ranks(df: DataFrame, col: str, key_cols: Sequence[str], out: str) -> DataFrame:
    """Rank ``col`` 1..n, ties sharing the mean of their ranks.

    The ranks of a value follow from the counts of smaller ones.  Rows are
    dealt into ranges of value and key, so that a very common value fills
    several, and meet the rank of their value once in each range.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values, ranges = value_ranges(df, [], col)
    last = F.col("_before") + F.col("_upto")
    ranks = values.join(ranges, "_range").select(col, (last - (F.col("_count") - 1) / 2.0).alias(out))
    # Range bounds come from a sample, so they are fixed before two queries use them.
    dealt = df.repartitionByRange(n, col, *key_cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    return dealt.join(dealt.select("_part", col).distinct().join(ranks, col), ["_part", col]).drop("_part")


def spearman_test(df: DataFrame, x: str, y: str, key_cols: Sequence[str]) -> DataFrame:
    """Spearman rho (Pearson on average ranks) with the same p-value as the Pearson test.

    ``key_cols`` identify rows and break ties when positions are assigned.
    """
    both = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*key_cols, x, y)
    rx = average_ranks(both, x, key_cols, "_rx")
    rxy = average_ranks(rx, y, key_cols, "_ry")
    return _test_row(_corr(rxy, "_rx", "_ry"), "rho")
