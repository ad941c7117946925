"""Profiling aggregates in long form: one row per measure, pair or group.

Every statistic is a built-in aggregate, so each profile is one shuffle with
map-side partial aggregation.  Measures are melted with ``unpivot`` and the
aggregation is keyed by measure name (plus any grouping columns).
Exact quantiles come from ``operators.quantiles`` (a range-partitioned sort
that ranks values within their group, so no group is held in one task);
``approx_quantiles`` is the one-pass sketch for inputs where a rank error is
acceptable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.layout import join_null_safe
from touchline.operators.order import assign_ids
from touchline.operators.quantiles import modes, quantile_columns


def melt(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), drop_nulls: bool = True) -> DataFrame:
    """Long form ``(*ids, measure, value)`` with values as doubles; NaN becomes NULL."""
    typed = df.select(*ids, *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
                              for c in cols])
    long = typed.unpivot(list(ids) if ids else [], list(cols), "measure", "value")
    return long.filter(F.col("value").isNotNull()) if drop_nulls else long


def _ordered(result: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per listed measure (NULL statistics for a measure without rows)."""
    names = result.sparkSession.createDataFrame([(c,) for c in cols], "measure string")
    return F.broadcast(names).join(result, "measure", "left")


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max per measure.

    Every listed measure gets a row; a measure with no value gets count 0
    and NULL statistics.
    """
    long = melt(df, cols, drop_nulls=False)
    v = F.col("value")
    stats = long.groupBy("measure").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    quartiles = quantile_columns(long, ["measure"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    out = _ordered(stats.join(quartiles, "measure", "left"), cols)
    return out.select("measure", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "stddev",
                      "min", "q1", "median", "q3", "max")


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values (NULL, or NaN for floating columns) per column, with the row count."""
    cols = list(cols or df.columns)
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    counts = []
    for c in cols:
        miss = F.col(c).isNull() | F.isnan(F.col(c)) if c in floating else F.col(c).isNull()
        counts.append(F.count_if(miss).alias(c))
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    long = wide.unpivot(["_rows"], cols, "column_name", "nulls")
    return long.select("column_name", F.col("nulls").cast("bigint"), F.col("_rows").alias("rows"))


def skewness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bias-corrected sample skewness per measure: NULL for n < 3, 0 for a constant column."""
    long = melt(df, cols)
    v = F.col("value")
    stats = long.groupBy("measure").agg(F.count(v).alias("n"), F.skewness(v).alias("_g1"),
                                        F.var_pop(v).alias("_m2"))
    n = F.col("n").cast("double")
    corrected = F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)
    skew = F.when(F.col("n") < 3, F.lit(None)).when(F.col("_m2") == 0, F.lit(0.0)).otherwise(corrected)
    out = _ordered(stats, cols)
    return out.select("measure", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      skew.cast("double").alias("skewness"))


def _pair_stats(x: str, y: str):
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    return [F.count_if(both).alias(f"n|{x}|{y}"),
            F.covar_samp(xs, ys).alias(f"c|{x}|{y}"),
            F.stddev_samp(xs).alias(f"sx|{x}|{y}"),
            F.stddev_samp(ys).alias(f"sy|{x}|{y}")]


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both values are present.

    NULL when fewer than two such rows or either side is constant there.
    Each unordered pair is aggregated once (one pass for all pairs) and
    reported in both orders; the diagonal is exactly 1 when defined.
    """
    typed = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols])
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs = [a for x, y in pairs for a in _pair_stats(x, y)]
    wide = typed.agg(*aggs)
    entries = []
    for x, y in pairs:
        n = F.col(f"`n|{x}|{y}`")
        sx, sy = F.col(f"`sx|{x}|{y}`"), F.col(f"`sy|{x}|{y}`")
        ok = (n >= 2) & (sx > 0) & (sy > 0)
        r = F.lit(1.0) if x == y else F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                                                     F.col(f"`c|{x}|{y}`") / (sx * sy)))
        r = F.when(ok, r)
        entries.append(F.struct(F.lit(x).alias("measure_x"), F.lit(y).alias("measure_y"), n.alias("n"), r.alias("r")))
        if x != y:
            entries.append(F.struct(F.lit(y).alias("measure_x"), F.lit(x).alias("measure_y"), n.alias("n"),
                                    r.alias("r")))
    out = wide.select(F.inline(F.array(*entries)))
    return out.select("measure_x", "measure_y", F.col("n").cast("bigint"), F.col("r").cast("double"))


def quartile_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5, by: Sequence[str] = ()) -> DataFrame:
    """Per measure (and group): q1, median, q3, and the fences q1 - k*iqr, q3 + k*iqr."""
    long = melt(df, cols, ids=by)
    keys = [*by, "measure"]
    stats = long.groupBy(*keys).agg(F.count("value").alias("n"), F.avg("value").alias("mean"))
    quartiles = quantile_columns(long, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = join_null_safe(stats, quartiles, keys)
    q1, q3 = F.col("q1"), F.col("q3")
    return q.select(*keys, "n", "mean", "q1", "median", "q3",
                    (q1 - k * (q3 - q1)).alias("lower"), (q3 + k * (q3 - q1)).alias("upper"))


def iqr_outliers(df: DataFrame, cols: Sequence[str], ids: Sequence[str], k: float = 1.5) -> DataFrame:
    """Rows whose measure lies strictly outside the IQR fences, one row per (measure, row).

    The fence table has one row per measure, so broadcasting it is safe.
    """
    fences = quartile_fences(df, cols, k).select("measure", "lower", "upper")
    long = melt(df, cols, ids=ids)
    joined = long.join(F.broadcast(fences), "measure")
    return joined.filter((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))


def value_ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Minimum, maximum and their difference per measure; NULL when there is no value."""
    long = melt(df, cols, drop_nulls=False)
    out = long.groupBy("measure").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    return _ordered(out.withColumn("range", F.col("max") - F.col("min")), cols)


def central_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean, interpolated median, mode (smallest on ties) and sample deviation per measure."""
    long = melt(df, cols, drop_nulls=False)
    v = F.col("value")
    stats = long.groupBy("measure").agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"))
    median = quantile_columns(long, ["measure"], {"median": 0.5})
    out = stats.join(median, "measure", "left").join(modes(long, ["measure"]), "measure", "left")
    return _ordered(out.select("measure", "mean", "median", "mode", "stddev"), cols)


def grouped_stats(df: DataFrame, by: Sequence[str], cols: Sequence[str],
                  include_stddev: bool = True) -> DataFrame:
    """Per group and measure: n, mean, interpolated median and sample deviation.

    Rows with a NULL group key are dropped; groups appear per measure only
    when they have a value.
    """
    keyed = df
    for b in by:
        keyed = keyed.filter(F.col(b).isNotNull())
    long = melt(keyed, cols, ids=by)
    v = F.col("value")
    keys = [*by, "measure"]
    aggs = [F.count(v).alias("n"), F.avg(v).alias("mean")]
    if include_stddev:
        aggs.append(F.stddev_samp(v).alias("stddev"))
    stats = long.groupBy(*keys).agg(*aggs)
    out = stats.join(quantile_columns(long, keys, {"median": 0.5}), keys)
    return out.select(*keys, "n", "mean", "median", *(["stddev"] if include_stddev else []))


def group_means(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Mean and count of each measure per group (bar heights, cluster profiles)."""
    long = melt(df, cols, ids=by)
    return long.groupBy(*by, "measure").agg(F.count("value").alias("n"), F.avg("value").alias("mean"))


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Rows per value with a rank: most frequent first, ties by smaller value.

    Counting is an ordinary aggregate; the rank is a global position assigned
    range by range, so many distinct values never meet in one task.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    ranked = assign_ids(counts.withColumn("_neg", -F.col(count_name)), "_pos", ["_neg", col])
    return ranked.select(col, count_name, (F.col("_pos") + 1).cast("int").alias("rank"))


def approx_quantiles(df: DataFrame, cols: Sequence[str], probabilities: Sequence[float],
                     accuracy: int = 10000, by: Sequence[str] = ()) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch) per measure and group.

    The rank error is at most 1/accuracy of the group's rows; each answer is
    a value of the data.  Memory is bounded by the accuracy, not the input.
    """
    long = melt(df, cols, ids=by)
    q = long.groupBy(*by, "measure").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", list(probabilities), accuracy).alias("_q"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return q.select(*by, "measure", "n", F.inline(F.arrays_zip(probs.alias("p"), F.col("_q").alias("value"))))
