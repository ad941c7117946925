"""The tables behind the charts: histograms, density curves, box plots, lines, bands, points.

Each chart needs a small per-measure table (extent, quartiles, a grid of
points or replicates).  Those tables have a size fixed by the chart, not by
the data, so they are broadcast; the data side is then aggregated at once,
so fan-outs (rows x grid points, rows x bootstrap replicates) are never stored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.layout import fan_out_layout, join_null_safe
from touchline.operators.profile import melt, quartile_fences


def _extent(long: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return long.groupBy(*by, "measure").agg(F.count("value").alias("n"), F.min("value").alias("lo"),
                                            F.max("value").alias("hi"), F.stddev_samp("value").alias("sd"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts per measure, empty bins included.

    lo/hi are the extent (widened by 0.5 each way when equal), w = (hi-lo)/bins,
    edges e_i = lo + i*w; bin i holds e_i <= x < e_(i+1) and the last bin also
    holds hi.  The bin of x is the number of inner edges <= x.
    """
    spark = df.sparkSession
    long = melt(df, cols)
    ext = _extent(long).select(
        "measure",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    ext = ext.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    bin_of = sum((F.when(F.col("value") >= F.col("lo") + F.lit(i) * F.col("w"), 1).otherwise(0)
                  for i in range(1, bins)), F.lit(0))
    counts = (long.join(F.broadcast(ext), "measure")
              .groupBy("measure", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = ext.crossJoin(F.broadcast(spark.range(bins).select(F.col("id").cast("int").alias("bin"))))
    grid = grid.select("measure", "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                       (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"), "w")
    out = grid.join(counts, ["measure", "bin"], "left")
    return out.select("measure", F.col("bin").cast("int"), "lower", "upper",
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "w")


def kde(df: DataFrame, cols: Sequence[str], points: int = 200, bins: int = 10) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max.

    Bandwidth h = s * n^(-1/5) (Scott's rule, s the sample deviation).
    count_density scales the curve to the histogram: density * n * bin width.
    Measures with n < 2 or s = 0 give no rows.  The grid (points per
    measure) is broadcast and the kernel sums are aggregated at once.
    Equal values share one kernel, so the fan-out runs over the distinct
    values of each measure weighted by their counts (exact, and far smaller
    for counts such as squad size).
    """
    spark = df.sparkSession
    long = melt(df, cols)
    ext = (_extent(long).filter((F.col("n") >= 2) & (F.col("sd") > 0))
           .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), -0.2)))
    grid = ext.crossJoin(spark.range(points).select(F.col("id").cast("int").alias("point")))
    grid = grid.select("measure", "point", "n", "h", "lo", "hi",
                       (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("x"))
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    u = (F.col("x") - F.col("value")) / F.col("h")
    kernel = F.exp(-0.5 * u * u) * inv_sqrt_2pi
    distinct = long.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("_w"))
    sums = (fan_out_layout(distinct, ["measure", "value"]).join(F.broadcast(grid), "measure")
            .groupBy("measure", "point").agg(F.sum(kernel * F.col("_w")).alias("_k")))
    out = grid.join(sums, ["measure", "point"])
    density = F.col("_k") / (F.col("n") * F.col("h"))
    width = (F.col("hi") - F.col("lo")) / bins
    return out.select("measure", "point", "x", density.alias("density"),
                      (density * F.col("n") * width).alias("count_density"))


def box_stats(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), whis: float = 1.5) -> DataFrame:
    """Box plot figures per measure (and group).

    Quartiles are interpolated; whiskers are the most extreme values within
    ``whis`` IQR of the box; fliers are the values outside the whiskers.
    Two passes: quartiles per group, then the whisker and flier aggregates
    against them.
    """
    fences = quartile_fences(df, cols, whis, by)
    long = melt(df, cols, ids=by)
    keys = [*by, "measure"]
    # Without groups there is one row per measure: broadcast it, so the few measure keys
    # never become shuffle partitions holding all rows each.
    small = not by
    joined = join_null_safe(long, fences.select(*keys, "lower", "upper"), keys, broadcast_right=small)
    v = F.col("value")
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("lower"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("upper"), v)).alias("whisker_high"))
    with_w = join_null_safe(joined, whiskers, keys, broadcast_right=small)
    fliers = with_w.groupBy(*keys).agg(
        F.count_if((v < F.col("whisker_low")) | (v > F.col("whisker_high"))).alias("fliers"),
        F.first("whisker_low").alias("whisker_low"), F.first("whisker_high").alias("whisker_high"))
    out = join_null_safe(fences, fliers, keys)
    return out.select(*by, "measure", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.col("fliers").cast("bigint"), "mean")


def share_of_total(df: DataFrame, cols: Sequence[str], ids: Sequence[str], suffix: str = "_share") -> DataFrame:
    """Each row's percentage of the column total; NULL when its value is NULL or the total is 0."""
    totals = df.agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(totals))
    shares = [F.when((F.col(f"_t_{c}") != 0) & F.col(c).isNotNull(),
                     100.0 * F.col(c) / F.col(f"_t_{c}")).alias(f"{c}{suffix}") for c in cols]
    return joined.select(*ids, *shares)


def trend_lines(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Least-squares line y = intercept + slope * x per (x, y) pair, over rows with both values.

    Slope and intercept are NULL when n < 2 or x is constant; one aggregate pass.
    """
    aggs = []
    for x, y in pairs:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
        aggs += [F.count_if(both).alias(f"n|{x}|{y}"), F.regr_slope(ys, xs).alias(f"b|{x}|{y}"),
                 F.regr_intercept(ys, xs).alias(f"a|{x}|{y}"), F.var_pop(xs).alias(f"v|{x}|{y}"),
                 F.min(xs).alias(f"lo|{x}|{y}"), F.max(xs).alias(f"hi|{x}|{y}")]
    wide = df.agg(*aggs)
    rows = []
    for x, y in pairs:
        ok = (F.col(f"`n|{x}|{y}`") >= 2) & (F.col(f"`v|{x}|{y}`") > 0)
        rows.append(F.struct(F.lit(x).alias("x_measure"), F.lit(y).alias("y_measure"),
                             F.col(f"`n|{x}|{y}`").cast("bigint").alias("n"),
                             F.when(ok, F.col(f"`b|{x}|{y}`")).alias("slope"),
                             F.when(ok, F.col(f"`a|{x}|{y}`")).alias("intercept"),
                             F.col(f"`lo|{x}|{y}`").alias("x_min"), F.col(f"`hi|{x}|{y}`").alias("x_max")))
    return wide.select(F.inline(F.array(*rows)))


# Poisson(1) cumulative probabilities P(K <= k) for k = 0..11; a uniform draw u
# maps to the smallest k whose cumulative probability reaches it.
_POISSON1_CDF = [sum(math.exp(-1.0) / math.factorial(j) for j in range(k + 1)) for k in range(12)]


def _poisson_weight(u):
    weight = F.when(u <= _POISSON1_CDF[0], F.lit(0))
    for k, t in enumerate(_POISSON1_CDF[1:], start=1):
        weight = weight.when(u <= t, F.lit(k))
    return weight.otherwise(F.lit(len(_POISSON1_CDF)))


def trend_band(df: DataFrame, pairs: Sequence[tuple[str, str]], key_cols: Sequence[str], points: int = 100,
               n_boot: int = 1000, level: float = 0.95, seed: int = 42) -> DataFrame:
    """Bootstrap confidence band of the least-squares line at ``points`` grid points.

    Resampling uses Poisson(1) weights per (row, replicate), drawn from a hash
    of the seed, the row key and the replicate, so every replicate is
    reproducible on any partitioning.  Rows x replicates are reduced at once
    to weighted sums per (pair, replicate); only those sums are kept.
    Pairs with fewer than 3 rows or constant x give no rows.
    """
    spark = df.sparkSession
    reps = spark.range(n_boot).select(F.col("id").cast("int").alias("rep"))
    # One pass over the input yields every pair's (x, y) points.
    entries = F.array(*[F.struct(F.lit(x).alias("x_measure"), F.lit(y).alias("y_measure"),
                                 F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
                        for x, y in pairs])
    data = (df.select(*key_cols, F.inline(entries))
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
    pair_keys = ["x_measure", "y_measure"]
    full = data.groupBy(*pair_keys).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"),
        F.var_pop("x").alias("vx"), F.min("x").alias("x_min"), F.max("x").alias("x_max"))
    full = full.filter((F.col("n") >= 3) & (F.col("vx") > 0))
    h = F.xxhash64(F.lit(seed), "x_measure", "y_measure", *key_cols, "rep")
    u = (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)
    w = _poisson_weight(u)
    weighted = fan_out_layout(data.join(F.broadcast(full.select(*pair_keys)), pair_keys), key_cols)
    weighted = weighted.crossJoin(F.broadcast(reps))
    # Rows drawn zero times add nothing to the sums, so no filter is needed (a filter here
    # would be pushed into the join condition and evaluated outside generated code).
    weighted = weighted.withColumn("w", w.cast("double"))
    sums = weighted.groupBy(*pair_keys, "rep").agg(
        F.sum("w").alias("sw"), F.sum(F.col("w") * F.col("x")).alias("sx"),
        F.sum(F.col("w") * F.col("y")).alias("sy"), F.sum(F.col("w") * F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("w") * F.col("x") * F.col("y")).alias("sxy"))
    den = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    rep_b = F.when(den > 0, (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    rep_lines = sums.select(*pair_keys, "rep", rep_b.alias("rb"),
                            ((F.col("sy") - rep_b * F.col("sx")) / F.col("sw")).alias("ra"))
    # Replicate lines per pair: n_boot (a, b) pairs, a bounded list.
    lines = (rep_lines.filter(F.col("rb").isNotNull()).groupBy(*pair_keys)
             .agg(F.collect_list(F.struct("ra", "rb")).alias("_reps")))
    grid = full.crossJoin(spark.range(points).select(F.col("id").cast("int").alias("point")))
    grid = grid.select(*pair_keys, "point", "a", "b",
                       (F.col("x_min") + F.col("point") * (F.col("x_max") - F.col("x_min")) / (points - 1)).alias("x"))
    at_points = grid.join(lines, pair_keys)
    fits = F.array_sort(F.transform("_reps", lambda r: r["ra"] + r["rb"] * F.col("x")))
    at_points = at_points.select(*pair_keys, "point", "x", "a", "b", fits.alias("_fits"))
    alpha = (1.0 - level) / 2.0
    return at_points.select(*pair_keys, "point", "x", (F.col("a") + F.col("b") * F.col("x")).alias("fit"),
                            _interpolated(F.col("_fits"), alpha).alias("lower"),
                            _interpolated(F.col("_fits"), 1.0 - alpha).alias("upper"))


def _interpolated(sorted_values, p: float):
    """The p quantile of a sorted array, linear between neighbours at position p * (n - 1)."""
    pos = (F.size(sorted_values) - 1) * F.lit(p)
    lo, hi = F.floor(pos), F.ceil(pos)
    v_lo = F.element_at(sorted_values, (lo + 1).cast("int"))
    v_hi = F.element_at(sorted_values, (hi + 1).cast("int"))
    return v_lo + (pos - lo) * (v_hi - v_lo)


def pair_points(df: DataFrame, cols: Sequence[str], ids: Sequence[str], label: str) -> DataFrame:
    """Points of each lower-triangle pair (x before y in ``cols``) where both values are present."""
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    entries = F.array(*[F.struct(F.lit(x).alias("x_measure"), F.lit(y).alias("y_measure"),
                                 F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
                        for x, y in pairs])
    out = df.select(*ids, F.col(label).alias("label"), F.inline(entries))
    return out.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "x_measure", "y_measure", *ids, "label", "x", "y")
