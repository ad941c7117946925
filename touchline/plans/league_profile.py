"""League profile jobs: statistics and chart data of the league measures.

Input of all of them: ``league_measures`` (kept leagues with typed club
count, player count and total value).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import charts, profile
from touchline.operators.report import build_report, write_report
from touchline.plans import _sql
from touchline.plans.feeds import league_measures
from touchline.schemas import LEAGUE_MEASURES

LEAGUE_COLUMNS = ["league_url", "country_name", "league_name", *LEAGUE_MEASURES]


def league_measure_summary(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of each league measure."""
    return profile.describe(league_measures(spark, root), LEAGUE_MEASURES)


def league_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the typed league table."""
    return profile.null_counts(league_measures(spark, root), LEAGUE_COLUMNS)


def league_measure_skewness(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected sample skewness of each league measure."""
    return profile.skewness(league_measures(spark, root), LEAGUE_MEASURES)


def league_measure_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix of the league measures (the heat map)."""
    return profile.correlation_matrix(league_measures(spark, root), LEAGUE_MEASURES)


def league_iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Leagues outside the 1.5 IQR fences of a measure."""
    out = profile.iqr_outliers(league_measures(spark, root), LEAGUE_MEASURES, ["league_url", "league_name"])
    return out.select("measure", "league_url", "league_name", "value", "lower", "upper")


def league_value_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and range of each league measure."""
    return profile.value_ranges(league_measures(spark, root), ["total_value", "player_num", "club_num"])


def league_central_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median, mode and sample deviation of each league measure."""
    return profile.central_summary(league_measures(spark, root), LEAGUE_MEASURES)


def league_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins per league measure."""
    return charts.histogram(league_measures(spark, root), LEAGUE_MEASURES).drop("w")


def league_density_curves(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian density curve of each league measure on 200 points, also scaled to counts."""
    return charts.kde(league_measures(spark, root), LEAGUE_MEASURES)


def league_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box plot figures of each league measure."""
    return charts.box_stats(league_measures(spark, root), LEAGUE_MEASURES).drop("n")


def league_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each league's percentage of all players and of all market value (pie charts)."""
    m = league_measures(spark, root)
    shares = charts.share_of_total(m, ["player_num", "total_value"], ["league_url", "country_name", "league_name"])
    return shares.select("league_url", "country_name", "league_name",
                         F.col("player_num_share").alias("player_share"),
                         F.col("total_value_share").alias("value_share"))


def league_pair_points(spark: SparkSession, root: str) -> DataFrame:
    """Labelled scatter points of each lower-triangle pair of league measures."""
    return charts.pair_points(league_measures(spark, root), LEAGUE_MEASURES, ["league_url"], "league_name")


def league_mean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each league measure per league name within a country (bar heights)."""
    m = league_measures(spark, root).filter(F.col("country_name").isNotNull() & F.col("league_name").isNotNull())
    out = profile.group_means(m, ["country_name", "league_name"], LEAGUE_MEASURES)
    return out.select("country_name", "league_name", "measure", F.col("n").cast("bigint"), "mean")


def league_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every league profile result in one labelled long table ``(section, key, metric, value)``.

    With ``path`` the report is also written there, replacing the previous run's report.
    """
    sections = {
        "summary": (league_measure_summary(spark, root), ["measure"]),
        "null_counts": (league_null_counts(spark, root), ["column_name"]),
        "skewness": (league_measure_skewness(spark, root), ["measure"]),
        "correlations": (league_measure_correlations(spark, root), ["measure_x", "measure_y"]),
        "iqr_outliers": (league_iqr_outliers(spark, root), ["measure", "league_url"]),
        "value_ranges": (league_value_ranges(spark, root), ["measure"]),
        "central_summary": (league_central_summary(spark, root), ["measure"]),
        "histograms": (league_histograms(spark, root), ["measure", "bin"]),
        "density_curves": (league_density_curves(spark, root), ["measure", "point"]),
        "box_stats": (league_box_stats(spark, root), ["measure"]),
        "shares": (league_shares(spark, root), ["league_url"]),
        "pair_points": (league_pair_points(spark, root), ["x_measure", "y_measure", "league_url"]),
        "mean_bars": (league_mean_bars(spark, root), ["country_name", "league_name", "measure"]),
    }
    report = build_report(sections)
    if path:
        write_report(report, path)
        return spark.read.parquet(path)
    return report


# ---------------------------------------------------------------- reference SQL

_M = f"({_sql.LEAGUE_MEASURES})"
_LONG = _sql.unpivot(f"SELECT * FROM {_M} m", LEAGUE_MEASURES)
_NAMES = "(VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(LEAGUE_MEASURES)) + ") AS names(measure, i)"

LEAGUE_MEASURE_SUMMARY_SQL = f"""
SELECT names.measure, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM {_NAMES} LEFT JOIN {_LONG} l ON l.measure = names.measure
GROUP BY names.measure
"""

LEAGUE_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in LEAGUE_MEASURES else "")
    + f") AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM {_M} m"
    for c in LEAGUE_COLUMNS)

LEAGUE_MEASURE_SKEWNESS_SQL = f"""
SELECT names.measure, CAST(count(value) AS BIGINT) AS n,
       CASE WHEN count(value) < 3 THEN NULL WHEN var_pop(value) = 0 THEN 0.0 ELSE skewness(value) END AS skewness
FROM {_NAMES} LEFT JOIN {_LONG} l ON l.measure = names.measure
GROUP BY names.measure
"""


def correlation_sql(source: str, cols: list[str]) -> str:
    """Pearson matrix over ``source`` for every ordered pair of ``cols``."""
    parts = []
    for x in cols:
        for y in cols:
            both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
            sx = f"stddev_samp({x}) FILTER (WHERE {both})"
            sy = f"stddev_samp({y}) FILTER (WHERE {both})"
            cv = f"covar_samp({x}, {y}) FILTER (WHERE {both})"
            n = f"count(*) FILTER (WHERE {both})"
            r = "1.0" if x == y else f"greatest(-1.0, least(1.0, {cv} / ({sx} * {sy})))"
            parts.append(f"SELECT '{x}' AS measure_x, '{y}' AS measure_y, CAST({n} AS BIGINT) AS n, "
                         f"CASE WHEN {n} >= 2 AND {sx} > 0 AND {sy} > 0 THEN {r} END AS r FROM {source} s")
    return "\nUNION ALL\n".join(parts)


LEAGUE_MEASURE_CORRELATIONS_SQL = correlation_sql(_M, LEAGUE_MEASURES)


def iqr_outliers_sql(long: str, ids: list[str], k: float = 1.5) -> str:
    id_list = ", ".join(f"l.{c}" for c in ids)
    return f"""
WITH q AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
           FROM {long} x GROUP BY measure)
SELECT l.measure, {id_list}, l.value, q.q1 - {k} * (q.q3 - q.q1) AS lower, q.q3 + {k} * (q.q3 - q.q1) AS upper
FROM {long} l JOIN q ON l.measure = q.measure
WHERE l.value < q.q1 - {k} * (q.q3 - q.q1) OR l.value > q.q3 + {k} * (q.q3 - q.q1)
"""


LEAGUE_IQR_OUTLIERS_SQL = iqr_outliers_sql(_LONG, ["league_url", "league_name"])

LEAGUE_VALUE_RANGES_SQL = f"""
SELECT names.measure, min(value) AS min, max(value) AS max, max(value) - min(value) AS range
FROM {_NAMES} LEFT JOIN {_LONG} l ON l.measure = names.measure
GROUP BY names.measure
"""


def central_sql(long: str, names: str) -> str:
    return f"""
WITH c AS (SELECT measure, value, count(*) AS k FROM {long} x GROUP BY measure, value),
     md AS (SELECT measure, arg_min(value, (-k, value)) AS mode FROM c GROUP BY measure)
SELECT names.measure, avg(l.value) AS mean, quantile_cont(l.value, 0.5) AS median, any_value(md.mode) AS mode,
       stddev_samp(l.value) AS stddev
FROM {names} LEFT JOIN {long} l ON l.measure = names.measure LEFT JOIN md ON md.measure = names.measure
GROUP BY names.measure
"""


LEAGUE_CENTRAL_SUMMARY_SQL = central_sql(_LONG, _NAMES)


def histogram_sql(long: str, bins: int = 10) -> str:
    bin_expr = " + ".join(f"CAST(l.value >= e.lo + {i} * e.w AS INTEGER)" for i in range(1, bins))
    return f"""
WITH e0 AS (SELECT measure, min(value) AS lo0, max(value) AS hi0 FROM {long} x GROUP BY measure),
     e AS (SELECT measure, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                  CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi,
                  (CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END
                   - CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END) / {bins} AS w FROM e0),
     c AS (SELECT l.measure, {bin_expr} AS bin, count(*) AS cnt FROM {long} l JOIN e ON l.measure = e.measure
           GROUP BY 1, 2)
SELECT e.measure, CAST(b.bin AS INTEGER) AS bin, e.lo + b.bin * e.w AS lower, e.lo + (b.bin + 1) * e.w AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM e CROSS JOIN range({bins}) b(bin) LEFT JOIN c ON c.measure = e.measure AND c.bin = b.bin
"""


LEAGUE_HISTOGRAMS_SQL = histogram_sql(_LONG)


def density_sql(long: str, points: int = 200, bins: int = 10) -> str:
    inv = 1.0 / math.sqrt(2.0 * math.pi)
    return f"""
WITH e AS (SELECT measure, count(value) AS n, min(value) AS lo, max(value) AS hi,
                  stddev_samp(value) * pow(count(value), -0.2) AS h
           FROM {long} x GROUP BY measure HAVING count(value) >= 2 AND stddev_samp(value) > 0),
     g AS (SELECT e.*, CAST(p.point AS INTEGER) AS point, e.lo + p.point * (e.hi - e.lo) / {points - 1} AS gx
           FROM e CROSS JOIN range({points}) p(point))
SELECT g.measure, g.point, g.gx AS x,
       sum(exp(-0.5 * ((g.gx - l.value) / g.h) * ((g.gx - l.value) / g.h)) * {inv!r}) / (g.n * g.h) AS density,
       sum(exp(-0.5 * ((g.gx - l.value) / g.h) * ((g.gx - l.value) / g.h)) * {inv!r}) / (g.n * g.h)
         * g.n * ((g.hi - g.lo) / {bins}) AS count_density
FROM g JOIN {long} l ON l.measure = g.measure
GROUP BY g.measure, g.point, g.gx, g.n, g.h, g.hi, g.lo
"""


LEAGUE_DENSITY_CURVES_SQL = density_sql(_LONG)


def box_sql(long: str, by: list[str], whis: float = 1.5) -> str:
    keys = ", ".join([*by, "measure"])
    on = " AND ".join(f"l.{k} IS NOT DISTINCT FROM q.{k}" for k in [*by, "measure"])
    return f"""
WITH q AS (SELECT {keys}, count(value) AS n, avg(value) AS mean, quantile_cont(value, 0.25) AS q1,
                  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM {long} x GROUP BY {keys}),
     w AS (SELECT q.*, min(l.value) FILTER (WHERE l.value >= q.q1 - {whis} * (q.q3 - q.q1)) OVER k AS whisker_low,
                  max(l.value) FILTER (WHERE l.value <= q.q3 + {whis} * (q.q3 - q.q1)) OVER k AS whisker_high,
                  l.value
           FROM q JOIN {long} l ON {on}
           WINDOW k AS (PARTITION BY {", ".join(f"q.{k}" for k in [*by, "measure"])}))
SELECT {keys}, n, q1, median, q3, whisker_low, whisker_high,
       CAST(count(*) FILTER (WHERE value < whisker_low OR value > whisker_high) AS BIGINT) AS fliers, mean
FROM w GROUP BY {keys}, n, q1, median, q3, whisker_low, whisker_high, mean
"""


LEAGUE_BOX_STATS_SQL = f"""
SELECT measure, q1, median, q3, whisker_low, whisker_high, fliers, mean FROM ({box_sql(_LONG, [])}) b
"""

LEAGUE_SHARES_SQL = f"""
SELECT league_url, country_name, league_name,
       CASE WHEN player_num IS NOT NULL AND sum(player_num) OVER () <> 0
            THEN 100.0 * player_num / sum(player_num) OVER () END AS player_share,
       CASE WHEN total_value IS NOT NULL AND sum(total_value) OVER () <> 0
            THEN 100.0 * total_value / sum(total_value) OVER () END AS value_share
FROM {_M} m
"""


def pair_points_sql(source: str, cols: list[str], ids: list[str], label: str) -> str:
    id_list = ", ".join(ids)
    parts = []
    for i, x in enumerate(cols):
        for y in cols[i + 1:]:
            parts.append(f"SELECT '{x}' AS x_measure, '{y}' AS y_measure, {id_list}, {label} AS label, "
                         f"CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y FROM {source} s "
                         f"WHERE {x} IS NOT NULL AND {y} IS NOT NULL")
    return "\nUNION ALL\n".join(parts)


LEAGUE_PAIR_POINTS_SQL = pair_points_sql(_M, LEAGUE_MEASURES, ["league_url"], "league_name")

LEAGUE_MEAN_BARS_SQL = f"""
SELECT country_name, league_name, measure, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean
FROM {_sql.unpivot(f"SELECT * FROM {_M} m WHERE country_name IS NOT NULL AND league_name IS NOT NULL",
                   LEAGUE_MEASURES)} l
GROUP BY country_name, league_name, measure
"""
