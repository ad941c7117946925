"""Team profile jobs: statistics, chart data, league comparisons and hypothesis tests.

Input of all of them: ``team_measures`` (the current version of every team
season with its five typed measures).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import charts, inference, profile
from touchline.plans import _sql
from touchline.plans.feeds import team_measures
from touchline.plans.league_profile import (
    box_sql, correlation_sql, density_sql, histogram_sql, iqr_outliers_sql, pair_points_sql,
)
from touchline.schemas import TEAM_MEASURES

TEAM_COLUMNS = ["season", "team_url", "country_name", "league_name", "team_name", *TEAM_MEASURES]
SUMMARY_MEASURES = ["season", *TEAM_MEASURES]
LEAGUE_KEYS = ["country_name", "league_name"]

# Value against squad size, age and foreigners, and total against mean value.
TREND_PAIRS = [("squad_size", "total_market"), ("avg_age", "total_market"), ("foreigners_num", "total_market"),
               ("squad_size", "avg_market"), ("avg_age", "avg_market"), ("foreigners_num", "avg_market"),
               ("avg_market", "total_market")]
BAND_PAIRS = [p for p in TREND_PAIRS if p != ("avg_market", "total_market")]

STATS_MEASURES = ["avg_market", "foreigners_num", "squad_size", "avg_age"]
SEASON_STATS_MEASURES = ["avg_market", "total_market", "foreigners_num", "squad_size", "avg_age"]
QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def team_measure_summary(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of every numeric team column."""
    return profile.describe(measures or team_measures(spark, root), SUMMARY_MEASURES)


def team_null_counts(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Missing values per column of the typed team table."""
    return profile.null_counts(measures or team_measures(spark, root), TEAM_COLUMNS)


def team_measure_skewness(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Bias-corrected sample skewness of each team measure."""
    return profile.skewness(measures or team_measures(spark, root), TEAM_MEASURES)


def team_measure_correlations(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Pearson matrix of the five team measures (the heat map)."""
    return profile.correlation_matrix(measures or team_measures(spark, root), TEAM_MEASURES)


def team_iqr_outliers(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Team seasons outside the 1.5 IQR fences of a measure."""
    out = profile.iqr_outliers(measures or team_measures(spark, root), TEAM_MEASURES, ["season", "team_url", "team_name"])
    return out.select("measure", "season", "team_url", "team_name", "value", "lower", "upper")


def team_histograms(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Ten equal-width bins per team measure."""
    return charts.histogram(measures or team_measures(spark, root), TEAM_MEASURES).drop("w")


def team_density_curves(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Gaussian density curve of each team measure on 200 points, also scaled to counts."""
    return charts.kde(measures or team_measures(spark, root), TEAM_MEASURES)


def team_box_stats_by_league(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Box plot figures of each team measure over all teams (NULL country and league) and per league."""
    m = measures or team_measures(spark, root)
    overall = charts.box_stats(m, TEAM_MEASURES).withColumns({c: F.lit(None).cast("string") for c in LEAGUE_KEYS})
    keyed = m.filter(F.col("country_name").isNotNull() & F.col("league_name").isNotNull())
    out = overall.unionByName(charts.box_stats(keyed, TEAM_MEASURES, by=LEAGUE_KEYS))
    return out.select("country_name", "league_name", "measure", F.col("n").cast("bigint"), "q1", "median", "q3",
                      "whisker_low", "whisker_high", "fliers", "mean")


def team_trend_lines(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Least-squares lines of the seven value pairs."""
    return charts.trend_lines(measures or team_measures(spark, root), TREND_PAIRS)


def team_trend_bands(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Bootstrap 95% bands around six trend lines (1000 resamples, seed 42)."""
    return charts.trend_band(measures or team_measures(spark, root), BAND_PAIRS, ["season", "team_url"])


def team_pair_points(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Scatter points of each lower-triangle pair of team measures (the pair plot)."""
    return charts.pair_points(measures or team_measures(spark, root), TEAM_MEASURES, ["season", "team_url"], "team_name")


def league_team_stats(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Mean, median and sample deviation of four team measures per league."""
    out = profile.grouped_stats(measures or team_measures(spark, root), LEAGUE_KEYS, STATS_MEASURES)
    return out.select(*LEAGUE_KEYS, "measure", F.col("n").cast("bigint"), "mean", "median", "stddev")


def league_season_team_stats(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """The league comparison per season: n, mean, median and deviation by league and season."""
    out = profile.grouped_stats(measures or team_measures(spark, root), [*LEAGUE_KEYS, "season"], SEASON_STATS_MEASURES)
    return out.select(*LEAGUE_KEYS, "season", "measure", F.col("n").cast("bigint"), "mean", "median", "stddev")


def approx_team_quantiles(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Approximate percentiles of each team measure (rank error at most 1/10000 of n)."""
    out = profile.approx_quantiles(measures or team_measures(spark, root), TEAM_MEASURES, QUANTILE_PROBS)
    return out.select("measure", F.col("p").cast("double"), F.col("n").cast("bigint"), F.col("value").cast("double"))


def approx_league_box_stats(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Approximate quartiles of mean team value per league, for many leagues at once."""
    m = (measures or team_measures(spark, root)).filter(F.col("country_name").isNotNull() & F.col("league_name").isNotNull())
    q = profile.approx_quantiles(m, ["avg_market"], [0.25, 0.5, 0.75], by=LEAGUE_KEYS)
    wide = q.groupBy(*LEAGUE_KEYS).agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"))
    return wide.select(*LEAGUE_KEYS, F.col("n").cast("bigint"), "q1", "median", "q3")


def market_value_anova(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """One-way ANOVA of mean team value across leagues."""
    return inference.anova(measures or team_measures(spark, root), LEAGUE_KEYS, "avg_market")


def value_pearson_test(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Pearson correlation of mean and total team value with its p-value."""
    return inference.pearson_test(measures or team_measures(spark, root), "avg_market", "total_market")


def value_spearman_test(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Spearman rank correlation of mean and total team value with its p-value."""
    return inference.spearman_test(measures or team_measures(spark, root), "avg_market", "total_market", ["season", "team_url"])


# ---------------------------------------------------------------- reference SQL

_M = f"({_sql.TEAM_MEASURES})"
_LONG = _sql.unpivot(f"SELECT * FROM {_M} m", TEAM_MEASURES)


def _names(cols: list[str]) -> str:
    return "(VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(cols)) + ") AS names(measure, i)"


TEAM_MEASURE_SUMMARY_SQL = f"""
SELECT names.measure, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM {_names(SUMMARY_MEASURES)}
LEFT JOIN {_sql.unpivot(f"SELECT * FROM {_M} m", SUMMARY_MEASURES)} l ON l.measure = names.measure
GROUP BY names.measure
"""

TEAM_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in TEAM_MEASURES else "")
    + f") AS BIGINT) AS nulls, CAST(count(*) AS BIGINT) AS rows FROM {_M} m"
    for c in TEAM_COLUMNS)

TEAM_MEASURE_SKEWNESS_SQL = f"""
SELECT names.measure, CAST(count(value) AS BIGINT) AS n,
       CASE WHEN count(value) < 3 THEN NULL WHEN var_pop(value) = 0 THEN 0.0 ELSE skewness(value) END AS skewness
FROM {_names(TEAM_MEASURES)} LEFT JOIN {_LONG} l ON l.measure = names.measure
GROUP BY names.measure
"""

TEAM_MEASURE_CORRELATIONS_SQL = correlation_sql(_M, TEAM_MEASURES)

TEAM_IQR_OUTLIERS_SQL = iqr_outliers_sql(_LONG, ["season", "team_url", "team_name"])

TEAM_HISTOGRAMS_SQL = histogram_sql(_LONG)

TEAM_DENSITY_CURVES_SQL = density_sql(_LONG)

_BOX_LONG = _sql.unpivot(
    f"SELECT * REPLACE (CAST(NULL AS VARCHAR) AS country_name, CAST(NULL AS VARCHAR) AS league_name) FROM {_M} a "
    f"UNION ALL SELECT * FROM {_M} b WHERE country_name IS NOT NULL AND league_name IS NOT NULL", TEAM_MEASURES)

TEAM_BOX_STATS_BY_LEAGUE_SQL = f"""
SELECT country_name, league_name, measure, CAST(n AS BIGINT) AS n, q1, median, q3, whisker_low, whisker_high,
       fliers, mean
FROM ({box_sql(_BOX_LONG, LEAGUE_KEYS)}) b
"""

TEAM_TREND_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x_measure, '{y}' AS y_measure, CAST(count(*) AS BIGINT) AS n, "
    f"CASE WHEN count(*) >= 2 AND var_pop({x}) > 0 THEN regr_slope({y}, {x}) END AS slope, "
    f"CASE WHEN count(*) >= 2 AND var_pop({x}) > 0 THEN regr_intercept({y}, {x}) END AS intercept, "
    f"min({x}) AS x_min, max({x}) AS x_max FROM {_M} m WHERE {x} IS NOT NULL AND {y} IS NOT NULL"
    for x, y in TREND_PAIRS)

TEAM_PAIR_POINTS_SQL = pair_points_sql(_M, TEAM_MEASURES, ["season", "team_url"], "team_name")


def grouped_sql(keys: list[str], measures: list[str]) -> str:
    cond = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT {key_list}, measure, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean,
       quantile_cont(value, 0.5) AS median, stddev_samp(value) AS stddev
FROM {_sql.unpivot(f"SELECT * FROM {_M} m WHERE {cond}", measures)} l
GROUP BY {key_list}, measure
"""


LEAGUE_TEAM_STATS_SQL = grouped_sql(LEAGUE_KEYS, STATS_MEASURES)

LEAGUE_SEASON_TEAM_STATS_SQL = grouped_sql([*LEAGUE_KEYS, "season"], SEASON_STATS_MEASURES)
