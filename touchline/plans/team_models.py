"""Team model jobs: standardisation, k-means clusters, PCA and the value regression.

All start from the complete team seasons of ``team_measures`` (rows with all
five measures present).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import ml, profile
from touchline.operators.report import build_report, write_report
from touchline.plans import team_profile
from touchline.plans.feeds import team_measures
from touchline.schemas import TEAM_MEASURES
from touchline.session import ensure_checkpoint_dir

KEYS = ["season", "team_url"]
Z_COLS = [f"z_{c}" for c in TEAM_MEASURES]
FEATURES = ["squad_size", "avg_age", "foreigners_num", "avg_market"]
TARGET = "total_market"
SEED = 42


def _complete(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    return ml.complete_rows(measures or team_measures(spark, root), TEAM_MEASURES)


def _standardized_full(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    return ml.standardize(_complete(spark, root, measures), TEAM_MEASURES)


def standardized_team_measures(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Population z-scores of the five measures over complete team seasons."""
    return _standardized_full(spark, root, measures).select(*KEYS, *Z_COLS)


def kmeans_elbow(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10 on the standardised measures."""
    return ml.kmeans_elbow(standardized_team_measures(spark, root, measures), Z_COLS, range(1, 11))


def _clustered(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    z = _standardized_full(spark, root, measures)
    labelled, _ = ml.kmeans_assign(z, Z_COLS, k=3, seed=SEED, order_by="z_total_market")
    return labelled


def team_clusters(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Cluster 0..2 of every complete team season (numbered by centroid z_total_market)."""
    return _clustered(spark, root, measures).select(*KEYS, "cluster")


def cluster_profiles(spark: SparkSession, root: str, clustered: DataFrame | None = None) -> DataFrame:
    """Team count and mean original measures of each cluster."""
    c = clustered or _clustered(spark, root)
    return c.groupBy("cluster").agg(F.count(F.lit(1)).alias("teams"),
                                    *[F.avg(m).alias(m) for m in TEAM_MEASURES])


def cluster_sizes(spark: SparkSession, root: str, clustered: DataFrame | None = None) -> DataFrame:
    """Team seasons per cluster, ranked most frequent first (ties: smaller cluster first)."""
    return profile.value_counts(clustered or _clustered(spark, root), "cluster", "teams").select(
        "cluster", F.col("teams").cast("bigint"), "rank")


def cluster_members(spark: SparkSession, root: str, clustered: DataFrame | None = None) -> DataFrame:
    """Team, league and country of every cluster member, in cluster order."""
    c = clustered or _clustered(spark, root)
    return c.select("cluster", "season", "team_url", "team_name", "league_name", "country_name").orderBy(
        "cluster", "season", "team_url")


def team_pca_scores(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Scores on the first two principal components of the standardised measures."""
    z = standardized_team_measures(spark, root, measures)
    return ml.pca_project(z, Z_COLS, 2).select(*KEYS, "pc1", "pc2", "explained1", "explained2")


def team_holdout_split(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Repeatable 80/20 split: exactly ceil(0.2 n) test rows chosen by a seeded hash."""
    return ml.train_test_split(_complete(spark, root, measures).select(*KEYS), KEYS, 0.2, SEED)


def _split_rows(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    complete = _complete(spark, root, measures)
    return complete.join(team_holdout_split(spark, root, measures), KEYS)


def _fit(spark: SparkSession, root: str, measures: DataFrame | None = None):
    rows = _split_rows(spark, root, measures)
    intercept, coefs, n = ml.linear_fit(rows.filter(~F.col("is_test")), FEATURES, TARGET)
    return rows, intercept, coefs, n


def team_value_model(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """OLS coefficients of total value on squad size, age, foreigners and mean value."""
    _, intercept, coefs, n = _fit(spark, root, measures)
    terms = [("intercept", intercept, n)] + [(f, c, n) for f, c in zip(FEATURES, coefs)]
    return spark.createDataFrame(terms, "term string, coefficient double, n bigint")


def team_value_predictions(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """Actual and predicted total value of every held-out team season."""
    rows, intercept, coefs, _ = _fit(spark, root, measures)
    diag = rows.agg(F.min(TARGET).alias("diag_min"), F.max(TARGET).alias("diag_max"))
    test = ml.linear_predict(rows.filter(F.col("is_test")), FEATURES, intercept, coefs)
    return test.crossJoin(F.broadcast(diag)).select(*KEYS, F.col(TARGET).alias("actual"), "predicted",
                                                    "diag_min", "diag_max")


def team_value_model_metrics(spark: SparkSession, root: str, measures: DataFrame | None = None) -> DataFrame:
    """MSE and R squared of the value model on the held-out rows."""
    return ml.regression_metrics(team_value_predictions(spark, root, measures), "actual", "predicted")


def team_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every team profile, test and model result in one labelled long table.

    With ``path`` the report is also written there, replacing the previous run's report.
    """
    ensure_checkpoint_dir(spark)
    # All sections read one stored copy of the measures, and one fit serves all sections on clusters.
    measures = team_measures(spark, root).checkpoint()
    tp, clustered = team_profile, _clustered(spark, root, measures)
    sections = {
        "summary": (tp.team_measure_summary(spark, root, measures), ["measure"]),
        "null_counts": (tp.team_null_counts(spark, root, measures), ["column_name"]),
        "skewness": (tp.team_measure_skewness(spark, root, measures), ["measure"]),
        "correlations": (tp.team_measure_correlations(spark, root, measures), ["measure_x", "measure_y"]),
        "iqr_outliers": (tp.team_iqr_outliers(spark, root, measures), ["measure", "season", "team_url"]),
        "histograms": (tp.team_histograms(spark, root, measures), ["measure", "bin"]),
        "density_curves": (tp.team_density_curves(spark, root, measures), ["measure", "point"]),
        "box_stats": (tp.team_box_stats_by_league(spark, root, measures), ["country_name", "league_name", "measure"]),
        "trend_lines": (tp.team_trend_lines(spark, root, measures), ["x_measure", "y_measure"]),
        "trend_bands": (tp.team_trend_bands(spark, root, measures), ["x_measure", "y_measure", "point"]),
        "pair_points": (tp.team_pair_points(spark, root, measures), ["x_measure", "y_measure", *KEYS]),
        "league_season_stats": (tp.league_season_team_stats(spark, root, measures), ["country_name", "league_name", "season", "measure"]),
        "league_stats": (tp.league_team_stats(spark, root, measures), ["country_name", "league_name", "measure"]),
        "anova": (tp.market_value_anova(spark, root, measures), []),
        "pearson": (tp.value_pearson_test(spark, root, measures), []),
        "spearman": (tp.value_spearman_test(spark, root, measures), []),
        "elbow": (kmeans_elbow(spark, root, measures), ["k"]),
        "cluster_profiles": (cluster_profiles(spark, root, clustered), ["cluster"]),
        "cluster_sizes": (cluster_sizes(spark, root, clustered), ["cluster"]),
        "cluster_members": (cluster_members(spark, root, clustered), ["cluster", *KEYS]),
        "pca_scores": (team_pca_scores(spark, root, measures), KEYS),
        "predictions": (team_value_predictions(spark, root, measures), KEYS),
        "model": (team_value_model(spark, root, measures), ["term"]),
        "model_metrics": (team_value_model_metrics(spark, root, measures), []),
    }
    report = build_report(sections)
    if path:
        write_report(report, path)
        return spark.read.parquet(path)
    return report


# ---------------------------------------------------------------- reference SQL

STANDARDIZED_TEAM_MEASURES_SQL = f"""
WITH c AS (SELECT * FROM ({team_profile._sql.TEAM_MEASURES}) m
           WHERE {" AND ".join(f"{x} IS NOT NULL" for x in TEAM_MEASURES)}),
     s AS (SELECT {", ".join(f"avg({x}) AS m_{x}, stddev_pop({x}) AS s_{x}" for x in TEAM_MEASURES)} FROM c)
SELECT season, team_url,
       {", ".join(f"CASE WHEN s_{x} > 0 THEN ({x} - m_{x}) / s_{x} ELSE 0.0 END AS z_{x}" for x in TEAM_MEASURES)}
FROM c CROSS JOIN s
"""
