"""Clustering, projection, split and regression checked against their defining laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators import ml
from touchline.plans import team_models, team_profile

COLS = ["a", "b", "c"]


@pytest.fixture()
def planted(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[0, 0, 0], [10, 10, 0], [0, 10, 10]], dtype=float)
    rows = []
    for i in range(300):
        p = centres[i % 3] + rng.normal(0, 0.5, 3)
        rows.append((i, *map(float, p)))
    return spark.createDataFrame(rows, "k int, a double, b double, c double")


def _assert_stable(pdf, cols, label="cluster"):
    pts = pdf[cols].to_numpy()
    labels = pdf[label].to_numpy()
    cents = np.array([pts[labels == c].mean(axis=0) for c in sorted(set(labels))])
    d = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pts)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    return cents


def test_kmeans_recovers_planted_clusters(planted):
    labelled, centres = ml.kmeans_assign(planted, COLS, k=3, seed=42, order_by="c")
    pdf = labelled.toPandas()
    cents = _assert_stable(pdf, COLS)
    assert np.allclose(cents, np.array(centres), atol=1e-6)
    assert pdf.groupby("cluster").size().tolist() == [100, 100, 100]
    assert list(np.argsort(cents[:, 2])) == [0, 1, 2]


def test_elbow_k1_and_monotone(planted):
    z = ml.standardize(planted, COLS)
    out = ml.kmeans_elbow(z, [f"z_{c}" for c in COLS], range(1, 6)).orderBy("k").collect()
    assert out[0]["wcss"] == pytest.approx(300 * 3)
    costs = [r["wcss"] for r in out]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_elbow_falls_with_every_k_on_team_measures(spark, sf01):
    z = team_models.standardized_team_measures(spark, sf01)
    points = z.select(team_models.Z_COLS).toPandas().to_numpy()
    costs = [r["wcss"] for r in team_models.kmeans_elbow(spark, sf01).orderBy("k").collect()]
    assert len(costs) == 10 and costs[0] == pytest.approx((points ** 2).sum())
    assert all(b < a for a, b in zip(costs, costs[1:]))


def test_elbow_stops_at_distinct_points(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (3.0, 4.0)], "a double, b double")
    assert ml.kmeans_elbow(df, ["a", "b"], range(1, 5)).count() == 2


def test_pca_matches_numpy(planted):
    out = ml.pca_project(planted, COLS, 2).orderBy("k").toPandas()
    x = planted.orderBy("k").toPandas()[COLS].to_numpy()
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False, bias=True))
    order = np.argsort(vals)[::-1]
    for rank in range(2):
        v = vecs[:, order[rank]]
        v = -v if v[np.argmax(np.abs(v))] < 0 else v
        assert np.allclose(out[f"pc{rank + 1}"].to_numpy(), xc @ v, atol=1e-8)
        assert out[f"explained{rank + 1}"].iloc[0] == pytest.approx(vals[order[rank]] / vals.sum())
    assert abs(out["pc1"].mean()) < 1e-9


def test_split_exact_and_partition_independent(planted):
    one = ml.train_test_split(planted.coalesce(1), ["k"]).toPandas().sort_values("k")
    seven = ml.train_test_split(planted.repartition(7), ["k"]).toPandas().sort_values("k")
    assert int(one["is_test"].sum()) == math.ceil(0.2 * 300)
    assert one["is_test"].tolist() == seven["is_test"].tolist()
    assert 0 < one.loc[one["is_test"], "k"].mean() < 300


def test_linear_fit_matches_lstsq(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 2))
    y = 3 + x @ np.array([1.5, -2.0]) + rng.normal(0, 0.1, 200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    intercept, coefs, n = ml.linear_fit(df, ["a", "b"], "y")
    want, *_ = np.linalg.lstsq(np.column_stack([np.ones(200), x]), y, rcond=None)
    assert n == 200
    assert np.allclose([intercept, *coefs], want, atol=1e-8)
    pred = ml.linear_predict(df, ["a", "b"], intercept, coefs)
    m = ml.regression_metrics(pred, "y", "predicted").first()
    resid = y - np.column_stack([np.ones(200), x]) @ want
    assert m["mse"] == pytest.approx(np.mean(resid ** 2), rel=1e-6)
    assert m["r2"] == pytest.approx(1 - np.mean(resid ** 2) / np.var(y), rel=1e-6)


def test_team_clusters_are_stable(spark, sf01):
    z = team_models.standardized_team_measures(spark, sf01)
    clusters = team_models.team_clusters(spark, sf01)
    pdf = z.join(clusters, ["season", "team_url"]).toPandas()
    assert len(pdf) == z.count()
    cents = _assert_stable(pdf, team_models.Z_COLS)
    assert list(np.argsort(cents[:, 4])) == [0, 1, 2]


def test_value_model_minimises_training_error(spark, sf01):
    coefs = {r["term"]: r["coefficient"] for r in team_models.team_value_model(spark, sf01).collect()}
    rows = (ml.complete_rows(team_models.team_measures(spark, sf01), team_models.TEAM_MEASURES)
            .join(team_models.team_holdout_split(spark, sf01), ["season", "team_url"])
            .filter(~F.col("is_test")).toPandas())
    x = np.column_stack([np.ones(len(rows)), rows[team_models.FEATURES].to_numpy()])
    want, *_ = np.linalg.lstsq(x, rows[team_models.TARGET].to_numpy(), rcond=None)
    got = np.array([coefs["intercept"], *[coefs[f] for f in team_models.FEATURES]])
    pred_got, pred_want = x @ got, x @ want
    assert np.allclose(pred_got, pred_want, rtol=1e-6, atol=1e-3 * np.abs(pred_want).max())


def test_k_means_passes_run_in_one_task_per_core(spark):
    points = spark.range(400).selectExpr("cast(id % 7 as double) x", "cast(id % 11 as double) y").repartition(60)
    for fit in (lambda: ml.kmeans_elbow(points, ["x", "y"], [1, 2]), lambda: ml.kmeans_assign(points, ["x", "y"])):
        spark.sparkContext.setJobGroup("k-means passes", "")
        fit()
        tracker = spark.sparkContext.statusTracker()
        stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("k-means passes") for s in tracker.getJobInfo(j).stageIds]
        wide = [s for s in stages if s and s.numTasks > spark.sparkContext.defaultParallelism]
        # Only the shuffle that dealt the points has more tasks, and none of it repeats.
        assert len(wide) <= 1
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_given_measures_are_used_instead_of_the_feed(spark):
    # Invented team seasons; there is no feed to read.
    rows = [(2000 + i, f"t{i}", "C", f"L{i % 2}", f"T{i}", 20.0 + i, 25.0, float(i % 5), 1e6 * i, 2e7 * i + i % 3) for i in range(20)]
    measures = spark.createDataFrame(rows, "season int, team_url string, country_name string, league_name string, team_name string, "
                                           "squad_size double, avg_age double, foreigners_num double, avg_market double, total_market double")
    assert team_models.standardized_team_measures(spark, "/no/such/folder", measures).count() == 20
    assert team_profile.market_value_anova(spark, "/no/such/folder", measures).first().n == 20
