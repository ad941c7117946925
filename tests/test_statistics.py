"""Profiles, chart data and tests on small hand-built inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators import charts, inference, ml, profile

X = [18, 18, 20, 20, 20, 24, 60]


@pytest.fixture()
def sample(spark):
    rows = [(i, float(v), 5.0, float(v) * 2 + (i % 3)) for i, v in enumerate(X)]
    return spark.createDataFrame(rows, "k int, x double, c double, y double")


def test_describe(sample):
    r = profile.describe(sample, ["x"]).first()
    assert (r["count"], r["q1"], r["median"], r["q3"]) == (7, 19.0, 20.0, 22.0)
    assert r["stddev"] == pytest.approx(15.250293, abs=1e-6)


def test_describe_empty_measure(spark):
    df = spark.createDataFrame([(1, None)], "k int, x double")
    r = profile.describe(df, ["x"]).first()
    assert r["count"] == 0 and r["mean"] is None and r["q1"] is None


def test_skewness(sample):
    out = {r["measure"]: r for r in profile.skewness(sample, ["x", "c"]).collect()}
    assert out["x"]["skewness"] == pytest.approx(2.553880, abs=1e-6)
    assert out["c"]["skewness"] == 0.0


def test_skewness_needs_three_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    assert profile.skewness(df, ["x"]).first()["skewness"] is None


def test_correlation_constant_is_null(sample):
    out = {(r["measure_x"], r["measure_y"]): r["r"] for r in profile.correlation_matrix(sample, ["x", "c", "y"]).collect()}
    assert out[("x", "c")] is None and out[("c", "c")] is None
    assert out[("x", "x")] == 1.0
    assert out[("x", "y")] == out[("y", "x")]
    assert out[("x", "y")] == pytest.approx(np.corrcoef(X, [v * 2 + (i % 3) for i, v in enumerate(X)])[0, 1])


def test_iqr_outliers(sample):
    out = profile.iqr_outliers(sample, ["x"], ["k"]).collect()
    assert [(r["value"], r["lower"], r["upper"]) for r in out] == [(60.0, 14.5, 26.5)]


def test_central_summary_mode_smallest_on_tie(spark):
    df = spark.createDataFrame([(float(v),) for v in [20, 20, 18, 18, 30]], "x double")
    r = profile.central_summary(df, ["x"]).first()
    assert r["mode"] == 18.0 and r["median"] == 20.0


def test_histogram(sample):
    out = charts.histogram(sample, ["x"]).orderBy("bin").collect()
    assert [r["count"] for r in out] == [5, 1, 0, 0, 0, 0, 0, 0, 0, 1]
    counts, edges = np.histogram(X, bins=10)
    assert [r["count"] for r in out] == list(counts)
    assert [r["lower"] for r in out] == pytest.approx(list(edges[:-1]))


def test_histogram_constant_column(sample):
    out = charts.histogram(sample, ["c"]).orderBy("bin").collect()
    assert sum(r["count"] for r in out) == 7 and out[0]["lower"] == 4.5 and out[-1]["upper"] == pytest.approx(5.5)


def test_box_stats(sample):
    r = charts.box_stats(sample, ["x"]).first()
    assert (r["whisker_low"], r["whisker_high"], r["fliers"]) == (18.0, 24.0, 1)


def test_kde_matches_direct_sum(sample):
    out = charts.kde(sample, ["x"]).orderBy("point").collect()
    assert len(out) == 200
    n, s = len(X), np.std(X, ddof=1)
    h = s * n ** -0.2
    x = out[37]["x"]
    want = np.sum(np.exp(-0.5 * ((x - np.array(X)) / h) ** 2)) / math.sqrt(2 * math.pi) / (n * h)
    assert out[37]["density"] == pytest.approx(want)
    assert out[37]["count_density"] == pytest.approx(want * n * (60 - 18) / 10)


def test_standardize_uses_population_deviation(sample):
    z = ml.standardize(sample, ["x", "c"]).orderBy("k").collect()
    assert z[0]["z_x"] == pytest.approx((18 - np.mean(X)) / 14.119028, abs=1e-6)
    assert all(r["z_c"] == 0.0 for r in z)


def test_anova(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 2.0), ("b", 3.0), ("b", 4.0), ("c", 6.0), ("c", 7.0), ("c", 8.0)]
    r = inference.anova(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").first()
    assert (r["groups"], r["n"], r["df_between"], r["df_within"]) == (3, 9, 2, 6)
    assert r["f"] == pytest.approx(21.0)
    assert r["p"] == pytest.approx(0.001953125)


def test_anova_single_group_is_null(spark):
    r = inference.anova(spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, v double"), ["g"], "v").first()
    assert r["f"] is None and r["p"] is None


def test_pearson_and_spearman(spark):
    df = spark.createDataFrame([("k1", 1.0, 1.0), ("k2", 2.0, 3.0), ("k3", 3.0, 2.0), ("k4", 4.0, 4.0)],
                               "k string, x double, y double")
    r = inference.pearson_test(df, "x", "y").first()
    assert r["r"] == pytest.approx(0.8) and r["p"] == pytest.approx(0.2)
    s = inference.spearman_test(df, "x", "y", ["k"]).first()
    assert s["rho"] == pytest.approx(0.8) and s["p"] == pytest.approx(0.2)


def test_spearman_ties_and_monotone_transform(spark):
    rows = [(f"k{i}", float(x), float(y)) for i, (x, y) in enumerate([(1, 2), (2, 2), (2, 5), (3, 1), (7, 9), (7, 9)])]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    rho = inference.spearman_test(df, "x", "y", ["k"]).first()["rho"]
    moved = df.withColumn("x", F.exp("x"))
    assert inference.spearman_test(moved, "x", "y", ["k"]).first()["rho"] == pytest.approx(rho)

    def ranks(v):
        order = np.argsort(v, kind="stable")
        r = np.empty(len(v))
        r[order] = np.arange(1, len(v) + 1)
        for value in set(v):
            idx = [i for i, w in enumerate(v) if w == value]
            r[idx] = np.mean(r[idx])
        return r

    xs, ys = [r[1] for r in rows], [r[2] for r in rows]
    assert rho == pytest.approx(np.corrcoef(ranks(xs), ranks(ys))[0, 1])


def test_ranks_of_a_value_that_half_of_the_rows_share(spark):
    rng = np.random.default_rng(3)
    x = np.where(rng.random(400) < 0.5, 7, rng.integers(0, 15, 400)).astype(float)
    rows = spark.createDataFrame([(int(i), float(v)) for i, v in enumerate(x)], "k int, x double")
    ranked = inference.average_ranks(rows, "x", ["k"], "rank")
    got = ranked.orderBy("k").toPandas()["rank"].to_numpy()
    assert np.array_equal(got, [(x < v).sum() + ((x == v).sum() + 1) / 2 for v in x])


def test_trend_lines(sample):
    r = charts.trend_lines(sample, [("x", "y"), ("c", "y")]).collect()
    by = {(t["x_measure"], t["y_measure"]): t for t in r}
    slope, intercept = np.polyfit(X, [v * 2 + (i % 3) for i, v in enumerate(X)], 1)
    assert by[("x", "y")]["slope"] == pytest.approx(slope) and by[("x", "y")]["intercept"] == pytest.approx(intercept)
    assert by[("c", "y")]["slope"] is None


def test_shares_sum_to_100(sample):
    out = charts.share_of_total(sample, ["x"], ["k"]).collect()
    assert sum(r["x_share"] for r in out) == pytest.approx(100.0)


def test_exact_quantiles_match_numpy_with_ties_and_groups(spark):
    from touchline.operators.quantiles import exact_quantiles, modes
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.integers(0, 5, 400), rng.normal(10, 3, 300).round(1), [7.0] * 300])
    groups = ["g1"] * 400 + ["g2"] * 300 + [None] * 300
    rows = [(g, float(v)) for g, v in zip(groups, values)] + [("g1", None)]
    df = spark.createDataFrame(rows, "g string, value double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, ["g"], probs).collect()}
    for g, sel in [("g1", slice(0, 400)), ("g2", slice(400, 700)), (None, slice(700, 1000))]:
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.quantile(values[sel], p))
    m = {r["g"]: r["mode"] for r in modes(df, ["g"]).collect()}
    counts = np.bincount(values[:400].astype(int))
    assert m["g1"] == float(np.argmax(counts)) and m[None] == 7.0
