"""Jobs with a plain-SQL statement of their result match it on DuckDB.

Run on the small table copy with nulls, repeats and repeated keys.
"""

import importlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import compare
from touchline.plans import feeds, team_profile

MODULES = ["touchline.plans.feeds", "touchline.plans.requests", "touchline.plans.incremental",
           "touchline.plans.load", "touchline.plans.league_profile", "touchline.plans.team_profile",
           "touchline.plans.team_models", "touchline.streaming.league_stats"]

PAIRS = []
for _name in MODULES:
    _mod = importlib.import_module(_name)
    for _attr in dir(_mod):
        if _attr.endswith("_SQL") and not _attr.startswith("_"):
            _fn = _attr[:-4].lower()
            if hasattr(_mod, _fn):
                PAIRS.append((_name, _fn, _attr))


@pytest.mark.parametrize("module,fn,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_reference_sql(spark, odd, module, fn, sql, scratch_dir):
    mod = importlib.import_module(module)
    job = getattr(mod, fn)
    kwargs = {"state_dir": scratch_dir} if "state_dir" in job.__code__.co_varnames else {}
    compare(job(spark, odd, **kwargs), getattr(mod, sql), odd)


def test_approximate_quantiles_within_rank_error(spark, sf01):
    m = feeds.team_measures(spark, sf01).toPandas()
    for r in team_profile.approx_team_quantiles(spark, sf01).collect():
        v = m[r["measure"]].dropna().to_numpy()
        n = len(v)
        assert r["n"] == n and r["value"] in set(v)
        below, at_most = (v < r["value"]).sum(), (v <= r["value"]).sum()
        assert below <= np.ceil((r["p"] + 0.01) * n) and at_most >= np.floor((r["p"] - 0.01) * n)


def test_approximate_league_quartiles(spark, sf01):
    m = feeds.team_measures(spark, sf01).toPandas().dropna(subset=["country_name", "league_name", "avg_market"])
    for r in team_profile.approx_league_box_stats(spark, sf01).collect():
        v = m[(m.country_name == r["country_name"]) & (m.league_name == r["league_name"])]["avg_market"].to_numpy()
        assert r["n"] == len(v) and r["q1"] <= r["median"] <= r["q3"]
        for p, q in [(0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])]:
            assert (v < q).sum() <= np.ceil((p + 0.01) * len(v)) and (v <= q).sum() >= np.floor((p - 0.01) * len(v))


def test_trend_bands_against_robust_standard_error(spark, sf01):
    m = feeds.team_measures(spark, sf01).toPandas()
    bands = team_profile.team_trend_bands(spark, sf01).toPandas()
    for (xm, ym), g in bands.groupby(["x_measure", "y_measure"]):
        d = m[[xm, ym]].dropna().to_numpy()
        x, y = d[:, 0], d[:, 1]
        xmat = np.column_stack([np.ones(len(x)), x])
        beta, *_ = np.linalg.lstsq(xmat, y, rcond=None)
        e = y - xmat @ beta
        bread = np.linalg.inv(xmat.T @ xmat)
        cov = bread @ (xmat.T * e ** 2) @ xmat @ bread
        g = g.sort_values("point")
        grid = np.column_stack([np.ones(len(g)), g["x"].to_numpy()])
        se = np.sqrt(np.einsum("ij,jk,ik->i", grid, cov, grid))
        assert np.all(g["lower"] <= g["fit"] + 1e-6) and np.all(g["fit"] <= g["upper"] + 1e-6)
        for half in (g["upper"] - g["fit"], g["fit"] - g["lower"]):
            assert np.all(np.abs(half.to_numpy() - 1.96 * se) <= 0.25 * 1.96 * se)


def test_holdout_split_size(spark, sf01):
    split = team_profile.team_measures(spark, sf01)
    from touchline.plans import team_models
    s = team_models.team_holdout_split(spark, sf01)
    n = team_models.standardized_team_measures(spark, sf01).count()
    assert s.count() == n and s.filter(F.col("is_test")).count() == int(np.ceil(0.2 * n))
    assert split.count() >= n
