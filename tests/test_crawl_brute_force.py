"""Crawl, enrichment and cluster jobs checked against brute-force pandas versions at sf0.01."""

import os

import numpy as np
import pandas as pd
import pytest

from touchline.plans import crawl, feeds, requests, team_models


@pytest.fixture(scope="module")
def pages(spark, sf01):
    return spark.read.parquet(os.path.join(sf01, "crawl_pages.parquet")).select(
        "page_id", "url", "status", "fetched_at").toPandas()


def _latest(pages_pdf, ok_only=True):
    p = pages_pdf[pages_pdf.status == 200] if ok_only else pages_pdf
    p = p.sort_values(["url", "fetched_at", "page_id"])
    return p.groupby("url").tail(1)


def test_season_requests_cross_product(spark, sf01):
    leagues = crawl.crawl_leagues(spark, sf01).count()
    assert requests.season_page_requests(spark, sf01, 2022, 2025).count() == 3 * leagues
    assert requests.season_page_requests(spark, sf01, 2022, 2022).count() == 0


def test_cluster_profiles_and_sizes(spark, sf01):
    clusters = team_models.team_clusters(spark, sf01).toPandas()
    measures = feeds.team_measures(spark, sf01).toPandas()
    joined = clusters.merge(measures, on=["season", "team_url"])
    want = joined.groupby("cluster")[team_models.TEAM_MEASURES].mean()
    got = team_models.cluster_profiles(spark, sf01).toPandas().set_index("cluster").sort_index()
    assert np.allclose(got[team_models.TEAM_MEASURES].to_numpy(), want.sort_index().to_numpy())
    sizes = team_models.cluster_sizes(spark, sf01).toPandas().sort_values("rank")
    counts = joined.groupby("cluster").size()
    assert sizes.teams.tolist() == sorted(counts.tolist(), reverse=True)
    assert sizes.teams.sum() == team_models.standardized_team_measures(spark, sf01).count()
    members = team_models.cluster_members(spark, sf01).toPandas()
    assert len(members) == len(clusters) and members.cluster.is_monotonic_increasing


def test_league_rejections_partition_the_entries(spark, sf01):
    flat = feeds.flatten_leagues(spark, sf01).toPandas()
    named = flat[flat.country_name.notna()]
    rejected = feeds.league_rejections(spark, sf01).toPandas()
    kept_urls = set(feeds.validate_leagues(spark, sf01).toPandas().league_url)
    valid = named.merge(rejected[["item_seq", "position"]], how="left", indicator=True)
    valid = valid[valid["_merge"] == "left_only"]
    assert set(valid.league_url) == kept_urls
    assert rejected.reject_reason.str.match(r"^(missing|blank):").all()


def test_league_report_gathers_every_section(spark, sf01):
    from touchline.plans import league_profile
    report = league_profile.league_report(spark, sf01)
    assert report.columns == ["section", "key", "metric", "value"]
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert {"summary", "null_counts", "skewness", "correlations", "histograms", "box_stats", "shares"} <= sections
    summary = {(r["key"], r["metric"]): r["value"] for r in report.filter("section = 'summary'").collect()}
    direct = league_profile.league_measure_summary(spark, sf01).filter("measure = 'club_num'").first()
    assert float(summary[("club_num", "mean")]) == pytest.approx(direct["mean"])


def test_detail_documents_carry_enriched_players(spark, sf01):
    docs = crawl.crawl_team_details(spark, sf01).toPandas()
    teams = crawl.crawl_teams(spark, sf01).toPandas()
    linked = teams[teams.team_url != "empty string"]
    assert sum(len(d) for d in docs.teams) == len(linked)
    players = [p for d in docs.teams for t in d for p in t["players"]]
    assert players and all(p["player_name"] for p in players)
    with_stats = [p for p in players if p["appearance"] is not None]
    assert all(p["minutes_played"] is not None for p in with_stats)


def test_league_report_is_rebuilt_on_each_run(spark, sf01, scratch_dir):
    from touchline.plans import league_profile
    path = os.path.join(scratch_dir, "report")
    first = league_profile.league_report(spark, sf01, path).count()
    second = league_profile.league_report(spark, sf01, path).count()
    assert first == second == spark.read.parquet(path).count()
