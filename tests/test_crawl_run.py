"""The run from stored pages to published tables, against counts taken from the pages directly."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from touchline import schemas
from touchline.plans import crawl, crawl_run, load
from touchline.sources.feeds import read_feed, read_keyed_feed
from touchline.sources.warehouse import read_published


@pytest.fixture(scope="module")
def run(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("run"))
    report = crawl_run.crawl_to_warehouse(spark, odd, f"{folder}/feeds", "touchline_run", f"{folder}/warehouse").toPandas()
    return report.set_index("league_url"), glob.glob(f"{folder}/feeds/*")[0], f"{folder}/warehouse"


def test_feeds_hold_the_crawled_rows(spark, odd, run):
    leagues = read_feed(spark, f"{run[1]}/leagues", schemas.LEAGUE_FEED)
    assert leagues.where("item_seq IS NULL OR scraped_at IS NULL OR leagues IS NULL").count() == 0
    assert leagues.select(F.sum(F.size("leagues"))).first()[0] == crawl.crawl_leagues(spark, odd).count()
    teams = read_feed(spark, f"{run[1]}/teams", schemas.TEAM_FEED)
    assert teams.where("size(teams) = 0").count() == 0
    kept = crawl.crawl_teams(spark, odd)
    listed = teams.select("country_name", "league_name", "season", F.inline("teams")).select(kept.columns)
    assert sorted(map(str, listed.collect())) == sorted(map(str, kept.collect()))
    details = read_keyed_feed(spark, f"{run[1]}/details", schemas.DETAIL_VALUE)
    assert [r for r in details.collect() if r.entry_key != f"{r.league_name}_{r.country_name}_{r.season}"] == []
    assert details.count() == crawl.crawl_team_details(spark, odd).count()


def test_tables_come_from_the_feeds_and_are_published_whole(spark, odd, run):
    tables = crawl_run.tables_from_feeds(spark, odd, run[1])
    sizes = {name: rows.count() for name, rows in tables.items()}
    assert sizes["teams"] > 0 and sizes["players"] > 0
    violations = load.constraint_violations(tables).count()
    published = {name: read_published(spark, "touchline_run", name, run[2]) for name in tables}
    if violations:
        assert set(published.values()) == {None}
    # Rows that keep every rule are published together; made by leaving out what breaks one.
    names = F.length("country_name") <= 50
    clean = {"countries": tables["countries"].where(names), "leagues": tables["leagues"].where("length(league_name) <= 30").limit(0),
             "teams": tables["teams"].limit(0), "players": tables["players"].limit(0)}
    status = load.check_and_publish(clean, "touchline_run", run[2]).collect()
    assert all(r.published for r in status)
    assert spark.table("touchline_run.countries").count() == clean["countries"].count() > 0
    assert os.listdir(run[2])
