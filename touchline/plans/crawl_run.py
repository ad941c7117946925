"""A whole run: stored pages become three feeds, the feeds become the warehouse.

The steps hand over through files.  Each crawl step reads the feed that the
one before it wrote, and the warehouse is built from the written feeds alone,
so a run can be inspected, and its later steps repeated, without the pages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.plans.crawl import (
    LEAGUE_TEXT, country_documents, detail_documents, keep_teams, league_season_documents, season_team_rows,
    team_players,
)
from touchline.plans.feeds import type_league_measures
from touchline.plans.load import build_tables, check_and_publish, load_countries
from touchline.session import checkpoint_root, ensure_checkpoint_dir
from touchline.sources.feeds import read_feed, read_keyed_feed, write_feed, write_keyed_feed
from touchline.sources.tables import read_pages


def write_feeds(spark: SparkSession, root: str, folder: str, start: int = 2022,
                end: int = 2023) -> tuple[DataFrame, DataFrame]:
    """Crawl the stored pages into the feeds ``leagues``, ``teams`` and ``details`` below ``folder``, a new folder.

    Every document is stamped with the time of the newest fetch, the state of
    the page store that it describes.  Returns the listed team rows and the
    players of each team that the feeds were made from.
    """
    ensure_checkpoint_dir(spark)
    pages = read_pages(spark, root)
    stamp = {"item_seq": F.monotonically_increasing_id(),
             "scraped_at": F.lit(pages.agg(F.max("fetched_at")).first()[0]).cast("timestamp")}
    write_feed(country_documents(spark, root).withColumns(stamp), f"{folder}/leagues")

    listed = season_team_rows(pages, _crawled_leagues(spark, folder), start, end).checkpoint()
    write_feed(league_season_documents(keep_teams(listed)).withColumns(stamp), f"{folder}/teams")

    teams = read_feed(spark, f"{folder}/teams", schemas.TEAM_FEED)
    teams = teams.select("country_name", "league_name", "season", F.inline("teams"))
    players = team_players(pages, teams, start, end).checkpoint()
    details = detail_documents(players).withColumn("scraped_at", stamp["scraped_at"])
    write_keyed_feed(details, "entry_key", f"{folder}/details")
    return listed, players


def _crawled_leagues(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_feed(spark, f"{folder}/leagues", schemas.LEAGUE_FEED)
    return feed.select("country_name", F.inline("leagues")).select("country_name", *LEAGUE_TEXT)


def tables_from_feeds(spark: SparkSession, root: str, folder: str) -> dict[str, DataFrame]:
    """The four warehouse tables from the country list and the feeds that ``write_feeds`` left in ``folder``."""
    details = read_keyed_feed(spark, f"{folder}/details", schemas.DETAIL_VALUE.replace("struct<", "struct<scraped_at: timestamp, ", 1))
    return build_tables(load_countries(spark, root), read_feed(spark, f"{folder}/leagues", schemas.LEAGUE_FEED),
                        read_feed(spark, f"{folder}/teams", schemas.TEAM_FEED), details)


def arrivals(pages: DataFrame, leagues: DataFrame, listed: DataFrame, players: DataFrame) -> DataFrame:
    """Per crawled league: the teams its season pages list, those with a team page, and their players.

    A team that two leagues list counts in both.  Counts and the sum are 0
    where nothing was found.
    """
    linked = listed.where(~F.col("team_url").isin("", "empty string")).select("league_url", "team_url").distinct()
    fetched = pages.where("status = 200").select(F.col("url").alias("team_url")).distinct().withColumn("fetched", F.lit(1))
    # A statistics row always has a squad counter.
    squads = players.where("player_name IS NOT NULL").groupBy("team_url").agg(
        F.count(F.lit(1)).alias("players"), F.count("in_squad").alias("players_with_stats"),
        F.sum("market_value").alias("players_value"))
    found = (linked.join(fetched, "team_url", "left").join(squads, "team_url", "left").groupBy("league_url")
             .agg(F.count(F.lit(1)).alias("teams"), F.count("fetched").alias("teams_detailed"),
                  *[F.sum(c).alias(c) for c in ("players", "players_with_stats", "players_value")]))
    counts = ["teams", "teams_detailed", "players", "players_with_stats", "players_value"]
    return (type_league_measures(leagues).join(found, "league_url", "left").fillna(0, counts)
            .select("league_url", "country_name", "league_name", "club_num", "player_num", "total_value", *counts))


def crawl_to_warehouse(spark: SparkSession, root: str, feeds_dir: str | None = None, namespace: str = "touchline_crawl",
                       warehouse_dir: str | None = None, season: int = 2022) -> DataFrame:
    """Crawl one season, load the warehouse from the written feeds, and report per league what arrived.

    The feeds go to a new folder below ``feeds_dir`` (by default below the
    checkpoint folder).  The four tables are published together, and only if
    they break no rule.
    """
    folder = f"{feeds_dir or checkpoint_root(spark) + '/crawled-feeds'}/{uuid.uuid4()}"
    listed, players = write_feeds(spark, root, folder, season, season + 1)
    check_and_publish(tables_from_feeds(spark, root, folder), namespace, warehouse_dir)
    return arrivals(read_pages(spark, root), _crawled_leagues(spark, folder), listed, players)
