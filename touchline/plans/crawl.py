"""Crawl jobs: stored pages -> the league, team and detail feeds.

The crawler's request chain (country page -> league season pages -> team,
squad and statistics pages) becomes joins between request tables and the
page store.  Every page is parsed where it is stored; the latest fetch of
each URL is chosen by a narrow aggregate over (url, fetched_at, page_id)
and applied to the small extracted rows with semi-joins, so page HTML is
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.text import fill_missing, strip_ws
from touchline.operators.extract import extract_records
from touchline.operators.nested import nest
from touchline.operators.order import dedupe_first
from touchline.operators.validate import drop_empty_groups, first_failed_rule
from touchline.plans.extract import (
    SQUAD_URL, STATS_URL, TEAM_URL, _club_season, latest_fetches, type_squad_rows, type_stats_rows,
)
from touchline.plans.requests import attach_pages, latest_page_ids, season_requests, stats_url
from touchline.sources.tables import read_countries, read_pages, table_path

COUNTRY_PAGE_URL = r"^https?://[^/?#]+/competitions/national/([0-9]+)$"
LEAGUE_TEXT = ["league_name", "league_url", "club_num", "player_num", "total_value"]
TEAM_TEXT = ["team_name", "team_url", "squad_size", "avg_age", "foreigners_num", "avg_market", "total_market"]


# ---------------------------------------------------------------- leagues

def _country_pages(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Successful fetches of the listed countries' pages, and the country list."""
    pages = read_pages(spark, root).filter((F.col("status") == 200) & F.col("url").rlike(COUNTRY_PAGE_URL))
    pages = pages.withColumn("country_id", F.regexp_extract("url", COUNTRY_PAGE_URL, 1).try_cast("int"))
    # The country list is a fixed-size hand-kept dimension, so broadcasting it is safe.
    countries = F.broadcast(read_countries(spark, table_path(root, "country_list")))
    return pages.join(countries.select("country_id"), "country_id", "left_semi"), countries


def _league_candidates(spark: SparkSession, root: str) -> DataFrame:
    """League rows of the latest fetch of each listed country's page, stripped, with their first failed rule."""
    listed, countries = _country_pages(spark, root)
    rows = extract_records(listed, "league", carry=("country_id", "fetched_at"))
    rows = rows.join(latest_fetches(listed), "page_id", "left_semi").join(countries, "country_id")
    rows = rows.withColumns({c: strip_ws(F.col(c)) for c in LEAGUE_TEXT})
    rule, _ = first_failed_rule(LEAGUE_TEXT)
    return rows.withColumn("reject_reason", rule)


def crawl_league_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Rejected league rows of the country pages with the first missing or empty field."""
    return _league_candidates(spark, root).filter(F.col("reject_reason").isNotNull()).select(
        "page_id", "position", "country_name", *LEAGUE_TEXT, "reject_reason")


def _kept_leagues(spark: SparkSession, root: str) -> DataFrame:
    valid = _league_candidates(spark, root).filter(F.col("reject_reason").isNull())
    return dedupe_first(valid.select("league_url", "fetched_at", "page_id", "position", "country_id", "country_name",
                                     "league_name", "club_num", "player_num", "total_value"),
                        ["league_url"], ["fetched_at", "page_id", "position"])


def crawl_leagues(spark: SparkSession, root: str) -> DataFrame:
    """The validated league feed: one kept league per league URL, with its country."""
    return _kept_leagues(spark, root).select("league_url", "country_name", "league_name", "club_num",
                                             "player_num", "total_value")


def country_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested document per fetched country, holding its kept leagues in page order, or an empty list."""
    listed, countries = _country_pages(spark, root)
    documents = nest(_kept_leagues(spark, root), ["country_id"], "leagues", LEAGUE_TEXT,
                     ["fetched_at", "page_id", "position"])
    fetched = listed.select("country_id").distinct().join(countries, "country_id")
    return (fetched.join(documents, "country_id", "left")
            .select("country_name", F.coalesce("leagues", F.array()).alias("leagues")))


# ---------------------------------------------------------------- teams

def season_team_rows(pages: DataFrame, leagues: DataFrame, start: int, end: int) -> DataFrame:
    """Team rows on the latest fetch of each requested season page of ``leagues``; missing fields are 'empty string'."""
    requests = season_requests(leagues, start, end)
    season = F.regexp_extract("url", r"/plus/\?saison_id=([0-9]+)$", 1).try_cast("int")
    # The requested seasons are in the URL, so unrequested seasons are skipped before parsing.
    pages = pages.filter((F.col("status") == 200) & season.between(start, end - 1))
    requested, _ = attach_pages(requests, pages)
    rows = extract_records(pages, "team")
    rows = rows.join(requested.select("page_id", "country_name", "league_name", "season", "league_url"), "page_id")
    return rows.withColumns({c: strip_ws(fill_missing(F.col(c))) for c in TEAM_TEXT})


def missing_season_pages(spark: SparkSession, root: str, start: int = 2022, end: int = 2023) -> DataFrame:
    """Requested league season pages that have no status-200 stored fetch."""
    requests = season_requests(crawl_leagues(spark, root), start, end)
    _, missing = attach_pages(requests, read_pages(spark, root).select("url", "status", "fetched_at", "page_id"))
    return missing


def keep_teams(rows: DataFrame) -> DataFrame:
    """One row per (team_url, season), the first in row order; rows without a team link are never merged."""
    unlinked = F.when(F.col("team_url") == "empty string", F.struct("page_id", "position"))
    keyed = rows.withColumn("_own", unlinked)
    return dedupe_first(keyed.select("team_url", "season", "_own", "page_id", "position", "country_name",
                                      "league_name", "league_url", *[c for c in TEAM_TEXT if c != "team_url"]),
                        ["team_url", "season", "_own"], ["page_id", "position"])


def crawl_teams(spark: SparkSession, root: str, start: int = 2022, end: int = 2023) -> DataFrame:
    """The team feed for seasons start <= s < end: one row per (team_url, season), first in row order.

    Rows whose team link is missing (team_url 'empty string') are each kept.
    """
    kept = keep_teams(season_team_rows(read_pages(spark, root), crawl_leagues(spark, root), start, end))
    return kept.select("country_name", "league_name", "season", *TEAM_TEXT)


def league_season_documents(teams: DataFrame) -> DataFrame:
    """One document per league season with its kept teams in page order.

    Leagues of one country that share a name keep documents of their own.
    """
    documents = nest(teams, ["league_url", "country_name", "league_name", "season"], "teams", TEAM_TEXT,
                     ["page_id", "position"])
    return drop_empty_groups(documents, "teams").drop("league_url")


# ---------------------------------------------------------------- team details

PLAYER_OUT = [
    ("player_name", "player_name"), ("player_position", "player_position"), ("date_of_birth", "birth_text"),
    ("nationality", "nationality"), ("current_club", "current_club"), ("height_CM", "height_cm"),
    ("foot", "foot_text"), ("joined_date", "joined_text"), ("signed_from", "signed_from"),
    ("market_value", "market_value"), ("age", "age"), ("in_sqaud", "in_squad"), ("appearance", "appearances"),
    ("goals", "goals"), ("assists", "assists"), ("yelow_cards", "yellow_cards"),
    ("second_yellow_cards", "second_yellow_cards"), ("red_cards", "red_cards"),
    ("substitutions_on", "substitutions_on"), ("substitutions_off", "substitutions_off"), ("PPG", "ppg"),
    ("minutes_played", "minutes_played")]


def _in_seasons(pages: DataFrame, start: int, end: int) -> DataFrame:
    """Pages of the requested seasons only (the season is part of the URL), so others are never parsed."""
    return pages.filter(F.col("season").between(start, end - 1))


def merge_repeated_players(rows: DataFrame, page: str) -> DataFrame:
    """One row per player of a page: the last row's fields at the first row's position."""
    fields = [c for c in rows.columns if c not in (page, "player_name", "position")]
    merged = rows.groupBy(page, "player_name").agg(F.max_by(F.struct(*fields), "position").alias("_last"),
                                                   F.min("position").alias("position"))
    return merged.select(page, "player_name", "position", "_last.*")


def team_players(pages: DataFrame, teams: DataFrame, start: int, end: int) -> DataFrame:
    """One row per player of each crawled team, with the team page's fields and the season's statistics.

    The squad page is the team page's second tab; the statistics page is
    derived from the team URL.  Squad players get their statistics by name
    (last duplicate wins); a team without a squad page has one row without a
    player.
    """
    teams = teams.filter(F.col("team_url") != "empty string")
    ok = pages.filter(F.col("status") == 200)
    latest = latest_page_ids(ok)

    team_pages = _in_seasons(_club_season(ok.filter(F.col("url").rlike(TEAM_URL)), TEAM_URL), start, end)
    headers = extract_records(team_pages, "header", carry=("url",)).join(latest.select("page_id"), "page_id",
                                                                          "left_semi")
    headers = headers.select(
        F.col("url").alias("team_url"), strip_ws(F.col("team_name")).alias("page_team_name"),
        strip_ws(F.col("table_position")).alias("table_position"),
        strip_ws(F.col("national_players_num")).alias("national_players_num"),
        strip_ws(F.col("transfer_record")).alias("current_transfer_record"), "squad_url")
    team_rows = teams.join(headers, "team_url")

    squad_pages = _in_seasons(_club_season(ok.filter(F.col("url").rlike(SQUAD_URL)), SQUAD_URL), start, end)
    squad_raw = extract_records(squad_pages, "squad", carry=("club_id", "season", "url"))
    squad_typed = type_squad_rows(squad_raw.withColumns(
        {"birth_text": F.col("birth"), "foot_text": F.col("foot"), "joined_text": F.col("joined")}),
        extra=("url", "birth_text", "foot_text", "joined_text"))
    squads = squad_typed.join(latest.select("page_id"), "page_id", "left_semi").withColumnRenamed("url", "squad_url")
    squads = merge_repeated_players(squads, "squad_url")

    stats_pages = _in_seasons(_club_season(ok.filter(F.col("url").rlike(STATS_URL)), STATS_URL), start, end)
    stats = type_stats_rows(extract_records(stats_pages, "stats", carry=("club_id", "season", "url")), extra=("url",))
    stats = stats.join(latest.select("page_id"), "page_id", "left_semi").withColumnRenamed("url", "stats_url")
    stats_last = dedupe_first(stats.select("stats_url", "player_name", F.negative("position").alias("_rev"),
                                           "age", "in_squad", "appearances", "goals", "assists", "yellow_cards",
                                           "second_yellow_cards", "red_cards", "substitutions_on",
                                           "substitutions_off", "ppg", "minutes_played"),
                              ["stats_url", "player_name"], ["_rev"]).drop("_rev")

    with_urls = team_rows.withColumn("stats_url", stats_url(F.col("team_url")))
    # One left join chain from the teams keeps teams without a squad page (their list stays empty).
    players = (with_urls.join(squads.drop("club_id", "season"), "squad_url", "left")
               .join(stats_last, ["stats_url", "player_name"], "left"))
    return players.withColumns({
        "birth_text": strip_ws(F.substring_index("birth_text", "(", 1)),
        "foot_text": F.coalesce(strip_ws(F.col("foot_text")), F.lit("empty string")),
        "joined_text": F.when(strip_ws(F.col("joined_text")) == "", F.lit("00-00-0000"))
        .otherwise(strip_ws(F.col("joined_text")))})


def detail_documents(players: DataFrame) -> DataFrame:
    """Keyed documents ``<league>_<country>_<season>`` with every team and its players, from ``team_players``."""
    player_struct = F.struct(*[F.col(src).alias(dst) for dst, src in PLAYER_OUT])
    entry = F.struct(F.col("position").alias("_o"), player_struct.alias("_p"))
    team_cols = ["team_url", "league_name", "country_name", "season", "table_position", "current_transfer_record",
                 "national_players_num"]
    detailed = (players.groupBy(*team_cols).agg(
        F.first(F.coalesce(F.col("page_team_name"), F.col("team_name"))).alias("team_name"),
        F.array_sort(F.collect_list(F.when(F.col("player_name").isNotNull(), entry))).alias("_players"))
        .withColumn("players", F.transform("_players", lambda e: e["_p"])))
    detailed = detailed.withColumn("entry_key", F.concat_ws("_", "league_name", "country_name",
                                                            F.col("season").cast("string")))
    team_struct = F.struct(F.col("team_name"), F.col("table_position"), F.col("current_transfer_record"),
                           F.col("national_players_num"), F.col("players"))
    docs = detailed.groupBy("entry_key", "league_name", "country_name", "season").agg(
        F.array_sort(F.collect_list(F.struct(F.col("team_url").alias("_o"), team_struct.alias("_t")))).alias("_teams"))
    return docs.select("entry_key", "league_name", "country_name", "season",
                       F.transform("_teams", lambda e: e["_t"]).alias("teams"))


def crawl_team_details(spark: SparkSession, root: str, start: int = 2022, end: int = 2023) -> DataFrame:
    """Keyed detail documents of the crawled team feed; a team without a squad page keeps an empty player list."""
    return detail_documents(team_players(read_pages(spark, root), crawl_teams(spark, root, start, end), start, end))
