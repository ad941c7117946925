"""Feed jobs: unnesting the scraper feeds, validating them, typing the measures.

These are the inputs of every league and team analysis and of the warehouse load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.numbers import money, plain_number
from touchline.functions.text import strip_ws
from touchline.operators.nested import flatten
from touchline.operators.order import dedupe_first, dedupe_last
from touchline.operators.validate import first_failed_rule
from touchline.plans import _sql
from touchline.sources.tables import read_table

LEAGUE_FIELDS = ["league_name", "league_url", "club_num", "player_num", "total_value"]
TEAM_FIELDS = ["team_name", "team_url", "squad_size", "avg_age", "foreigners_num", "avg_market", "total_market"]


# ---------------------------------------------------------------- leagues

def league_entries(feed: DataFrame) -> DataFrame:
    """One row per league entry of every item of a league feed, fields unchanged."""
    flat = flatten(feed, "leagues", ["item_seq", "scraped_at", "country_name"])
    return flat.select("item_seq", "position", "scraped_at", "country_name", *LEAGUE_FIELDS)


def flatten_leagues(spark: SparkSession, root: str) -> DataFrame:
    """One row per league entry of every league feed item, fields unchanged."""
    return league_entries(read_table(spark, root, "league_feed"))


def _league_rows(feed: DataFrame) -> DataFrame:
    """League entries of documents that name a country, tagged with their first failed rule."""
    rows = league_entries(feed).filter(F.col("country_name").isNotNull())
    rule, _ = first_failed_rule(LEAGUE_FIELDS, ["league_name"])
    return rows.withColumn("reject_reason", rule)


def league_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Rejected league entries with the first rule each one breaks."""
    return (_league_rows(read_table(spark, root, "league_feed")).filter(F.col("reject_reason").isNotNull())
            .select("item_seq", "position", "country_name", "league_name", "league_url", "reject_reason"))


def valid_leagues(feed: DataFrame) -> DataFrame:
    """Kept leagues of a league feed: valid entries, the first by (item_seq, position) per league URL."""
    valid = _league_rows(feed).filter(F.col("reject_reason").isNull()).drop("reject_reason")
    kept = dedupe_first(valid, ["league_url"], ["item_seq", "position"])
    return kept.select("league_url", strip_ws(F.col("country_name")).alias("country_name"),
                       strip_ws(F.col("league_name")).alias("league_name"),
                       "club_num", "player_num", "total_value")


def validate_leagues(spark: SparkSession, root: str) -> DataFrame:
    """Kept leagues: valid entries, the first by (item_seq, position) per league URL."""
    return valid_leagues(read_table(spark, root, "league_feed"))


def type_league_measures(kept: DataFrame) -> DataFrame:
    """Typed measures of league rows."""
    return kept.select("league_url", "country_name", "league_name",
                       plain_number(F.col("club_num")).alias("club_num"),
                       plain_number(F.col("player_num")).alias("player_num"),
                       money(F.col("total_value")).alias("total_value"))


def league_measures(spark: SparkSession, root: str) -> DataFrame:
    """Kept leagues with typed club count, player count and total value."""
    return type_league_measures(validate_leagues(spark, root))


# ---------------------------------------------------------------- teams

def team_entries(feed: DataFrame) -> DataFrame:
    """One row per team entry of every item of a team feed, fields unchanged."""
    flat = flatten(feed, "teams", ["item_seq", "scraped_at", "country_name", "league_name", "season"])
    return flat.select("item_seq", "position", "scraped_at", "country_name", "league_name", "season",
                       *TEAM_FIELDS)


def flatten_teams(spark: SparkSession, root: str) -> DataFrame:
    """One row per team entry of every team feed item, fields unchanged."""
    return team_entries(read_table(spark, root, "team_feed"))


def clean_team_entries(entries: DataFrame) -> DataFrame:
    """Team entries with names and URL stripped, keyed rows only (season and URL present)."""
    cleaned = entries.withColumns({c: strip_ws(F.col(c))
                                   for c in ["team_url", "team_name", "country_name", "league_name"]})
    return cleaned.filter(F.col("season").isNotNull() & F.col("team_url").isNotNull()
                          & (F.col("team_url") != ""))


def latest_teams(feed: DataFrame) -> DataFrame:
    """The current version of every team season of a team feed: last by (scraped_at, item_seq, position)."""
    entries = clean_team_entries(team_entries(feed))
    latest = dedupe_last(entries, ["season", "team_url"], ["scraped_at", "item_seq", "position"])
    return latest.select("season", "team_url", "scraped_at", "country_name", "league_name", "team_name",
                         "squad_size", "avg_age", "foreigners_num", "avg_market", "total_market")


def latest_team_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every team season: last by (scraped_at, item_seq, position)."""
    return latest_teams(read_table(spark, root, "team_feed"))


def type_team_measures(snapshots: DataFrame) -> DataFrame:
    """Typed measures of team snapshot rows."""
    return snapshots.select(
        "season", "team_url", "country_name", "league_name", "team_name",
        plain_number(F.col("squad_size")).alias("squad_size"),
        plain_number(F.col("avg_age")).alias("avg_age"),
        plain_number(F.col("foreigners_num")).alias("foreigners_num"),
        money(F.col("avg_market")).alias("avg_market"),
        money(F.col("total_market")).alias("total_market"))


def team_measures(spark: SparkSession, root: str) -> DataFrame:
    """The five typed measures of every current team season: the input of team analysis."""
    return type_team_measures(latest_team_snapshots(spark, root))


# ---------------------------------------------------------------- players

PLAYER_RENAMES = {"in_sqaud": "in_squad", "yelow_cards": "yellow_cards", "PPG": "ppg", "height_CM": "height_cm"}

PLAYER_FIELDS = ["player_name", "player_position", "date_of_birth", "nationality", "current_club",
                 "height_CM", "foot", "joined_date", "signed_from", "market_value", "age", "in_sqaud",
                 "appearance", "goals", "assists", "yelow_cards", "second_yellow_cards", "red_cards",
                 "substitutions_on", "substitutions_off", "PPG", "minutes_played"]


def explode_players(entries: DataFrame) -> DataFrame:
    """Detail entries -> one row per player, with team and entry fields (two posexplodes)."""
    teams = entries.select("entry_key", "scraped_at", "league_name", "country_name", "season",
                           F.posexplode("teams").alias("team_pos", "t"))
    players = teams.select("entry_key", "scraped_at", "league_name", "country_name", "season", "team_pos",
                           F.col("t.team_name").alias("team_name"),
                           F.col("t.table_position").alias("table_position"),
                           F.posexplode("t.players").alias("player_pos", "p"))
    return players.select("entry_key", "scraped_at", "league_name", "country_name", "season", "team_pos",
                          "team_name", "table_position", "player_pos",
                          *[F.col("p")[f].alias(PLAYER_RENAMES.get(f, f)) for f in PLAYER_FIELDS])


def flatten_players(spark: SparkSession, root: str) -> DataFrame:
    """One row per player of every team of every distinct detail entry row."""
    feed = read_table(spark, root, "detail_feed")
    # Identical stored copies share (entry_key, scraped_at); keep one of each.
    distinct_entries = feed.groupBy("entry_key", "scraped_at").agg(
        *[F.first(c).alias(c) for c in ["league_name", "country_name", "season", "teams"]])
    return explode_players(distinct_entries)


def latest_details(feed: DataFrame) -> DataFrame:
    """The newest version of every entry of a detail feed (greatest scraped_at)."""
    newest = F.max_by(F.struct("league_name", "country_name", "season", "teams"), "scraped_at")
    latest = feed.groupBy("entry_key").agg(F.max("scraped_at").alias("scraped_at"), newest.alias("_v"))
    return latest.select("entry_key", "scraped_at", "_v.*")


def latest_detail_entries(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every detail entry (greatest scraped_at)."""
    return latest_details(read_table(spark, root, "detail_feed"))


# ---------------------------------------------------------------- reference SQL

FLATTEN_LEAGUES_SQL = _sql.FLAT_LEAGUES

VALIDATE_LEAGUES_SQL = _sql.VALIDATE_LEAGUES

LEAGUE_MEASURES_SQL = _sql.LEAGUE_MEASURES

LEAGUE_REJECTIONS_SQL = f"""
SELECT * FROM (
  SELECT item_seq, position, country_name, league_name, league_url,
         CASE WHEN {_sql.missing('league_name')} THEN 'missing:league_name'
              WHEN {_sql.missing('league_url')} THEN 'missing:league_url'
              WHEN {_sql.missing('club_num')} THEN 'missing:club_num'
              WHEN {_sql.missing('player_num')} THEN 'missing:player_num'
              WHEN {_sql.missing('total_value')} THEN 'missing:total_value'
              WHEN {_sql.strip('league_name')} = '' THEN 'blank:league_name' END AS reject_reason
  FROM ({_sql.FLAT_LEAGUES}) f WHERE country_name IS NOT NULL) r
WHERE reject_reason IS NOT NULL
"""

FLATTEN_TEAMS_SQL = _sql.FLAT_TEAMS

LATEST_TEAM_SNAPSHOTS_SQL = f"""
WITH s AS ({_sql.TEAM_SNAPSHOTS})
SELECT season, team_url, scraped_at, country_name, league_name, team_name,
       squad_size, avg_age, foreigners_num, avg_market, total_market FROM s
"""

TEAM_MEASURES_SQL = _sql.TEAM_MEASURES

FLATTEN_PLAYERS_SQL = _sql.FLATTEN_PLAYERS
