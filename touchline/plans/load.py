"""Warehouse load: countries <- leagues <- teams <- players, checked and published together.

Foreign keys are always taken from the finished parent table, joins use the
full natural key (names repeat across countries and seasons), and ids are
dense ranks in key order, so a rerun on the same input gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import parse_date
from touchline.functions.numbers import truncate_int
from touchline.functions.text import strip_ws
from touchline.operators.order import assign_ids
from touchline.operators.validate import check_constraints
from touchline.plans import _sql
from touchline.plans.feeds import (
    explode_players, latest_details, latest_teams, league_measures, team_measures, type_league_measures,
    type_team_measures, valid_leagues,
)
from touchline.session import ensure_checkpoint_dir
from touchline.sources.tables import read_countries, read_table, table_path
from touchline.sources.warehouse import create_namespace, publish_tables, write_jdbc

STAT_COLUMNS = ["age", "in_squad", "appearance", "goals", "assists", "yellow_cards", "second_yellow_cards",
                "red_cards", "substitutions_on", "substitutions_off", "ppg", "minutes_played"]

COUNTRY_COLUMNS = ["country_id", "country_name"]
LEAGUE_COLUMNS = ["league_url", "country_id", "league_id", "league_name", "club_num", "player_num", "total_value"]
TEAM_COLUMNS = ["season", "team_url", "league_id", "team_id", "team_name", "squad_size", "avg_age",
                "foreigners_num", "avg_market", "total_market"]
PLAYER_COLUMNS = ["entry_key", "team_pos", "player_pos", "player_id", "team_id", "season", "player_name",
                  "player_position", "date_of_birth", "nationality", "current_club", "height_cm", "foot",
                  "joined_date", "signed_from", "market_value", *STAT_COLUMNS]


def load_countries(spark: SparkSession, root: str) -> DataFrame:
    """The countries table: the country list with stripped names (NULL names kept for the checks)."""
    return read_countries(spark, table_path(root, "country_list"))


def build_leagues(measures: DataFrame, countries: DataFrame) -> DataFrame:
    """Leagues from their measures and the finished countries table (matched on the stripped name)."""
    leagues = measures.join(
        F.broadcast(countries.filter(F.col("country_name").isNotNull())), "country_name")
    typed = leagues.select("league_url", "country_id", "league_name",
                           truncate_int(F.col("club_num")).alias("club_num"),
                           truncate_int(F.col("player_num")).alias("player_num"), "total_value")
    return assign_ids(typed, "league_id", ["league_url", "country_id"]).select(*LEAGUE_COLUMNS)


def build_teams(measures: DataFrame, countries: DataFrame, leagues: DataFrame) -> DataFrame:
    """Teams from their measures and the finished leagues table, matched on (country name, league name)."""
    named = leagues.join(F.broadcast(countries), "country_id").select("league_id", "country_name", "league_name")
    teams = measures.join(named, ["country_name", "league_name"])
    typed = teams.select("season", "team_url", "league_id", "team_name",
                         truncate_int(F.col("squad_size")).alias("squad_size"),
                         truncate_int(F.col("avg_age")).alias("avg_age"),
                         truncate_int(F.col("foreigners_num")).alias("foreigners_num"),
                         "avg_market", "total_market")
    return assign_ids(typed, "team_id", ["season", "team_url", "league_id"]).select(*TEAM_COLUMNS)


def build_players(entries: DataFrame, countries: DataFrame, leagues: DataFrame, teams: DataFrame) -> DataFrame:
    """Players of detail entries (the newest version of each), from the finished teams table.

    Matched on (season, league name, country name, team name), names
    stripped of Unicode whitespace; unmatched players are dropped.
    """
    keys = ["season", "league_name", "country_name", "team_name"]
    named = (teams.join(leagues.select("league_id", "country_id", F.col("league_name").alias("_league")), "league_id")
             .join(F.broadcast(countries), "country_id")
             .select("team_id", "season", F.col("_league").alias("league_name"), "country_name", "team_name"))
    named = named.withColumns({k: strip_ws(F.col(k)) for k in keys[1:]})
    players = explode_players(entries)
    players = players.withColumns({k: strip_ws(F.col(k)) for k in keys[1:]})
    joined = players.join(named, keys)
    typed = joined.select(
        "entry_key", "team_pos", "player_pos", "team_id", "season", "player_name", "player_position",
        parse_date(F.col("date_of_birth")).alias("date_of_birth"), "nationality", "current_club",
        "height_cm", "foot", parse_date(F.col("joined_date")).alias("joined_date"), "signed_from",
        "market_value", *[F.col(c).cast("double").alias(c) for c in STAT_COLUMNS])
    return assign_ids(typed, "player_id", ["entry_key", "team_pos", "player_pos", "team_id"]).select(*PLAYER_COLUMNS)


def load_leagues(spark: SparkSession, root: str) -> DataFrame:
    """The leagues table: kept leagues with their country id, typed counts and value, and an id."""
    return build_leagues(league_measures(spark, root), load_countries(spark, root))


def load_teams(spark: SparkSession, root: str) -> DataFrame:
    """The teams table: current team seasons with their league id, integer counts and an id."""
    countries = load_countries(spark, root)
    return build_teams(team_measures(spark, root), countries, build_leagues(league_measures(spark, root), countries))


def load_players(spark: SparkSession, root: str) -> DataFrame:
    """The players table, linked to the finished teams table."""
    return stored_tables(spark, root)["players"]


# ---------------------------------------------------------------- rules

MAX_LENGTH = {
    "countries": {"country_name": 50},
    "leagues": {"league_name": 30, "league_url": 255},
    "teams": {"team_name": 30, "team_url": 255},
    "players": {"player_name": 50, "player_position": 20, "nationality": 50, "current_club": 50, "foot": 10,
                "signed_from": 50},
}
IDS = {"countries": "country_id", "leagues": "league_id", "teams": "team_id", "players": "player_id"}
PARENTS = {"leagues": ("country_id", "countries"), "teams": ("league_id", "leagues"), "players": ("team_id", "teams")}
NULLABLE = {"players": {"joined_date", *STAT_COLUMNS}}


def build_tables(countries: DataFrame, league_feed: DataFrame, team_feed: DataFrame,
                 detail_feed: DataFrame) -> dict[str, DataFrame]:
    """The four tables from the three feeds, parents first, each child keyed from its finished parent."""
    leagues = build_leagues(type_league_measures(valid_leagues(league_feed)), countries)
    teams = build_teams(type_team_measures(latest_teams(team_feed)), countries, leagues)
    players = build_players(latest_details(detail_feed), countries, leagues, teams)
    return {"countries": countries, "leagues": leagues, "teams": teams, "players": players}


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four tables from the stored feeds."""
    return build_tables(load_countries(spark, root),
                        *[read_table(spark, root, feed) for feed in ("league_feed", "team_feed", "detail_feed")])


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every broken rule of the four tables: ``(table_name, row_id, rule, column_name)``."""
    out = None
    for name, df in tables.items():
        not_null = [c for c in df.columns if c not in NULLABLE.get(name, set())]
        parents = {}
        if name in PARENTS:
            fk, parent = PARENTS[name]
            parents[fk] = tables[parent]
        found = check_constraints(name, df, IDS[name], not_null, MAX_LENGTH[name], parents)
        out = found if out is None else out.unionByName(found)
    return out


def warehouse_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the built tables that break a warehouse rule, with the rule and column."""
    return constraint_violations(stored_tables(spark, root))


def publish_warehouse(spark: SparkSession, root: str, namespace: str = "touchline",
                      warehouse_dir: str | None = None) -> DataFrame:
    """Build the four tables from the stored feeds and publish them together only when no rule is broken.

    Returns one row per table with its row count, its violations and whether
    the set was published.  With violations nothing is written and the
    previously published tables stay as they were.
    """
    return check_and_publish(stored_tables(spark, root), namespace, warehouse_dir)


def check_and_publish(tables: dict[str, DataFrame], namespace: str, warehouse_dir: str | None = None) -> DataFrame:
    """Publish built tables if they break no rule; one row per table, as ``publish_warehouse`` returns."""
    spark = tables["countries"].sparkSession
    ensure_checkpoint_dir(spark)
    create_namespace(spark, namespace)
    tables = {name: df.checkpoint(eager=True) for name, df in tables.items()}
    violations = constraint_violations(tables).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    counts = {r["table_name"]: r["violations"] for r in violations.collect()}
    rows = {name: df.count() for name, df in tables.items()}
    published = sum(counts.values()) == 0
    if published:
        publish_tables(spark, tables, namespace, warehouse_dir)
    result = [(name, rows[name], int(counts.get(name, 0)), published) for name in tables]
    return spark.createDataFrame(result, "table_name string, rows bigint, violations bigint, published boolean")


# Column types declared on the target database tables.
JDBC_COLUMN_TYPES = {
    "countries": "country_name VARCHAR(50)",
    "leagues": "league_name VARCHAR(30), league_url VARCHAR(255)",
    "teams": "team_name VARCHAR(30), team_url VARCHAR(255)",
    "players": ("player_name VARCHAR(50), player_position VARCHAR(20), nationality VARCHAR(50), "
                "current_club VARCHAR(50), foot VARCHAR(10), signed_from VARCHAR(50)"),
}


def export_tables_jdbc(spark: SparkSession, root: str, url: str, namespace: str = "touchline",
                       warehouse_dir: str | None = None, batch_size: int = 50,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Copy the published tables into a database over JDBC, parents before children.

    Each database table is replaced and filled ``batch_size`` rows per insert.
    Nothing is written when the warehouse did not publish.
    """
    status = publish_warehouse(spark, root, namespace, warehouse_dir)
    if not all(r["published"] for r in status.collect()):
        return spark.createDataFrame([], "table_name string, rows_written bigint")
    from touchline.sources.warehouse import read_published
    written = []
    for name in ["countries", "leagues", "teams", "players"]:
        df = read_published(spark, namespace, name, warehouse_dir)
        write_jdbc(df, url, name, JDBC_COLUMN_TYPES[name], batch_size, properties)
        written.append((name, df.count()))
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


# ---------------------------------------------------------------- reference SQL

LOAD_COUNTRIES_SQL = f"SELECT country_id, {_sql.strip('country_name')} AS country_name FROM country_list"

_COUNTRIES = f"({LOAD_COUNTRIES_SQL})"

_LEAGUES = f"""
SELECT m.league_url, c.country_id, m.league_name, CAST(trunc(m.club_num) AS INTEGER) AS club_num,
       CAST(trunc(m.player_num) AS INTEGER) AS player_num, m.total_value
FROM ({_sql.LEAGUE_MEASURES}) m JOIN {_COUNTRIES} c ON c.country_name = m.country_name
"""

LOAD_LEAGUES_SQL = f"""
SELECT league_url, country_id, CAST(row_number() OVER (ORDER BY league_url, country_id) - 1 AS BIGINT) AS league_id,
       league_name, club_num, player_num, total_value
FROM ({_LEAGUES}) l
"""

_NAMED_LEAGUES = f"""
SELECT l.league_id, l.country_id, c.country_name, l.league_name
FROM ({LOAD_LEAGUES_SQL}) l JOIN {_COUNTRIES} c ON c.country_id = l.country_id
"""

LOAD_TEAMS_SQL = f"""
SELECT season, team_url, league_id,
       CAST(row_number() OVER (ORDER BY season, team_url, league_id) - 1 AS BIGINT) AS team_id,
       team_name, squad_size, avg_age, foreigners_num, avg_market, total_market
FROM (SELECT m.season, m.team_url, n.league_id, m.team_name, CAST(trunc(m.squad_size) AS INTEGER) AS squad_size,
             CAST(trunc(m.avg_age) AS INTEGER) AS avg_age, CAST(trunc(m.foreigners_num) AS INTEGER) AS foreigners_num,
             m.avg_market, m.total_market
      FROM ({_sql.TEAM_MEASURES}) m
      JOIN ({_NAMED_LEAGUES}) n ON n.country_name = m.country_name AND n.league_name = m.league_name) t
"""

_NAMED_TEAMS = f"""
SELECT t.team_id, t.season, {_sql.strip('n.league_name')} AS league_name, {_sql.strip('n.country_name')} AS country_name,
       {_sql.strip('t.team_name')} AS team_name
FROM ({LOAD_TEAMS_SQL}) t JOIN ({_NAMED_LEAGUES}) n ON n.league_id = t.league_id
"""


def _date(e: str) -> str:
    return f"CAST(try_strptime({_sql.strip(e)}, '%b %d, %Y') AS DATE)"


LOAD_PLAYERS_SQL = f"""
SELECT entry_key, team_pos, player_pos,
       CAST(row_number() OVER (ORDER BY entry_key, team_pos, player_pos, team_id) - 1 AS BIGINT) AS player_id,
       team_id, season, player_name, player_position, {_date('date_of_birth')} AS date_of_birth, nationality,
       current_club, height_cm, foot, {_date('joined_date')} AS joined_date, signed_from, market_value,
       {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in STAT_COLUMNS)}
FROM (SELECT p.*, t.team_id
      FROM ({_sql.players_of(_sql.LATEST_DETAIL)}) p
      JOIN ({_NAMED_TEAMS}) t ON t.season = p.season AND t.league_name = {_sql.strip('p.league_name')}
       AND t.country_name = {_sql.strip('p.country_name')} AND t.team_name = {_sql.strip('p.team_name')}) j
"""
