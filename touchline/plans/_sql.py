"""Building blocks of the reference SQL that tests run on DuckDB.

Each job may carry a plain-SQL statement of what it returns, over views
named like the stored tables.  The cleaning rules are written once here as
SQL text so the statements stay readable.
"""

from __future__ import annotations

# The Unicode whitespace class of touchline.functions.text, in RE2 syntax.
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NUM = r"[+-]?[0-9]+(\.[0-9]+)?"


def strip(e: str) -> str:
    return f"regexp_replace({e}, '^{WS}+|{WS}+$', '', 'g')"


def numeral(e: str) -> str:
    s = strip(e)
    return f"(CASE WHEN regexp_full_match({s}, '{NUM}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _scaled(x: str, factor: int) -> str:
    s = strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '{NUM}') "
            f"THEN CAST(CAST({s} AS DECIMAL(28,8)) * {factor} AS DOUBLE) END)")


def money(e: str) -> str:
    s = strip(e)
    r = f"replace({s}, '€', '')"
    without = {m: f"replace({r}, '{m}', '')" for m in ("bn", "m", "k")}
    return (f"(CASE WHEN contains({s}, '€') THEN (CASE "
            f"WHEN contains({r}, 'bn') THEN {_scaled(without['bn'], 1000000000)} "
            f"WHEN contains({r}, 'm') THEN {_scaled(without['m'], 1000000)} "
            f"WHEN contains({r}, 'k') THEN {_scaled(without['k'], 1000)} "
            f"ELSE {_scaled(r, 1)} END) ELSE {numeral(s)} END)")


def missing(e: str) -> str:
    return f"({e} IS NULL OR {e} = '')"


FLAT_LEAGUES = """
SELECT item_seq, CAST(p.pos - 1 AS INTEGER) AS position, scraped_at, country_name,
       leagues[p.pos].league_name AS league_name, leagues[p.pos].league_url AS league_url,
       leagues[p.pos].club_num AS club_num, leagues[p.pos].player_num AS player_num,
       leagues[p.pos].total_value AS total_value
FROM league_feed, LATERAL (SELECT unnest(generate_series(1, len(leagues))) AS pos) p
"""

VALIDATE_LEAGUES = f"""
SELECT league_url, {strip('country_name')} AS country_name, {strip('league_name')} AS league_name,
       club_num, player_num, total_value
FROM (
  SELECT *, row_number() OVER (PARTITION BY league_url ORDER BY item_seq, position) AS rn
  FROM ({FLAT_LEAGUES}) f
  WHERE country_name IS NOT NULL
    AND NOT ({missing('league_name')} OR {missing('league_url')} OR {missing('club_num')}
             OR {missing('player_num')} OR {missing('total_value')} OR {strip('league_name')} = '')
) k WHERE rn = 1
"""

LEAGUE_MEASURES = f"""
SELECT league_url, country_name, league_name, {numeral('club_num')} AS club_num,
       {numeral('player_num')} AS player_num, {money('total_value')} AS total_value
FROM ({VALIDATE_LEAGUES}) v
"""

FLAT_TEAMS = """
SELECT item_seq, CAST(p.pos - 1 AS INTEGER) AS position, scraped_at, country_name, league_name, season,
       teams[p.pos].team_name AS team_name, teams[p.pos].team_url AS team_url,
       teams[p.pos].squad_size AS squad_size, teams[p.pos].avg_age AS avg_age,
       teams[p.pos].foreigners_num AS foreigners_num, teams[p.pos].avg_market AS avg_market,
       teams[p.pos].total_market AS total_market
FROM team_feed, LATERAL (SELECT unnest(generate_series(1, len(teams))) AS pos) p
"""

TEAM_SNAPSHOTS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY season, team_url
                               ORDER BY scraped_at DESC, item_seq DESC, position DESC) AS rn
  FROM (SELECT item_seq, position, scraped_at, {strip('country_name')} AS country_name,
               {strip('league_name')} AS league_name, season, {strip('team_name')} AS team_name,
               {strip('team_url')} AS team_url, squad_size, avg_age, foreigners_num, avg_market, total_market
        FROM ({FLAT_TEAMS}) f) c
  WHERE season IS NOT NULL AND team_url IS NOT NULL AND team_url <> ''
) k WHERE rn = 1
"""

TEAM_MEASURES = f"""
SELECT season, team_url, country_name, league_name, team_name,
       {numeral('squad_size')} AS squad_size, {numeral('avg_age')} AS avg_age,
       {numeral('foreigners_num')} AS foreigners_num, {money('avg_market')} AS avg_market,
       {money('total_market')} AS total_market
FROM ({TEAM_SNAPSHOTS}) s
"""

_PLAYER_COLUMNS = """
       p.player_name AS player_name, p.player_position AS player_position, p.date_of_birth AS date_of_birth,
       p.nationality AS nationality, p.current_club AS current_club, p.height_CM AS height_cm, p.foot AS foot,
       p.joined_date AS joined_date, p.signed_from AS signed_from, p.market_value AS market_value,
       p.age AS age, p.in_sqaud AS in_squad, p.appearance AS appearance, p.goals AS goals,
       p.assists AS assists, p.yelow_cards AS yellow_cards, p.second_yellow_cards AS second_yellow_cards,
       p.red_cards AS red_cards, p.substitutions_on AS substitutions_on,
       p.substitutions_off AS substitutions_off, p.PPG AS ppg, p.minutes_played AS minutes_played
"""


def players_of(entries: str) -> str:
    """One row per player of the detail entries selected by ``entries``."""
    return f"""
SELECT entry_key, scraped_at, league_name, country_name, season, team_pos, tm.team_name AS team_name,
       tm.table_position AS table_position, CAST(pp.pos - 1 AS INTEGER) AS player_pos, {_PLAYER_COLUMNS}
FROM (
  SELECT entry_key, scraped_at, league_name, country_name, season, CAST(tp.pos - 1 AS INTEGER) AS team_pos,
         teams[tp.pos] AS tm
  FROM ({entries}) d, LATERAL (SELECT unnest(generate_series(1, len(teams))) AS pos) tp
) t, LATERAL (SELECT unnest(generate_series(1, len(tm.players))) AS pos) pp,
     LATERAL (SELECT tm.players[pp.pos] AS p) x
"""


DISTINCT_DETAIL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY entry_key, scraped_at) AS rn FROM detail_feed) d WHERE rn = 1
"""

LATEST_DETAIL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY entry_key ORDER BY scraped_at DESC) AS rn FROM detail_feed) d
WHERE rn = 1
"""

FLATTEN_PLAYERS = players_of(DISTINCT_DETAIL)


def unpivot(source: str, measures: list[str]) -> str:
    """Long form (measure, value) of ``measures``, NULL values dropped, ids kept."""
    cols = ", ".join(measures)
    return f"(UNPIVOT ({source}) ON {cols} INTO NAME measure VALUE value)"
