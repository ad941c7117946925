"""Declared schemas (Spark DDL) of every input and output boundary.

Nothing is inferred: each reader passes one of these, so a changed file
fails loudly instead of silently changing types.
"""

COUNTRY_LIST = "country_id int, country_name string"

CRAWL_PAGES = "page_id bigint, url string, status int, fetched_at timestamp, html string"

LEAGUE_ENTRY = ("struct<league_name: string, league_url: string, club_num: string, "
                "player_num: string, total_value: string>")

LEAGUE_FEED = f"item_seq bigint, scraped_at timestamp, country_name string, leagues array<{LEAGUE_ENTRY}>"

TEAM_ENTRY = ("struct<team_name: string, team_url: string, squad_size: string, avg_age: string, "
              "foreigners_num: string, avg_market: string, total_market: string>")

TEAM_FEED = ("item_seq bigint, scraped_at timestamp, country_name string, league_name string, "
             f"season int, teams array<{TEAM_ENTRY}>")

# Player field names are the scraper's own spellings (in_sqaud, yelow_cards, PPG).
PLAYER_ENTRY = (
    "struct<player_name: string, player_position: string, date_of_birth: string, "
    "nationality: string, current_club: string, height_CM: int, foot: string, "
    "joined_date: string, signed_from: string, market_value: double, age: int, "
    "in_sqaud: int, appearance: int, goals: int, assists: int, yelow_cards: int, "
    "second_yellow_cards: int, red_cards: int, substitutions_on: int, "
    "substitutions_off: int, PPG: double, minutes_played: int>")

DETAIL_TEAM = (f"struct<team_name: string, table_position: string, current_transfer_record: string, "
               f"national_players_num: string, players: array<{PLAYER_ENTRY}>>")

DETAIL_FEED = ("entry_key string, scraped_at timestamp, league_name string, country_name string, "
               f"season int, teams array<{DETAIL_TEAM}>")

# The value of one keyed detail entry, as a type string.
DETAIL_VALUE = f"struct<league_name: string, country_name: string, season: int, teams: array<{DETAIL_TEAM}>>"

TABLES = {
    "country_list": COUNTRY_LIST,
    "crawl_pages": CRAWL_PAGES,
    "league_feed": LEAGUE_FEED,
    "team_feed": TEAM_FEED,
    "detail_feed": DETAIL_FEED,
}

TEAM_MEASURES = ["squad_size", "avg_age", "foreigners_num", "avg_market", "total_market"]
LEAGUE_MEASURES = ["club_num", "player_num", "total_value"]
