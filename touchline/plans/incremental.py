"""Incremental jobs: tables kept current as rows arrive.

Each job reads its source table as a stream and groups it by the key of the
kept table.  The groups are the stream's own state: a micro-batch updates the
keys it holds and leaves all others alone.  The kept version of a key is a
maximum over an ordering, and repeated items are recognised by their ids, so
the order of arrival does not matter.  When files of the source table were
replaced, the stored table is built anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.plans import _sql
from touchline.plans.feeds import clean_team_entries, team_entries
from touchline.session import state_path
from touchline.sources.state import state_of_table
from touchline.sources.tables import table_path
from touchline.streaming.source import stored_groups, table_stream


def _state(spark: SparkSession, root: str, job: str, table: str, state_dir: str | None) -> str:
    return state_of_table(spark, state_dir or state_path(spark, job, root), table_path(root, table)) + "/stream"


def current_pages(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """One current successful fetch per URL, with fetch and failure counts, kept in a stored table."""
    pages = table_stream(spark, root, schemas.CRAWL_PAGES, "crawl_pages")
    # The HTML is measured where it is read and goes no further.
    pages = pages.select("page_id", "url", "status", "fetched_at", F.coalesce(F.length("html"), F.lit(0)).cast("bigint")
                         .alias("html_chars")).dropDuplicates(["page_id"])
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    grouped = pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"), F.sum(F.when(ok, 0).otherwise(1)).alias("failures"),
        F.max(F.when(ok, F.struct("fetched_at", "page_id", "html_chars"))).alias("best"))
    stored = stored_groups(grouped, _state(spark, root, "current_pages", "crawl_pages", state_dir))
    return stored.where("best IS NOT NULL").select("url", "best.page_id", "best.fetched_at", "fetches", "failures", "best.html_chars")


def upsert_team_records(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The stored teams table after applying every team feed item as an upsert on (season, team_url)."""
    items = table_stream(spark, root, schemas.TEAM_FEED, "team_feed").dropDuplicates(["item_seq"])
    version = F.struct("scraped_at", "item_seq", "position", "team_name", "total_market")
    grouped = clean_team_entries(team_entries(items)).groupBy("season", "team_url").agg(
        F.max(version).alias("v"), F.count(F.lit(1)).alias("versions"))
    stored = stored_groups(grouped, _state(spark, root, "upsert_team_records", "team_feed", state_dir))
    return stored.select("season", "team_url", "v.scraped_at", "v.team_name", "v.total_market", "versions")


def stored_players(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The newest version of every detail entry with all its players: (entry_key, scraped_at, teams)."""
    entries = table_stream(spark, root, schemas.DETAIL_FEED, "detail_feed")
    grouped = entries.groupBy("entry_key").agg(F.max(F.struct("scraped_at", "teams")).alias("v"))
    stored = stored_groups(grouped, _state(spark, root, "incremental_player_load", "detail_feed", state_dir))
    return stored.select("entry_key", "v.*")


def incremental_player_load(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Per entry key, the kept version with its team and player counts, after merging all detail entries."""
    size = lambda items: F.coalesce(F.size(items), F.lit(0)).cast("bigint")
    return stored_players(spark, root, state_dir).select(
        "entry_key", "scraped_at", size("teams").alias("teams"),
        F.aggregate("teams", F.lit(0).cast("bigint"), lambda total, team: total + size(team["players"])).alias("players"))


# ---------------------------------------------------------------- reference SQL

CURRENT_PAGES_SQL = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE status = 200) AS page_id,
       max(fetched_at) FILTER (WHERE status = 200) AS fetched_at, CAST(count(*) AS BIGINT) AS fetches,
       CAST(count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS BIGINT) AS failures,
       CAST(coalesce(arg_max(length(html), (fetched_at, page_id)) FILTER (WHERE status = 200), 0) AS BIGINT)
         AS html_chars
FROM crawl_pages GROUP BY url HAVING count(*) FILTER (WHERE status = 200) > 0
"""

UPSERT_TEAM_RECORDS_SQL = f"""
WITH e AS (
  SELECT * FROM (
    SELECT item_seq, position, scraped_at, season, {_sql.strip('team_url')} AS team_url,
           {_sql.strip('team_name')} AS team_name, total_market FROM ({_sql.FLAT_TEAMS}) f) c
  WHERE season IS NOT NULL AND team_url IS NOT NULL AND team_url <> '')
SELECT season, team_url, arg_max(scraped_at, (scraped_at, item_seq, position)) AS scraped_at,
       arg_max(team_name, (scraped_at, item_seq, position)) AS team_name,
       arg_max(total_market, (scraped_at, item_seq, position)) AS total_market,
       CAST(count(*) AS BIGINT) AS versions
FROM e GROUP BY season, team_url
"""

INCREMENTAL_PLAYER_LOAD_SQL = f"""
SELECT entry_key, scraped_at, CAST(len(teams) AS BIGINT) AS teams,
       CAST(coalesce(list_sum(list_transform(teams, lambda t: len(t.players))), 0) AS BIGINT) AS players
FROM ({_sql.LATEST_DETAIL}) d
"""
