"""Streaming league statistics: per-league team measures kept current as feed items arrive.

Team feed items are read as a stream, whose state holds the current entry of
every team season (latest by scraped_at, item_seq, position, whatever order
items arrive in).  A re-exported team is therefore counted once, with its
current figures, and a team that moved counts in its new league only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.profile import grouped_stats
from touchline.plans.feeds import clean_team_entries, team_entries, type_team_measures
from touchline.plans.team_profile import LEAGUE_KEYS, LEAGUE_TEAM_STATS_SQL, STATS_MEASURES
from touchline.session import state_path
from touchline.sources.state import state_of_table
from touchline.sources.tables import table_path
from touchline.streaming.source import stored_groups, table_stream

SNAPSHOT_FIELDS = ["country_name", "league_name", "team_name", "squad_size", "avg_age", "foreigners_num",
                   "avg_market", "total_market"]


def streaming_league_team_stats(spark: SparkSession, root: str, state_dir: str | None = None,
                                arrivals: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """League team statistics after every team feed item has streamed in."""
    base = state_dir or state_path(spark, "streaming_league_team_stats", root)
    if not arrivals:
        base = state_of_table(spark, base, table_path(root, "team_feed"))
    # ``arrivals``: a folder whose Parquet files arrive over time; by default the stored table.
    if arrivals:
        stream = table_stream(spark, arrivals, schemas.TEAM_FEED, max_files_per_trigger=files_per_batch)
    else:
        stream = table_stream(spark, root, schemas.TEAM_FEED, "team_feed", files_per_batch)
    version = F.struct("scraped_at", "item_seq", "position", *SNAPSHOT_FIELDS)
    grouped = clean_team_entries(team_entries(stream)).groupBy("season", "team_url").agg(F.max(version).alias("v"))
    current = stored_groups(grouped, base + "/stream").select("season", "team_url", "v.*")
    stats = grouped_stats(type_team_measures(current), LEAGUE_KEYS, STATS_MEASURES)
    return stats.select(*LEAGUE_KEYS, "measure", F.col("n").cast("bigint"), "mean", "median", "stddev")


# The stream's final figures equal the batch league comparison over all items.
STREAMING_LEAGUE_TEAM_STATS_SQL = LEAGUE_TEAM_STATS_SQL
