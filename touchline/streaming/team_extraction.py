"""Streaming team extraction: the latest figures of every team season as league pages arrive.

Stored fetches are read as a stream; each micro-batch parses its league
season pages and keeps per (team_url, season) the row of the latest fetch
(greatest fetched_at, then page_id, then position) in the stream's state.  A
late-arriving fetch replaces a team only when it is newer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.numbers import money, plain_number
from touchline.functions.text import blank_to_null, strip_ws
from touchline.operators.extract import extract_records
from touchline.session import state_path
from touchline.sources.state import state_of_table
from touchline.sources.tables import table_path
from touchline.streaming.source import stored_groups, table_stream

FIELDS = ["team_name", "squad_size", "avg_age", "foreigners_num", "avg_market", "total_market"]


def _team_rows(pages: DataFrame) -> DataFrame:
    season = F.regexp_extract("url", r"saison_id=([0-9]+)", 1).try_cast("int")
    league_pages = pages.filter((F.col("status") == 200) & F.col("url").contains("/plus/?saison_id="))
    league_pages = league_pages.withColumn("season", season)
    rows = extract_records(league_pages, "team", carry=("season", "fetched_at"))
    clean = {c: blank_to_null(strip_ws(F.col(c))) for c in ["team_url", *FIELDS]}
    return rows.withColumns(clean).filter(F.col("team_url").isNotNull())


def streaming_team_extraction(spark: SparkSession, root: str, state_dir: str | None = None,
                              arrivals: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per (team_url, season), typed figures from its most recently fetched league season page."""
    base = state_dir or state_path(spark, "streaming_team_extraction", root)
    if not arrivals:
        base = state_of_table(spark, base, table_path(root, "crawl_pages"))
    # ``arrivals``: a folder whose Parquet files arrive over time; by default the stored table.
    if arrivals:
        stream = table_stream(spark, arrivals, schemas.CRAWL_PAGES, max_files_per_trigger=files_per_batch)
    else:
        stream = table_stream(spark, root, schemas.CRAWL_PAGES, "crawl_pages", files_per_batch)
    grouped = _team_rows(stream).groupBy("team_url", "season").agg(
        F.max(F.struct("fetched_at", "page_id", "position", *FIELDS)).alias("v"))
    teams = stored_groups(grouped, base + "/stream")

    def v(c: str) -> F.Column:
        return F.col(f"v.{c}")

    return teams.select("team_url", "season", v("fetched_at").alias("fetched_at"), v("team_name").alias("team_name"),
                        plain_number(v("squad_size")).alias("squad_size"), plain_number(v("avg_age")).alias("avg_age"),
                        plain_number(v("foreigners_num")).alias("foreigners_num"),
                        money(v("avg_market")).alias("avg_market"), money(v("total_market")).alias("total_market"))
