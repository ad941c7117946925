"""What the stored fetches of league season pages tell about values over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.numbers import money, plain_number
from touchline.functions.text import blank_to_null, strip_ws
from touchline.operators.extract import extract_records
from touchline.operators.order import dedupe_last
from touchline.operators.periods import value_periods
from touchline.plans.extract import league_season_pages
from touchline.schemas import TEAM_MEASURES


def observed_teams(spark: SparkSession, root: str) -> DataFrame:
    """The typed figures of every team on every stored league season page, with the page's URL and time."""
    rows = extract_records(league_season_pages(spark, root), "team", carry=("season", "url", "fetched_at"))
    return (rows.withColumn("team_url", blank_to_null(strip_ws(F.col("team_url"))))
            .where("season IS NOT NULL AND team_url IS NOT NULL")
            .select("season", "team_url", "url", "fetched_at", "page_id", "position",
                    *[plain_number(F.col(c)).alias(c) for c in ("squad_size", "avg_age", "foreigners_num")],
                    *[money(F.col(c)).alias(c) for c in ("avg_market", "total_market")]))


def team_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which the five figures of a team season stayed the same, over all fetches.

    Of fetches at the same time the one with the greatest page id counts.
    Late or repeated fetches of known figures change only ``fetches``.
    """
    observed = dedupe_last(observed_teams(spark, root).drop("url"), ["season", "team_url", "fetched_at"], ["page_id", "position"])
    periods = value_periods(observed, ["season", "team_url"], "fetched_at", TEAM_MEASURES, "fetches")
    return periods.select("season", "team_url", "valid_from", "valid_to", "fetches", *TEAM_MEASURES)
