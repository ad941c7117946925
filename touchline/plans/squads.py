"""Squads of the detail entries: their value against the table, and against the team feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.numbers import money
from touchline.functions.text import strip_ws
from touchline.plans.feeds import latest_detail_entries, team_measures

NAMES = ["country_name", "league_name", "team_name"]


def squad(players: Column) -> Column:
    """The named players of a list, each once with their last listing."""
    names = F.transform(players, lambda p: p["player_name"])
    last = F.reverse(names)
    return F.filter(players, lambda p, i: p["player_name"].isNotNull()
                    & (F.array_position(last, p["player_name"]) == F.size(names) - i))


def squad_value(players: Column) -> Column:
    """The summed market value of ``squad``; 0 without players."""
    return F.coalesce(F.aggregate(squad(players), F.lit(0.0), lambda total, p: total + F.coalesce(p["market_value"], F.lit(0.0))),
                      F.lit(0.0))


def whole_number(text: Column) -> Column:
    """The stripped text as an int if it is all digits and fits, else NULL."""
    digits = strip_ws(text)
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("int"))


def team_value_vs_position(spark: SparkSession, root: str) -> DataFrame:
    """Each team's rank by squad value beside its place in the table.

    ``places_gained`` is positive for a team placed above its value.  Equal
    values share a rank.  An entry holds one league season, so its teams are
    ranked within their row.
    """
    entries = latest_detail_entries(spark, root).withColumn(
        "values", F.transform("teams", lambda t: F.nullif(squad_value(t["players"]), F.lit(0.0))))
    teams = entries.select("entry_key", "season", "values", F.posexplode("teams").alias("team_pos", "team"))
    value = F.get("values", F.col("team_pos"))
    ranked = teams.select(
        "entry_key", "team_pos", "season", "team.team_name", whole_number(F.col("team.table_position")).alias("table_position"),
        value.alias("squad_value"),
        F.when(value.isNotNull(), F.size(F.filter("values", lambda other: other > value)) + 1).alias("value_rank"),
        money(F.col("team.current_transfer_record")).alias("transfer_record"),
        whole_number(F.col("team.national_players_num")).alias("national_players_num"))
    return ranked.select("entry_key", "team_pos", "season", "team_name", "table_position", "squad_value", "value_rank",
                         (F.col("value_rank") - F.col("table_position")).alias("places_gained"), "transfer_record",
                         "national_players_num")


def team_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Which team seasons the team feed and the detail entries each lack, and where they disagree.

    Teams match by season and stripped names; an unnamed team or one without
    a season matches nothing.  Every team of both sides appears.
    """
    keys = ["season", *NAMES]
    feed = team_measures(spark, root)
    feed = feed.select("team_url", "squad_size", "total_market", F.col("season").alias("_season"),
                       *[strip_ws(F.col(c)).alias(f"_{c}") for c in NAMES])
    details = latest_detail_entries(spark, root).select("entry_key", "season", "country_name", "league_name",
                                                        F.posexplode("teams").alias("team_pos", "team"))
    details = details.select("entry_key", "team_pos", "season",
                             *[strip_ws(F.col(c)).alias(n) for c, n in zip(["country_name", "league_name", "team.team_name"], NAMES)],
                             F.coalesce(F.size(squad(F.col("team.players"))), F.lit(0)).cast("bigint").alias("players"),
                             squad_value(F.col("team.players")).alias("players_value"))
    same = [F.col(f"_{c}") == F.col(c) for c in keys]
    both = feed.join(details, same, "full")
    source = (F.when(F.col("entry_key").isNull(), "team_feed").when(F.col("team_url").isNull(), "detail_feed").otherwise("both"))
    return both.select("team_url", "entry_key", "team_pos", source.alias("source"),
                       *[F.coalesce(c, f"_{c}").alias(c) for c in keys], "squad_size", "players",
                       (F.col("players") - F.col("squad_size")).alias("size_gap"), "total_market", "players_value",
                       (F.col("players_value") - F.col("total_market")).alias("value_gap"))
