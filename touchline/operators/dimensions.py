"""Match, team and player dimensions.

The dimensions keep the feed's ambiguity rather than hiding it: a match
listed with two different scores, or filed under two seasons, has two rows;
a player spelt two ways has two rows.  Joined to the fact these rows multiply
events, which the quality checks and conflict reports make visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import broadcast_if_small

MATCH_DIM_COLUMNS = ["match_id", "home_team_id", "away_team_id", "home_score", "away_score",
                     "match_date", "competition_name", "season_name"]

# Placeholder for player attributes the feed does not carry.
UNKNOWN = "Unknown"


def match_seasons(season_matches: DataFrame, seasons: DataFrame) -> DataFrame:
    """(match_id, competition_name, season_name) per bridge row with a known season."""
    lookup = broadcast_if_small(seasons.select(
        F.col("id").alias("season_key"),
        F.replace(F.col("tournament_prefix"), F.lit("/"), F.lit("")).alias("competition_name"),
        F.col("season_prefix").alias("season_name")))
    bridge = season_matches.select(F.col("match_id").alias("bridge_match_id"), "season_id")
    return (bridge.join(lookup, bridge["season_id"] == lookup["season_key"], "inner")
                  .select("bridge_match_id", "competition_name", "season_name"))


def match_dim(stage_matches: DataFrame, season_matches: DataFrame, seasons: DataFrame) -> DataFrame:
    """Distinct complete match listings with kick-off time, competition and season.

    ``match_date`` reads the kick-off text as a date-time without zone: a
    trailing ``Z`` or offset is ignored, and empty text gives NULL.
    """
    listings = (stage_matches
                .where(F.col("id").isNotNull() & F.col("hometeamid").isNotNull()
                       & F.col("awayteamid").isNotNull())
                .select(F.col("id").alias("match_id"),
                        F.col("hometeamid").alias("home_team_id"),
                        F.col("awayteamid").alias("away_team_id"),
                        F.col("homescore").alias("home_score"),
                        F.col("awayscore").alias("away_score"),
                        F.col("starttimeutc").try_cast("timestamp_ntz").alias("match_date"))
                .distinct())
    filed = match_seasons(season_matches, seasons)
    joined = listings.join(filed, listings["match_id"] == filed["bridge_match_id"], "left")
    return joined.select(*MATCH_DIM_COLUMNS)


def team_dim(stage_matches: DataFrame) -> DataFrame:
    """One row per team id from either side of the listings.

    Name and country are each the largest value in binary order, chosen
    separately, so they may come from different listings.
    """
    sides = stage_matches.select(F.explode(F.array(
        F.struct(F.col("hometeamid").alias("team_id"), F.col("hometeamname").alias("team_name"),
                 F.col("hometeamcountrycode").alias("team_country")),
        F.struct(F.col("awayteamid").alias("team_id"), F.col("awayteamname").alias("team_name"),
                 F.col("awayteamcountrycode").alias("team_country")))).alias("side"))
    teams = (sides.select("side.*")
             .where(F.col("team_id").isNotNull() & F.col("team_name").isNotNull()))
    return (teams.groupBy("team_id")
                 .agg(F.max("team_name").alias("team_name"),
                      F.max("team_country").alias("team_country")))


def player_dim(staged_events: DataFrame) -> DataFrame:
    """Distinct (player_id, player_name) pairs with placeholder attributes."""
    pairs = (staged_events.select("player_id", "player_name")
             .where(F.col("player_id").isNotNull() & F.col("player_name").isNotNull())
             .distinct())
    return pairs.select(
        "player_id", "player_name",
        F.lit(UNKNOWN).alias("nationality"),
        F.lit(None).cast("date").alias("date_of_birth"),
        F.lit(None).cast("int").alias("height_cm"),
        F.lit(None).cast("int").alias("weight_kg"),
        F.lit(UNKNOWN).alias("primary_position"),
        F.lit(UNKNOWN).alias("preferred_foot"))
