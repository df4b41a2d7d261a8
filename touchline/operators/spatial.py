"""Zone-based analyses over ``event_zones``: heatmaps, pass flows and thirds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import succeeded, text_is


def completed_passes(zones: DataFrame) -> DataFrame:
    """Successful passes with a known end zone."""
    return zones.where(text_is("main_type", "pass") & succeeded("outcome_type")
                       & F.col("end_zone_id").isNotNull())


def zone_heatmap(zones: DataFrame) -> DataFrame:
    """Events and successful events per (match, team, start zone)."""
    return (zones.groupBy("match_id", "team_id", "start_zone_id")
                 .agg(F.count(F.lit(1)).alias("events"),
                      F.count_if(succeeded("outcome_type")).alias("successful")))


def zone_transition_counts(zones: DataFrame) -> DataFrame:
    """Completed passes per (team, start zone, end zone) over all matches."""
    return (completed_passes(zones).groupBy("team_id", "start_zone_id", "end_zone_id")
            .agg(F.count(F.lit(1)).alias("passes")))


def team_third_shares(zones: DataFrame) -> DataFrame:
    """Events in each team-relative third per (match, team), and the attacking share."""
    third = F.col("team_third")
    return (zones.groupBy("match_id", "team_id")
                 .agg(F.count_if(third == "defense").alias("defense"),
                      F.count_if(third == "midfield").alias("midfield"),
                      F.count_if(third == "attack").alias("attack"),
                      F.count(F.lit(1)).alias("_rows"))
                 .select("match_id", "team_id", "defense", "midfield", "attack",
                         (F.col("attack") / F.col("_rows")).alias("attack_share")))
