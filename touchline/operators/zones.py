"""Pitch zones per fact row, and the star join for dashboards.

Zones use clamped coordinates on a 6 x 5 grid.  Thirds are seen from the
home team: any other team (including both teams of a match missing from the
match dimension) is mirrored with ``100 - x``.  The metrics elsewhere never
clamp or mirror; the two conventions are deliberate and separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.pitch import GRID_X, GRID_Y, PITCH_LENGTH, clamp, pitch_bin, third_of, zone_label
from touchline.operators.facts import FACT_COLUMNS_ORDER
from touchline.operators.joins import broadcast_if_small

ZONE_COLUMNS = [
    "match_id", "event_id", "team_id", "player_id", "minute", "second", "main_type",
    "outcome_type", "possessing_team_id", "possession_chain", "x", "y", "end_x", "end_y",
    "start_bin_x", "start_bin_y", "start_zone_id", "end_bin_x", "end_bin_y", "end_zone_id",
    "global_third", "team_third", "team_end_third",
]


def event_zones(facts: DataFrame, match_dim: DataFrame) -> DataFrame:
    """Bins, zone labels and thirds for every fact row (one per match_dim match)."""
    md = broadcast_if_small(match_dim.select(F.col("match_id").alias("md_match_id"), "home_team_id"))
    joined = facts.join(md, facts["match_id"] == md["md_match_id"], "left")
    cx, cy = clamp("x"), clamp("y")
    cex, cey = clamp("end_x"), clamp("end_y")
    bx, by = pitch_bin(cx, GRID_X), pitch_bin(cy, GRID_Y)
    has_ex, has_ey = F.col("end_x").isNotNull(), F.col("end_y").isNotNull()
    ebx = F.when(has_ex, pitch_bin(cex, GRID_X))
    eby = F.when(has_ey, pitch_bin(cey, GRID_Y))
    at_home = F.coalesce(F.col("team_id") == F.col("home_team_id"), F.lit(False))
    team_x = F.when(at_home, cx).otherwise(F.lit(PITCH_LENGTH) - cx)
    team_end_x = F.when(at_home, cex).otherwise(F.lit(PITCH_LENGTH) - cex)
    return joined.select(
        "match_id", "event_id", "team_id", "player_id", "minute", "second", "main_type",
        "outcome_type", "possessing_team_id", "possession_chain", "x", "y", "end_x", "end_y",
        bx.alias("start_bin_x"), by.alias("start_bin_y"), zone_label(bx, by).alias("start_zone_id"),
        ebx.alias("end_bin_x"), eby.alias("end_bin_y"),
        F.when(has_ex & has_ey, zone_label(pitch_bin(cex, GRID_X), pitch_bin(cey, GRID_Y))).alias("end_zone_id"),
        third_of(cx).alias("global_third"),
        third_of(team_x).alias("team_third"),
        F.when(has_ex, third_of(team_end_x)).alias("team_end_third"),
    )


def enriched_events(facts: DataFrame, match_dim: DataFrame, player_dim: DataFrame,
                    team_dim: DataFrame) -> DataFrame:
    """Fact rows with match, player and acting-team attributes (left joins).

    Every matching dimension row yields a row, so a match listed twice or a
    player spelt two ways doubles its events, as the dimensions define.

    All three dimensions are broadcast after a check of their size, so the wide
    fact rows are not shuffled by player or team, and the club that plays a fifth
    of the matches never concentrates in one join partition.
    """
    md = broadcast_if_small(match_dim.select(
        F.col("match_id").alias("md_match_id"), "match_date", "competition_name", "season_name",
        "home_team_id", "away_team_id", "home_score", "away_score"))
    pd_ = broadcast_if_small(player_dim.select(F.col("player_id").alias("pd_player_id"), "primary_position",
                                               "preferred_foot"))
    td = broadcast_if_small(team_dim.select(F.col("team_id").alias("td_team_id"), "team_name",
                                            "team_country"))
    out = facts.join(md, facts["match_id"] == md["md_match_id"], "left")
    out = out.join(pd_, out["player_id"] == pd_["pd_player_id"], "left")
    out = out.join(td, out["team_id"] == td["td_team_id"], "left")
    return out.select(
        *FACT_COLUMNS_ORDER, "match_date", "competition_name", "season_name", "home_team_id",
        "away_team_id", "home_score", "away_score", "primary_position", "preferred_foot",
        "team_name", "team_country")
